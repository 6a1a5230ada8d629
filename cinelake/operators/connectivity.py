"""Connected components and shortest-path distances for members linked by shared groups.

Both operate directly on distinct ``group`` and ``member`` pairs, so their cost is linear in the number of
memberships regardless of group size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from cinelake.operators.frames import symmetrize_pairs
from cinelake.operators.skew import lookup_join, with_group_aggregates
from cinelake.sources.scratch import ScratchTable, materialize, create_scratch_folder
from cinelake.sources.sinks import overwrite_folder

# With a fixed hash order, a large component keeps its leader, which absorbs all its neighbours at each step.
# Reseeding periodically prevents an unlucky order from slowing the contraction of a chain.
_STEPS_PER_ORDER = 4


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``'s ``leader``: whichever of itself and its neighbours has the lowest seeded hash."""

    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("draw"), col(column).alias("id")
        )

    min_key = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))
    return (
        symmetrize_pairs(edges, "node", "neighbour")
        .groupBy("node")
        .agg(min_key.id.alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup_join(
        df, leaders.select("node", "leader").toDF(column, "_leader"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def assign_cluster_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with its minimum ``member`` as ``<prefix>_id`` and its member count as ``<prefix>_size``."""
    aggregates = {f"{prefix}_id": F.min("member"), f"{prefix}_size": F.count("*")}
    return with_group_aggregates(labels, ["label"], **aggregates).drop("label")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return the component root, as ``leader``, of each ``node`` that has a ``neighbour`` other than itself.

    Uses randomized contraction: every node merges into the leader of its neighbourhood until no edges remain.
    Each step removes a constant fraction of the nodes, so even a long chain takes a logarithmic number of
    steps (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    empty_roots = edges.select("node", col("neighbour").alias("leader")).limit(0)
    levels, stale_tables = [], []
    for step in count():
        staged = ScratchTable(
            edges.filter(col("node") != col("neighbour")).distinct(), edges=F.count("*")
        )
        for table in stale_tables:
            table.discard()
        if not staged.totals["edges"]:
            staged.discard()
            break
        leaders = _elect_leaders(staged.rows, step // _STEPS_PER_ORDER)
        levels.append(materialize(_replace_with_leaders(leaders, "leader", leaders)))
        edges = _replace_with_leaders(
            _replace_with_leaders(staged.rows, "node", levels[-1]),
            "neighbour",
            levels[-1],
        )
        stale_tables = [staged]

    roots = levels.pop() if levels else empty_roots
    for level in reversed(levels):
        roots = _replace_with_leaders(level, "leader", roots)
    return roots


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component_id`` (the component's minimum member) and ``component_size``."""
    memberships = materialize(memberships)
    representatives = memberships.groupBy("group").agg(
        F.min("member").alias("neighbour")
    )
    edges = lookup_join(memberships, representatives, ["group"]).select(
        col("member").alias("node"), "neighbour"
    )
    members = memberships.select("member", col("member").alias("label")).distinct()
    return assign_cluster_ids(
        materialize(
            _replace_with_leaders(members, "label", find_component_roots(edges))
        ),
        "component",
    )


def _expand_frontier(
    memberships: DataFrame, frontier: DataFrame, visited: DataFrame
) -> DataFrame:
    """Expand a frontier of groups to their members, or of members to their groups, excluding ``visited`` ones."""
    neighbours = (
        memberships.join(frontier, frontier.columns, "left_semi")
        .select(*visited.columns)
        .distinct()
    )
    return neighbours.join(visited, visited.columns, "left_anti")


def distances(memberships: DataFrame, source: str | None) -> DataFrame:
    """Return each ``member`` with its shortest-path ``distance`` from ``source``, where a shared group is one hop.

    The distance is null for unreachable members. The breadth-first search reads ``memberships`` at every step, so
    callers should materialize it. Each step writes only the newly reached members and their groups. A group spans
    at most two levels, so only the previous level has to be checked for visited nodes.
    """
    groups = ScratchTable(
        memberships.filter(col("member") == lit(source)).select("group"),
        count=F.count("*"),
    )
    frontier = memberships.sparkSession.range(1).select(
        lit(source).cast("string").alias("member")
    )
    folder = create_scratch_folder(memberships.sparkSession, "distances")
    frontier = overwrite_folder(frontier, f"{folder}/distance=0")
    distance = 0
    while groups.totals["count"]:
        distance += 1
        frontier = overwrite_folder(
            _expand_frontier(memberships, groups.rows, frontier),
            f"{folder}/distance={distance}",
        )
        previous = groups
        groups = ScratchTable(
            _expand_frontier(memberships, frontier, groups.rows), count=F.count("*")
        )
        previous.discard()
    groups.discard()
    reachable = memberships.sparkSession.read.schema(frontier.schema).parquet(folder)
    return memberships.select("member").distinct().join(reachable, "member", "left")
