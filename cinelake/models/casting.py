"""Recommendations of performers that a director has not worked with yet.

Directors and performers are first clustered into communities (``troupe``) by shared titles. Performers are then ranked
by title count within candidate pools: one per community, one global, and one per set of large casts, including the
empty set. A director's candidates come from the top of their community pool, the global pool and the pool of performers
in no large cast, over-fetching enough to exclude all existing collaborators.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    struct,
    substring_index,
    when,
)

from cinelake.functions.cells import add_prefix
from cinelake.models.features import is_held_out
from cinelake.network.collaborations import to_title_memberships
from cinelake.operators.communities import Communities
from cinelake.operators.crowds import LargeGroupOverlap
from cinelake.operators.frames import union_by_name
from cinelake.operators.ordering import top_per_group, with_running_total
from cinelake.operators.overlap import Overlap
from cinelake.operators.skew import (
    SaltedRows,
    lookup_join,
    grid_salted_join,
    with_group_aggregates,
)
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import get_cast_members, directors
from cinelake.sources.scratch import ScratchTable, materialize

# Label propagation stops once an iteration raises the share of intra-community credits by less than this.
MIN_GAIN = 0.03
# Pseudo-count added to each pool's title total, so that performers in tiny communities do not get inflated scores.
PRIOR_TITLES = 50

_EVERYONE = "everyone"
_TROUPE = "troupe "
_CIRCLE = "circle "
# Sentinel above any real score, so that it still marks an existing collaborator after taking the max across pools.
_KNOWN_PAIR_SCORE = float("inf")


def _rank_bucket(rank: Column) -> Column:
    """Map ranks to buckets that double in width, so that selecting the top of a pool is an equi-join."""
    return greatest(ceil(log2(rank)).cast("int"), lit(4))


def _assign_troupe_pools(overlap: Overlap) -> DataFrame:
    """Return each director and performer with the key of their community pool as ``troupe``."""
    communities = Communities(overlap.members.union(overlap.partners).distinct())
    with communities.pinned():
        communities.propagate(MIN_GAIN)
    pool_key = add_prefix(_TROUPE, col("label").cast("string")).alias("troupe")
    return materialize(communities.labels).select("member", pool_key)


def _count_shared_titles(overlap: Overlap) -> tuple[DataFrame, DataFrame]:
    """Return directors and performers, each with the count of ``titles`` shared with someone else in the other role."""
    is_director = col("directs")
    member = col("member")
    memberships = union_by_name(
        [
            overlap.members.withColumn("directs", lit(True)),
            overlap.partners.withColumn("directs", lit(False)),
        ]
    )
    roles = {
        "director": when(is_director, member),
        "performer": when(~is_director, member),
    }
    min_ids = {f"first_{role}": F.min(person) for role, person in roles.items()}
    max_ids = {f"last_{role}": F.max(person) for role, person in roles.items()}

    def has_collaborator(role: str) -> Column:
        return (col(f"first_{role}") != member) | (col(f"last_{role}") != member)

    title_counts = materialize(
        with_group_aggregates(memberships, ["group"], **min_ids, **max_ids)
        .filter(
            when(is_director, has_collaborator("performer")).otherwise(
                has_collaborator("director")
            )
        )
        .groupBy("member", "directs")
        .agg(count("*").alias("titles"))
    )
    return title_counts.filter(is_director).drop("directs"), title_counts.filter(
        ~is_director
    ).drop("directs")


def _branch_key(tiers: int) -> Column:
    """Build a key from the first ``tiers`` levels of a member's ``path`` through the large-cast hierarchy."""
    return concat_ws(" ", lit(f"{_CIRCLE}{tiers}"), F.slice("path", 1, tiers))


def _rank_within_pools(pool_members: DataFrame) -> DataFrame:
    """Rank each ``partner`` by ``titles`` within its ``pool``, returning its ``score``, ``rank`` and ``band``."""
    with_totals = with_group_aggregates(
        materialize(pool_members), ["pool"], volume=F.sum("titles")
    )
    ranked = with_running_total(
        with_totals, ["pool"], [desc("titles"), "partner"], lit(1), "ahead"
    )
    score = col("titles") / (col("volume") + PRIOR_TITLES)
    rank = col("ahead") + 1
    columns = [
        score.alias("score"),
        rank.alias("rank"),
        _rank_bucket(rank).alias("band"),
    ]
    return materialize(ranked.select("pool", "partner", *columns))


def _select_candidates(
    queries: DataFrame, pool_keys: Column, pools: DataFrame
) -> DataFrame:
    """Return the top ``depth`` partners from each of a query's pools, with their ``score`` in that pool."""
    buckets = sequence(_rank_bucket(lit(1)), _rank_bucket(col("depth")))
    requests = queries.withColumn("pool", explode(pool_keys)).withColumn(
        "band", explode(buckets)
    )
    return (
        grid_salted_join(requests, pools, ["pool", "band"])
        .filter((col("rank") <= col("depth")) & (col("partner") != col("member")))
        .select("member", "partner", "score")
    )


def _max_score_per_pair(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("member", "partner").agg(F.max("score").alias("score"))


def _find_eligible_branches(
    queries: DataFrame, performers: DataFrame, large_casts: LargeGroupOverlap
) -> DataFrame:
    """Return up to ``depth`` pools (``branch``) per director in which no performer shares a large cast with them.

    The search descends the hierarchy one tier at a time, once for all directors with the same path prefix. Each
    overlapping node (``circle``) can exclude at most one branch, so over-fetching by the number of overlaps is enough.
    """
    tiers = range(large_casts.tiers)
    edges = (
        struct(_branch_key(tier).alias("pool"), _branch_key(tier + 1).alias("partner"))
        for tier in tiers
    )
    performer_edges = performers.select(inline(array(*edges)), "titles")
    branches = _rank_within_pools(
        performer_edges.groupBy("pool", "partner").agg(F.max("titles").alias("titles"))
    )

    overlap_counts = lookup_join(
        large_casts.own.members, large_casts.links.groupBy("circle").count(), ["circle"]
    )
    queries = materialize(
        queries.select("member", "depth")
        .join(large_casts.own.paths, "member")
        .join(
            overlap_counts.groupBy("member").agg(F.sum("count").alias("spoiled")),
            "member",
        )
    )
    frontier = queries.select(
        _branch_key(0).alias("own"), _branch_key(0).alias("branch")
    ).distinct()
    for tier in tiers:
        group_keys = [
            _branch_key(tier).alias("own"),
            _branch_key(tier + 1).alias("member"),
            get("path", tier).alias("circle"),
        ]
        prefix_queries = queries.groupBy(*group_keys).agg(
            F.max(col("depth") + col("spoiled")).alias("depth")
        )
        candidates = _select_candidates(
            materialize(grid_salted_join(prefix_queries, frontier, ["own"])),
            array("branch"),
            branches,
        )
        # A branch key ends with the id of its deepest node.
        candidates = _max_score_per_pair(candidates).withColumn(
            "partner_circle", substring_index("partner", " ", -1)
        )
        joined = lookup_join(candidates, prefix_queries, ["member"])
        eligible = lookup_join(
            joined, large_casts.links, ["circle", "partner_circle"], "left_anti"
        )
        ranked = with_running_total(
            materialize(eligible),
            ["member"],
            [desc("score"), "partner"],
            lit(1),
            "ahead",
        )
        top_branches = ranked.filter(col("ahead") < col("depth"))
        frontier = materialize(
            top_branches.select("member", "partner", "ahead").toDF(
                "own", "branch", "ahead"
            )
        )
    matched = grid_salted_join(
        queries.withColumn("own", _branch_key(large_casts.tiers)), frontier, ["own"]
    )
    return materialize(
        matched.filter(col("ahead") < col("depth")).select("member", "depth", "branch")
    )


def suggest_performers(
    crew: DataFrame, credits: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` best new performers for each director who has directed at least one performer."""
    overlap = Overlap(
        to_title_memberships(directors(crew)),
        to_title_memberships(get_cast_members(credits)),
    )
    communities = _assign_troupe_pools(overlap)
    large_casts = overlap.crowds
    director_counts, performer_counts = _count_shared_titles(overlap)
    performers = performer_counts.join(communities, "member")
    performer_pools = query_pools = [col("troupe"), lit(_EVERYONE)]
    if large_casts:
        performers = performers.join(large_casts.other.paths, "member", "left")
        performer_pools, query_pools = [
            *performer_pools,
            _branch_key(large_casts.tiers),
        ], [*performer_pools, lit(f"{_CIRCLE}{large_casts.tiers}")]
    pool = explode(array(*performer_pools)).alias("pool")
    pools = _rank_within_pools(
        performers.select(pool, col("member").alias("partner"), "titles")
    )
    known_pairs = materialize(overlap.ordinary_pairs().select("member", "partner"))
    queries = materialize(
        director_counts.join(communities, "member")
        .join(known_pairs.groupBy("member").count(), "member", "left")
        .select(
            "member", "troupe", (coalesce("count", lit(0)) + top_n + 1).alias("depth")
        )
    )
    by_director = SaltedRows(known_pairs, ["member"])

    def select_top_new_pairs(pairs: DataFrame) -> DataFrame:
        new_pairs = _max_score_per_pair(pairs).filter(col("score") < _KNOWN_PAIR_SCORE)
        return top_per_group(new_pairs, ["member"], [desc("score"), "partner"], top_n)

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        return by_director.summarize(
            union_by_name(
                [candidates, known_pairs.withColumn("score", lit(_KNOWN_PAIR_SCORE))]
            ),
            select_top_new_pairs,
        )

    suggestions = rank_candidates(
        overlap.without_crowd_partners(
            _select_candidates(queries, array(*query_pools), pools)
        )
    )
    if large_casts:
        # A director gets too few suggestions only if they share large casts with the top of every pool queried.
        suggestions = materialize(suggestions)
        complete = suggestions.filter(col("rank") == top_n).select("member")
        in_large_casts = queries.join(large_casts.own.paths, "member", "left_semi")
        incomplete = ScratchTable(
            in_large_casts.join(complete, "member", "left_anti"), count=count("*")
        )
        if incomplete.totals["count"]:
            fallback = rank_candidates(
                _select_candidates(
                    _find_eligible_branches(incomplete.rows, performers, large_casts),
                    array("branch"),
                    pools,
                )
            )
            suggestions = suggestions.join(
                incomplete.rows, "member", "left_anti"
            ).unionByName(fallback)
    return suggestions.select("member", "rank", "partner").toDF(
        "director_nconst", "suggestion_rank", "performer_nconst"
    )


def recommend_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new performers per director, excluding held-out titles so they can be used for evaluation."""
    catalogue = Catalogue(spark, data_dir)
    return suggest_performers(
        catalogue.crew().filter(~is_held_out()),
        catalogue.acting_credits().filter(~is_held_out()),
    )
