"""Member co-occurrence in groups that are too large to enumerate all pairs.

Large groups (*crowds*) are bucketed by size into *tiers*, with tier 0 holding the largest. Members that belong to the
same large groups in every tier up to a given one form an equivalence class (a *circle*) of that tier, and pairs are
generated between classes instead of members. Classes are nested, and smaller groups never split the classes of earlier
tiers. The largest groups are few, so they have few classes no matter which other groups their members belong to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    lit,
    size,
    when,
    xxhash64,
)

from cinelake.operators.skew import lookup_join, grid_salted_join
from cinelake.sources.scratch import ScratchTable, materialize

# Group sizes within a tier differ by at most this factor.
TIER_FACTOR = 4.0


def as_partners(members: DataFrame) -> DataFrame:
    """Rename ``member`` to ``partner`` and prefix all other columns except ``group`` with ``partner_``."""
    renames = {name: f"partner_{name}" for name in members.columns if name != "group"}
    return members.withColumnsRenamed({**renames, "member": "partner"})


def _circle(tier: int) -> Column:
    """Hash a member's large groups up to ``tier`` into a 128-bit class id, without collecting or sorting them."""
    hashes = (
        bit_xor(when(col("tier") <= tier, xxhash64(lit(seed), "group")))
        for seed in (0, 1)
    )
    return when(bool_or(col("tier") == tier), concat_ws("-", *map(F.hex, hashes)))


class MembershipClasses:
    """Equivalence classes for one side of the member pairs.

    Attributes:
        paths: Each ``member`` of a large group with its attributes and ``path``, an array of its class id in each
            tier. An element is null if the member has no group in that tier.
        members: ``paths`` exploded to one row per member and class id (``circle``).
        seats: The distinct member paths in each large ``group``, truncated at that group's tier.
    """

    def __init__(self, memberships: DataFrame, crowd_tiers: DataFrame, tiers: int):
        with_tiers = lookup_join(memberships, crowd_tiers, ["group"])
        path = array(*map(_circle, range(tiers))).alias("path")
        self.paths = materialize(
            with_tiers.groupBy(*memberships.drop("group").columns).agg(path)
        )
        self.members = self.paths.withColumn(
            "circle", explode(array_compact("path"))
        ).drop("path")
        joined = lookup_join(
            with_tiers.select("member", "group", "tier"), self.paths, ["member"]
        )
        self.seats = materialize(
            joined.select(
                "group", F.slice("path", 1, col("tier") + 1).alias("path")
            ).distinct()
        )


class LargeGroupOverlap:
    """Counts of the large groups shared by member classes and partner classes.

    Attributes:
        own, other: The equivalence classes of the members and of the partners.
        tiers: The number of tiers, which is also the length of a path.
        links: The ``circle`` and ``partner_circle`` pairs that share a group. ``met`` counts the shared groups in the
            pair's own tier, and ``shared`` also includes earlier tiers. The two are equal in the first tier in which
            the members co-occur.
    """

    def __init__(
        self,
        member_classes: MembershipClasses,
        partner_classes: MembershipClasses,
        tiers: int,
    ):
        self.own = member_classes
        self.other = partner_classes
        self.tiers = tiers
        overlaps = ScratchTable(
            grid_salted_join(
                member_classes.seats, as_partners(partner_classes.seats), ["group"]
            )
            .groupBy("path", "partner_path")
            .agg(count("*").alias("met"))
            .withColumns(
                {
                    "circle": element_at("path", -1),
                    "partner_circle": element_at("partner_path", -1),
                }
            )
        )
        self.links = overlaps.rows.select(
            "circle", "partner_circle", "met", (size("path") - 1).alias("tier")
        )
        prefix = F.slice("path", 1, size("path") - 1)
        counts = self._summed(
            overlaps.rows.withColumns({"path": prefix, "shared": col("met")}),
            "shared",
            tiers - 1,
        )
        self.links = materialize(
            counts.withColumn("tier", size("path")).drop("path", "partner_path")
        )
        overlaps.discard()

    def with_shared_crowds(self, pairs: DataFrame) -> DataFrame:
        """Replace the nullable ``path`` and ``partner_path`` with their shared large-group count, ``shared_crowds``."""
        pairs = materialize(pairs).withColumn("shared_crowds", lit(0).cast("bigint"))
        has_both_paths = col("path").isNotNull() & col("partner_path").isNotNull()
        counts = self._summed(pairs.filter(has_both_paths), "shared_crowds", self.tiers)
        return counts.unionByName(pairs.filter(~has_both_paths)).drop(
            "path", "partner_path"
        )

    def _summed(self, pairs: DataFrame, total_col: str, tiers: int) -> DataFrame:
        """Increment ``total_col`` by the number of large groups the two paths share in the first ``tiers`` tiers."""
        join_keys = ["_circle", "_partner_circle"]
        for tier in range(tiers):
            tier_counts = self.links.filter(col("tier") == tier).select(
                "circle", "partner_circle", "met"
            )
            keyed_pairs = pairs.withColumns(
                dict(zip(join_keys, (get("path", tier), get("partner_path", tier))))
            )
            joined = lookup_join(
                keyed_pairs, tier_counts.toDF(*join_keys, "_met"), join_keys, "left"
            )
            pairs = joined.withColumn(
                total_col, col(total_col) + coalesce("_met", lit(0))
            ).select(*pairs.columns)
        return pairs
