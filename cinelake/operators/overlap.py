"""Exact shared-group counts for member pairs, avoiding a full pairwise join within large groups."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    desc,
    floor,
    greatest,
    lit,
    log,
)

from cinelake.operators.crowds import (
    TIER_FACTOR,
    MembershipClasses,
    LargeGroupOverlap,
    as_partners,
)
from cinelake.operators.frames import union_by_name
from cinelake.operators.ordering import top_per_group
from cinelake.operators.skew import lookup_join, grid_salted_join, with_group_aggregates
from cinelake.sources.scratch import ScratchTable, materialize

MAX_PAIRS_PER_GROUP = 100 * 100


def with_group_count(memberships: DataFrame) -> DataFrame:
    """Add ``groups``, the number of groups that the row's ``member`` belongs to."""
    return with_group_aggregates(
        materialize(memberships), ["member"], groups=F.count("*")
    )


class Overlap:
    """Find member-partner pairs that share groups, excluding self-pairs.

    ``members`` and ``partners`` must be unique on (``group``, ``member``). If ``partners`` is omitted,
    ``members`` is self-joined. Any other columns are treated as member attributes and included in the
    output, with the partner's attributes prefixed by ``partner_``.

    Pairs are enumerated only for small groups, which produce at most ``MAX_PAIRS_PER_GROUP`` pairs. Large
    groups are still counted exactly, using :mod:`cinelake.operators.crowds`.

    Attributes:
        members, partners: The materialized inputs.
        crowds: The overlap within large groups, or None if there are no large groups.
    """

    def __init__(self, members: DataFrame, partners: DataFrame | None = None):
        self.members = materialize(members)
        self.partners = self.members if partners is None else materialize(partners)
        self._pair = [
            *self.members.drop("group").columns,
            *as_partners(self.partners).drop("group").columns,
        ]

        sizes = self.partners.groupBy("group").agg(F.count("*").alias("crowd_size"))
        if partners is None:
            sizes = sizes.withColumn("count", col("crowd_size"))
        else:
            sizes = sizes.join(self.members.groupBy("group").count(), "group")
        is_large = col("count").cast("double") * col("crowd_size") > MAX_PAIRS_PER_GROUP
        magnitude = (
            floor(log(TIER_FACTOR, greatest("count", "crowd_size")))
            .cast("int")
            .alias("magnitude")
        )
        large_groups = ScratchTable(
            sizes.filter(is_large).select("group", magnitude),
            magnitudes=collect_set("magnitude"),
        )
        self._crowd_groups = large_groups.rows
        self.crowds = None
        if magnitudes := sorted(large_groups.totals["magnitudes"], reverse=True):
            tier = (
                (array_position(lit(magnitudes), col("magnitude")) - 1)
                .cast("int")
                .alias("tier")
            )
            build_classes = partial(
                MembershipClasses,
                crowd_tiers=large_groups.rows.select("group", tier),
                tiers=len(magnitudes),
            )
            classes = build_classes(self.members)
            self.crowds = LargeGroupOverlap(
                classes,
                classes if partners is None else build_classes(self.partners),
                len(magnitudes),
            )

    def ordinary_pairs(self, ascending: bool = False) -> DataFrame:
        """Return pairs that share a small group, limited to ``member < partner`` if ``ascending`` is set.

        ``shared`` counts all of a pair's shared groups, and ``shared_crowds`` counts only the large ones.
        """
        members, partners = self.members, self.partners
        if self.crowds:
            members = self._outside_crowds(self.members, self.crowds.own)
            is_self_join = self.partners is self.members
            partners = (
                members
                if is_self_join
                else self._outside_crowds(partners, self.crowds.other)
            )
        member = col("member")
        partner = col("partner")
        joined = members.join(as_partners(partners), "group").filter(
            member < partner if ascending else member != partner
        )
        pairs = joined.groupBy(*joined.drop("group").columns).agg(
            F.count("*").alias("shared")
        )
        if not self.crowds:
            return pairs.withColumn("shared_crowds", lit(0))
        return self.crowds.with_shared_crowds(pairs).withColumn(
            "shared", col("shared") + col("shared_crowds")
        )

    def repeated_pairs(self, min_shared: int = 2) -> DataFrame:
        """Return all pairs (``member < partner``) sharing at least ``min_shared`` groups, with their ``shared`` count.

        Pairs of membership classes are filtered before being expanded to members, so only qualifying pairs are built.
        """
        if min_shared < 2:
            raise ValueError("Pairs that share a single group are too many to list")
        pairs = self.ordinary_pairs(ascending=True).filter(col("shared") >= min_shared)
        if not self.crowds:
            return pairs.drop("shared_crowds")
        class_pairs = self.crowds.links.filter(col("shared") >= min_shared).drop(
            "met", "tier"
        )
        member_links = materialize(
            grid_salted_join(self.crowds.own.members, class_pairs, ["circle"])
        )
        large_group_pairs = grid_salted_join(
            member_links, as_partners(self.crowds.other.members), ["partner_circle"]
        )
        return self._merged(
            pairs, large_group_pairs.filter(col("member") < col("partner"))
        )

    def best_partners(
        self,
        count: int,
        score: Column,
        min_shared: int = 1,
        prefer_low: Sequence[str] = (),
    ) -> DataFrame:
        """Return each member's top ``count`` partners by ``score``, with a ``rank``. Ties go to the lowest id.

        The score must increase with ``shared``. For equal ``shared``, it must rank a member's partners in
        ascending order of the ``prefer_low`` attributes.
        """
        pairs = (
            self.ordinary_pairs()
            .filter(col("shared") >= min_shared)
            .drop("shared_crowds")
        )
        if self.crowds:
            pairs = self._merged(
                pairs,
                self._crowd_nominees(count + 1, min_shared, [*prefer_low, "partner"]),
            )
        return top_per_group(
            pairs.withColumn("score", score),
            ["member"],
            [desc("score"), "partner"],
            count,
        )

    def without_crowd_partners(self, pairs: DataFrame) -> DataFrame:
        """Drop rows whose ``member`` and ``partner`` share a large group."""
        if not self.crowds:
            return pairs
        partner_paths = as_partners(self.crowds.other.paths.select("member", "path"))
        with_paths = lookup_join(
            pairs, self.crowds.own.paths.select("member", "path"), ["member"], "left"
        )
        with_counts = self.crowds.with_shared_crowds(
            lookup_join(with_paths, partner_paths, ["partner"], "left")
        )
        return with_counts.filter(col("shared_crowds") == 0).select(*pairs.columns)

    def _crowd_nominees(
        self, count: int, min_shared: int, order_by: Sequence[str]
    ) -> DataFrame:
        """Return candidates for each member's top partners, based only on shared large groups.

        Partners outside the top ``count`` of a membership class can be pruned: they are outranked unless they also
        share a lower-tier large group, in which case a smaller class covers them. The same pruning applies to partners
        that have the same overlap count with a class.
        """
        top_partners = top_per_group(
            as_partners(self.crowds.other.members), ["partner_circle"], order_by, count
        )
        candidates = lookup_join(
            self.crowds.links.filter(col("shared") >= min_shared),
            top_partners,
            ["partner_circle"],
        )
        top_candidates = top_per_group(
            candidates, ["circle", "shared"], order_by, count
        )
        return lookup_join(self.crowds.own.members, top_candidates, ["circle"]).filter(
            col("member") != col("partner")
        )

    def _outside_crowds(
        self, memberships: DataFrame, classes: MembershipClasses
    ) -> DataFrame:
        """Return small-group memberships, adding ``path`` for members that also belong to a large group."""
        in_small_groups = lookup_join(
            memberships, self._crowd_groups, ["group"], "left_anti"
        )
        return materialize(
            lookup_join(
                in_small_groups,
                classes.paths.select("member", "path"),
                ["member"],
                "left",
            )
        )

    def _merged(self, *pair_dfs: DataFrame) -> DataFrame:
        """Union and deduplicate pairs, preferring the full ``shared`` count over one for large groups only."""
        all_pairs = union_by_name(df.select(*self._pair, "shared") for df in pair_dfs)
        return all_pairs.groupBy(*self._pair).agg(F.max("shared").alias("shared"))
