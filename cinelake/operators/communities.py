"""Community detection on the bipartite graph of members and groups.

Label propagation from members to groups and back finds small, dense communities without generating member pairs.
These are then merged into larger ones for as long as modularity increases, as in the Louvain method.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from cinelake.operators.frames import symmetrize_pairs
from cinelake.operators.ordering import assign_row_numbers
from cinelake.operators.skew import SaltedRows, lookup_join, salted_join
from cinelake.sources.scratch import ScratchTable, materialize

# A member or group this many times the average size is a hub and says little about community structure.
_HUB_FACTOR = 100
# Merge a community only if the modularity gain is at least this fraction of its best possible gain.
_MIN_SHARE_OF_BEST_GAIN = 0.5


def _hub_damping(size: Column, num_memberships: int, num_nodes: int) -> Column:
    """Return the damping factor for a member or group: 1 up to the hub threshold, decreasing with size above it."""
    hub_threshold = min(
        2 * math.sqrt(num_memberships), _HUB_FACTOR * num_memberships / (num_nodes or 1)
    )
    return least(hub_threshold / size, lit(1.0)) ** 3


def _select_top_labels(votes: DataFrame, voter: str) -> DataFrame:
    """Return each voter's highest-weighted ``label``, that label's ``votes`` and the total vote count as ``size``.

    Weights are rounded to single precision to mask differences caused by summation order.
    """
    weight = F.sum("weight").cast("float").alias("weight")
    return (
        votes.groupBy(voter, "label")
        .agg(weight, count("*").alias("votes"))
        .groupBy(voter)
        .agg(
            F.max(struct("weight", "label", "votes")).alias("best"),
            F.sum("votes").alias("size"),
        )
        .select(voter, "best.label", "best.votes", "size")
    )


class Communities:
    """Iteratively assigns community labels to members, given distinct ``group`` and ``member`` pairs.

    Each member starts with a unique label. Ties are broken deterministically in favour of the label whose original
    member has the most memberships. Every membership casts a vote, but hubs are down-weighted so that they do not
    collapse the graph into one community. Their votes only decide the label where there are no stronger connections.

    Members and labels are encoded as integers in tie-breaking order. Weights are carried with the labels, so each
    iteration shuffles one narrow row per membership in each direction.
    """

    def __init__(self, memberships: DataFrame):
        staged = ScratchTable(memberships, count=count("*"))
        members = assign_row_numbers(
            staged.rows.groupBy("member").agg(count("*").alias("size")),
            ["size", "member"],
        )
        number, size = col("number"), col("size")
        self._ids = members.rows.drop("size")
        self._count = staged.totals["count"]
        edges = materialize(
            salted_join(staged.rows, self._ids, ["member"]).select(
                "group", number.alias("member")
            )
        )
        num_groups = staged.rows.select("group").distinct().count()
        staged.discard()
        self._member_weight = _hub_damping(
            size, self._count, members.totals["count"]
        ).alias("weight")
        self._group_weight = (
            (size - 1) * _hub_damping(size, self._count, num_groups)
        ).alias("weight")
        self._by_member = SaltedRows(edges, ["member"])
        self._by_group = SaltedRows(edges, ["group"])
        self._labels = members.rows.select(
            number.alias("member"), number.alias("label"), size
        )

    @property
    def labels(self) -> DataFrame:
        """The current ``label`` of each ``member``."""
        return (
            self._labels.withColumnRenamed("member", "number")
            .join(self._ids, "number")
            .select("member", "label")
        )

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the memberships for reuse across iterations."""
        with self._by_member.pinned(), self._by_group.pinned():
            yield

    def propagate(self, min_gain: float) -> None:
        """Propagate labels from members to groups and back by weighted vote.

        Stops once an iteration raises the fraction of intra-community memberships by no more than ``min_gain``.
        """
        current, gain = None, math.inf
        while gain > min_gain * self._count:
            group_labels = ScratchTable(
                self._group_labels().select("group", "label", self._group_weight)
            )
            votes = self._by_group.join(group_labels.rows)
            member_labels = self._by_member.summarize(
                votes, partial(_select_top_labels, voter="member")
            )
            previous = current
            current = ScratchTable(member_labels, within=F.sum("votes"))
            group_labels.discard()
            gain, self._labels = current.totals["within"] or 0, current.rows.drop(
                "votes"
            )
            if previous:
                gain -= previous.totals["within"]
                previous.discard()

    def merge(self, min_gain: float) -> None:
        """Greedily merge communities into larger ones until a round's modularity gain is at most ``min_gain``."""
        gain = math.inf
        while gain > min_gain:
            merges = self._mergers()
            gain = merges.totals["gain"] or 0
            if gain:
                df = lookup_join(
                    self._labels, _resolve_merge_chains(merges), ["label"], "left"
                )
                self._labels = materialize(
                    df.select(
                        "member", coalesce("target", "label").alias("label"), "size"
                    )
                )

    def _mergers(self) -> ScratchTable:
        """Return the ``target`` of each ``label`` to merge, with the total expected modularity ``gain``."""
        pairs = symmetrize_pairs(self._votes_with_outcome(), "label", "other", "weight")
        edges = ScratchTable(
            pairs.groupBy("label", "other").agg(F.sum("weight").alias("ties")),
            total=F.sum("ties"),
        )
        total_weight = edges.totals["total"] or 1
        volumes = edges.rows.groupBy("label").agg(
            F.sum("ties").cast("float").alias("volume")
        )
        external_edges = lookup_join(
            edges.rows.filter(col("label") != col("other")), volumes, ["label"]
        )
        gain = (col("ties") - col("volume") / total_weight * col("other_volume")).cast(
            "float"
        )
        is_larger = struct("other_volume", "other") > struct("volume", "label")
        best_larger = F.max(when(is_larger, struct(gain.alias("gain"), "other")))
        merges = ScratchTable(
            lookup_join(
                external_edges, volumes.toDF("other", "other_volume"), ["other"]
            )
            .groupBy("label")
            .agg(best_larger.alias("best"), F.max(gain).alias("top"))
            .filter(
                (col("best.gain") > 0)
                & (col("best.gain") >= _MIN_SHARE_OF_BEST_GAIN * col("top"))
            )
            .select("label", col("best.other").alias("target"), "best.gain"),
            gain=2 * F.sum("gain") / total_weight,
        )
        edges.discard()
        return merges

    def _votes(self) -> DataFrame:
        return self._by_member.join(
            self._labels.select("member", "label", self._member_weight)
        )

    def _votes_with_outcome(self) -> DataFrame:
        """Return the votes with their group's winning label as ``other``. Takes one shuffle unless there is skew."""
        if self._by_group.is_skewed:
            group_labels = self._group_labels().select(
                "group", col("label").alias("other")
            )
            return lookup_join(self._votes(), group_labels, ["group"])
        weights = (
            self._votes()
            .repartition("group")
            .groupBy("group", "label")
            .agg(F.sum("weight").alias("weight"))
        )
        best = F.max(struct(col("weight").cast("float"), "label")).over(
            Window.partitionBy("group")
        )
        return weights.withColumn("other", best.label)

    def _group_labels(self) -> DataFrame:
        return self._by_group.summarize(
            self._votes(), partial(_select_top_labels, voter="group")
        )


def _resolve_merge_chains(merges: ScratchTable) -> DataFrame:
    """Resolve each ``label`` to its final merge ``target`` by pointer jumping, halving the chains on every pass."""
    while True:
        next_targets = merges.rows.select("label", "target").toDF("target", "onward")
        joined = lookup_join(
            merges.rows.select("label", "target"), next_targets, ["target"], "left"
        )
        previous = merges
        merges = ScratchTable(
            joined.withColumn("target", coalesce("onward", "target")),
            moved=count("onward"),
        )
        previous.discard()
        if not merges.totals["moved"]:
            return merges.rows.select("label", "target")
