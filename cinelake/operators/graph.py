"""Degrees, PageRank and k-cores of the co-membership graph, which links any two members of a group."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from copy import copy

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from cinelake.operators.blocks import Blocks
from cinelake.operators.crowds import LargeGroupOverlap
from cinelake.operators.frames import symmetrize_pairs, union_by_name
from cinelake.operators.ordering import assign_row_numbers
from cinelake.operators.overlap import Overlap
from cinelake.operators.skew import MAX_BROADCAST_KEYS, SaltedRows, lookup_join
from cinelake.sources.scratch import ScratchTable, materialize

_MAX_CHANGE_TABLES = 16


class _LargeGroupAggregator:
    """Sums values over each member's neighbours in large groups, without materializing pairwise edges.

    Values are first summed per membership class (``circle``). Each class then sums the totals of the classes it
    overlaps in its own tier but in no earlier one, and each member receives the sums of all its classes.
    """

    def __init__(self, overlap: LargeGroupOverlap):
        members = overlap.own.members.select("member", "circle")
        first_overlaps = overlap.links.filter(col("met") == col("shared")).select(
            "circle", "partner_circle"
        )
        self._seats = members
        self._first_meetings = first_overlaps
        self._deposits = SaltedRows(
            members.withColumnRenamed("circle", "partner_circle"), ["member"]
        )
        self._draws = SaltedRows(first_overlaps, ["partner_circle"])
        self._members = SaltedRows(members, ["circle"])

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the memberships for repeated calls to :meth:`send`."""
        with self._deposits.pinned(), self._draws.pinned(), self._members.pinned():
            yield

    def send(self, values: DataFrame) -> DataFrame:
        """Return partial sums of ``value`` over each ``member``'s large-group neighbours, including itself."""
        total = F.sum("value").alias("value")
        class_totals = self._deposits.join(values).groupBy("partner_circle").agg(total)
        neighbour_totals = self._draws.join(class_totals).groupBy("circle").agg(total)
        return self._members.join(neighbour_totals).select("member", "value")

    def legs(self) -> tuple[list[DataFrame], int]:
        """Return the hops of :meth:`send` as edge lists over numeric member and class ids, and the class count."""
        class_ids = assign_row_numbers(
            self._seats.select("circle").distinct(), ["circle"]
        )

        def encode_class(df: DataFrame, class_col: str) -> DataFrame:
            joined = lookup_join(
                df, class_ids.rows.withColumnRenamed("circle", class_col), [class_col]
            )
            return joined.withColumn(class_col, col("number")).drop("number")

        members = materialize(encode_class(self._seats, "circle"))
        overlaps = materialize(
            encode_class(encode_class(self._first_meetings, "circle"), "partner_circle")
        )
        specs = (
            (members, "member", "circle"),
            (overlaps, "partner_circle", "circle"),
            (members, "circle", "member"),
        )
        hops = [
            df.select(source, target, lit(1)).toDF("source", "target", "sign")
            for df, source, target in specs
        ]
        return hops, class_ids.totals["count"]


class MemberGraph:
    """Co-membership graph built from distinct ``group`` and ``member`` pairs: members of a group are neighbours.

    Edges are stored only for neighbours that share no large group; the rest are aggregated by membership class.
    Member ids are encoded as integers, which are cheaper to store and shuffle. :meth:`named` restores the originals.
    """

    def __init__(self, memberships: DataFrame):
        staged = ScratchTable(memberships)
        self._members = assign_row_numbers(
            staged.rows.select("member").distinct(), ["member"]
        )
        indexed = lookup_join(staged.rows, self._members.rows, ["member"])
        overlap = Overlap(indexed.select("group", col("number").alias("member")))
        staged.discard()
        pairs = overlap.ordinary_pairs(ascending=True).filter(col("shared_crowds") == 0)
        edges = symmetrize_pairs(pairs, "member", "partner").withColumn("sign", lit(1))
        self._crowds, self._relay = overlap.crowds, None
        if self._crowds:
            self._relay = _LargeGroupAggregator(self._crowds)
            # Large-group sums include the member's own value, so cancel it with a negative self-loop.
            edges = edges.union(
                self._crowds.own.paths.select("member", "member", lit(-1))
            )
        self._store(edges)

    def _store(self, edges: DataFrame) -> None:
        self._stored_edges = ScratchTable(edges, count=count("*"))
        self._edges = SaltedRows(self._stored_edges.rows, ["partner"])

    def named(self, df: DataFrame) -> DataFrame:
        """Map the integer-encoded ``member`` column back to the original ids."""
        return (
            df.withColumnRenamed("member", "number")
            .join(self._members.rows, "number")
            .select(*df.columns)
        )

    def towards(self, members: DataFrame) -> "MemberGraph":
        """Return a copy that keeps only the stored edges into ``members``, which still receive the same messages."""
        pruned = copy(self)
        pruned._store(
            lookup_join(self._stored_edges.rows, members, ["member"], "left_semi")
        )
        return pruned

    def discard(self) -> None:
        """Free the stored edges."""
        self._stored_edges.discard()

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the edges for repeated calls to :meth:`send`."""
        with self._edges.pinned(), (
            self._relay.pinned() if self._relay else nullcontext()
        ):
            yield

    def send(self, values: DataFrame) -> DataFrame:
        """Send each ``member``'s ``value`` to its neighbours.

        The result has the same columns and holds partial sums: a member's rows add up to its neighbours' total.
        """
        joined = self._edges.join(values.withColumnRenamed("member", "partner"))
        messages = joined.select("member", (col("sign") * col("value")).alias("value"))
        return (
            union_by_name([messages, self._relay.send(values)])
            if self._relay
            else messages
        )

    @contextmanager
    def in_blocks(self) -> Iterator[tuple[Blocks, Callable[[RDD], RDD]]]:
        """Yield the member blocks and a vectorized :meth:`send`, which is cheaper when all members send repeatedly."""
        edges = self._stored_edges.rows.select("partner", "member", "sign").toDF(
            "source", "target", "sign"
        )
        hops, num_classes = self._relay.legs() if self._relay else ([], 0)
        num_edges = self._stored_edges.totals["count"] + sum(
            hop.count() for hop in hops
        )
        blocks = Blocks(
            edges.sparkSession,
            max(self._members.totals["count"], num_classes),
            num_edges,
        )
        with ExitStack() as stack:
            send_direct, *hop_fns = (
                stack.enter_context(blocks.sums_along(df)) for df in [edges, *hops]
            )

            def send_with_large_groups(values: RDD) -> RDD:
                large_group_sums = values
                for hop_fn in hop_fns:
                    large_group_sums = hop_fn(large_group_sums)
                return (
                    send_direct(values)
                    .join(large_group_sums, blocks.count)
                    .mapValues(sum)
                )

            yield blocks, send_with_large_groups if hops else send_direct

    def degrees(self) -> DataFrame:
        """Return the ``degree`` of each ``member`` that has neighbours."""
        counts = self._stored_edges.rows.select("member", col("sign").alias("value"))
        if self._relay:
            ones = self._crowds.own.paths.select("member", lit(1).alias("value"))
            counts = union_by_name([counts, self._relay.send(ones)])
        return counts.groupBy("member").agg(F.sum("value").alias("degree"))


def _propagate_residuals(state: RDD, send: Callable[[RDD], RDD], damping: float) -> RDD:
    """Add ``received`` to the state: each member's new residual if all residuals were added to the ranks."""
    sums = send(
        state.mapValues(
            lambda block: block["residual"] / np.maximum(block["degree"], 1)
        )
    )
    return state.join(sums, state.getNumPartitions()).mapValues(
        lambda pair: pair[0] | {"received": damping * pair[1]}
    )


def _progress(state: RDD, largest_residual: float) -> tuple[float, float, bool]:
    """Return the error and curvature that determine the next step size, and whether all ranks have converged.

    A uniform residual of ``1 - damping`` gives each rank an error equal to the rank itself, while that residual
    times the degree gives an error equal to the degree. The first bound gets 90% of the tolerance. Most of the
    rest goes to the second, so hubs need not be solved to the same absolute precision as other members.
    """

    def compute_block_stats(block: dict) -> tuple:
        fields = "degree", "rank", "residual", "received"
        degree, rank, residual, received = (
            block[field][block["degree"] > 0] for field in fields
        )
        return (
            np.sum(residual * residual / degree),
            np.sum(residual * (residual - received) / degree),
            np.max(
                (np.abs(received) / largest_residual - 0.9) / degree, initial=-np.inf
            ),
            np.min(0.09 * (rank + residual) / degree, initial=np.inf),
        )

    errors, curvatures, excesses, limits = zip(
        *state.values().map(compute_block_stats).collect()
    )
    return sum(errors), sum(curvatures), max(excesses) <= min(limits)


def _conjugate_gradient_step(state: RDD, step: float, momentum: float) -> RDD:
    """Return the state after one conjugate gradient iteration."""

    def update_block(block: dict) -> dict:
        direction = block["residual"] + momentum * block["direction"]
        effect = block["residual"] - block["received"] + momentum * block["effect"]
        updates = {
            "rank": block["rank"] + step * direction,
            "residual": block["residual"] - step * effect,
        }
        return {
            "degree": block["degree"],
            "direction": direction,
            "effect": effect,
            **updates,
        }

    return state.mapValues(update_block)


def page_rank(
    graph: MemberGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``member``, ``degree`` and ``rank``. Ranks average 1, with a relative error of at most ``tolerance``.

    The graph is undirected, so the PageRank equation is symmetric once scaled by degree, and the conjugate gradient
    method solves it in about a third as many iterations as the power method. In the Chronopoulos-Gear variant, each
    iteration only sends each member's ``residual`` to its neighbours; the rest of the state stays cached in its
    blocks. There are few iterations, so Spark can recompute a lost block from its lineage.
    """
    if not 0 < tolerance <= 0.1:
        raise ValueError("The tolerance must be above 0 and at most 0.1")

    def init_block(degree: np.ndarray) -> dict:
        zeros = dict.fromkeys(("rank", "direction", "effect"), np.zeros_like(degree))
        return {"degree": degree, "residual": (1 - damping) * (degree > 0), **zeros}

    with graph.in_blocks() as (blocks, send):
        prev_state = next_state = (
            send(blocks.ones())
            .mapValues(init_block)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        prev_error, step = math.inf, 1.0
        while True:
            state = _propagate_residuals(next_state, send, damping).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            error, curvature, has_converged = _progress(
                state, (1 - damping) * tolerance
            )
            prev_state.unpersist()
            if has_converged:
                break
            momentum = error / prev_error
            step = error / (curvature - momentum * error / step)
            prev_state, next_state, prev_error = (
                state,
                _conjugate_gradient_step(state, step, momentum),
                error,
            )
        solution = state.mapValues(
            lambda block: (block["degree"], block["rank"] + block["residual"])
        )
        ranks = materialize(
            blocks.rows(solution, "degree", "rank").filter(col("degree") > 0)
        )
        state.unpersist()
    return graph.named(
        ranks.select(col("node").alias("member"), col("degree").cast("bigint"), "rank")
    )


def k_core(graph: MemberGraph, min_degree: int) -> DataFrame:
    """Find the largest subgraph in which every member has at least ``min_degree`` neighbours.

    Returns ``member``, ``core_degree`` and ``degree``. Members below the threshold are peeled iteratively. Each
    iteration traverses only their edges and writes a delta of the members that lose a neighbour. Whenever half of the
    members have been removed, the remaining members and their incoming edges are compacted, so all rewrites together
    cost no more than the initial write. Between compactions the edges are not reshuffled, and neither are the members
    unless an iteration affects too many of them to broadcast.
    """
    is_peeled = col("core_degree") < min_degree

    def write_state(members: DataFrame) -> ScratchTable:
        peeled_degree_sum = F.sum(when(is_peeled, col("degree")))
        return ScratchTable(
            members,
            members=count("*"),
            peeled=count_if(is_peeled),
            reach=peeled_degree_sum,
        )

    def get_latest(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("core_degree").columns).agg(
            F.min("core_degree").alias("core_degree")
        )

    def compact(tables: list[ScratchTable], predicate: Column) -> ScratchTable:
        merged = write_state(
            get_latest(union_by_name(table.rows for table in tables)).filter(predicate)
        )
        for table in tables:
            table.discard()
        return merged

    delta = write_state(graph.degrees().withColumn("core_degree", col("degree")))
    history, num_peeled, subgraph = [], 0, graph
    with ExitStack() as stack:
        stack.enter_context(subgraph.pinned())
        while delta.totals["peeled"]:
            history, num_peeled = [*history, delta], num_peeled + delta.totals["peeled"]
            messages = subgraph.send(
                delta.rows.filter(is_peeled).select("member", lit(1).alias("value"))
            )
            decrements = messages.groupBy("member").agg(F.sum("value").alias("lost"))
            if delta.totals["reach"] <= MAX_BROADCAST_KEYS:
                decrements = broadcast(decrements)
            affected = get_latest(
                union_by_name(t.rows for t in history).join(decrements, "member")
            ).filter(~is_peeled)
            delta = write_state(
                affected.withColumn(
                    "core_degree", col("core_degree") - col("lost")
                ).drop("lost")
            )
            if (
                delta.totals["peeled"]
                and 2 * num_peeled >= history[0].totals["members"]
            ):
                history, num_peeled, prev_subgraph = (
                    [compact(history, ~is_peeled)],
                    0,
                    subgraph,
                )
                stack.close()
                subgraph = prev_subgraph.towards(history[0].rows)
                stack.enter_context(subgraph.pinned())
                if prev_subgraph is not graph:
                    prev_subgraph.discard()
            elif len(history) > _MAX_CHANGE_TABLES:
                history = [history[0], compact(history[1:], lit(True))]
    members = get_latest(union_by_name(table.rows for table in [*history, delta]))
    return graph.named(
        members.filter(~is_peeled).select("member", "core_degree", "degree")
    )
