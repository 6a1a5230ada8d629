"""Near-duplicate document detection using SimHash fingerprints and deletion-variant signatures.

Two fingerprints within Hamming distance ``d`` differ by at most one bit in one of ``d // 2 + 1`` segments. Each segment
is indexed once per bit, with that bit masked out, so such a pair shares a variant (Zhang et al., "HmSearch"). Equal
variants are bucketed by sorting, and candidate pairs are then verified. Oversized buckets skip pairwise comparison and
are split again by variants of their remaining bits, without losing any matches.
"""

import math
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, xxhash64

from cinelake.llm.batches import per_row
from cinelake.llm.characters import blocks
from cinelake.llm.columns import pack_rows, unpack_rows
from cinelake.operators.connectivity import find_component_roots
from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import lookup_join
from cinelake.session import get_shuffle_partitions
from cinelake.sources.scratch import ScratchTable, materialize

BITS = 64
HASH_SEED = 42
# Maximum number of fingerprints per variant to compare pairwise. Larger buckets are split further.
MAX_BUCKET = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle counts as one shingle.
    """
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for block in blocks(text, whole_words=True):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + block.encode().lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), "big", signed=True
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _variant_masks(max_distance: int) -> list[list[int]]:
    """Build the deletion-variant masks for each split level: every segment's mask with one bit cleared.

    Each level assigns bits to segments by a different digit of the bit position, so it subdivides earlier segments.
    """
    num_segments = max_distance // 2 + 1
    num_digits = (
        1 if num_segments == 1 else math.ceil(math.log2(BITS) / math.log2(num_segments))
    )
    levels = []
    for digit in range(num_digits):
        segment_ids = [bit // num_segments**digit % num_segments for bit in range(BITS)]
        masks = [
            sum(1 << bit for bit in range(BITS) if segment_ids[bit] == segment)
            for segment in range(num_segments)
        ]
        if all(masks):
            variants = np.array(
                [masks[segment_ids[bit]] ^ (1 << bit) for bit in range(BITS)], np.uint64
            )
            levels.append(variants.view(np.int64).tolist())
    return levels


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair, compressing paths so every node points to the smallest node in its set."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _find_spanning_edges(
    fingerprints: np.ndarray, num_following: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprints pairwise within each bucket and return an edge from each non-root node to its root."""
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(unique_fingerprints))
    rows = np.arange(len(fingerprints))
    for offset in range(1, num_following.max(initial=0) + 1):
        rows = rows[num_following[rows] >= offset]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        parents = _union_sets(parents, nodes[matches], nodes[matches + offset])
    is_non_root = parents != np.arange(len(unique_fingerprints))
    return unique_fingerprints[is_non_root], unique_fingerprints[parents[is_non_root]]


def _join_variants(
    variants: DataFrame, max_distance: int, max_bucket_size: float
) -> DataFrame:
    """Return verified (``node``, ``neighbour``) edges, plus (``node``, ``mask``) rows for oversized buckets."""

    def build_batch(
        nodes: np.ndarray, neighbours: np.ndarray | None, masks: np.ndarray | None
    ) -> pa.RecordBatch:
        columns = (
            pa.nulls(len(nodes), pa.int64()) if array is None else array
            for array in (nodes, neighbours, masks)
        )
        return pa.record_batch(list(columns), ["node", "neighbour", "mask"])

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = fingerprints = np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                masks = np.append(masks, batch["mask"].to_numpy())
                fingerprints = np.append(fingerprints, batch["node"].to_numpy())
            keys = fingerprints & masks
            ends = np.append(
                np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1,
                len(fingerprints),
            )
            sizes = np.diff(ends, prepend=0)
            # The last bucket may continue in the next batch. Carry it over, or just enough rows to detect overflow.
            num_pending = (
                0 if batch is None else int(min(sizes[-1], max_bucket_size + 1))
            )
            rows = np.arange(len(fingerprints) - num_pending)
            bucket_size = np.repeat(sizes, sizes)[rows]
            num_following = np.repeat(ends, sizes)[rows] - rows - 1
            oversized = rows[bucket_size > max_bucket_size]
            candidates = rows[(bucket_size > 1) & (bucket_size <= max_bucket_size)]
            yield build_batch(fingerprints[oversized], None, masks[oversized])
            yield build_batch(
                *_find_spanning_edges(
                    fingerprints[candidates], num_following[candidates], max_distance
                ),
                None,
            )
            masks = masks[len(rows) :]
            fingerprints = fingerprints[len(rows) :]

    bucket_keys = [col("mask"), col("node").bitwiseAND(col("mask"))]
    bucketed_df = variants.repartition(*bucket_keys).sortWithinPartitions(
        *reversed(bucket_keys)
    )
    return bucketed_df.mapInArrow(
        join_partition, "node bigint, neighbour bigint, mask bigint"
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``node``, ``neighbour``) edges spanning exactly the connected components of similar fingerprints."""
    nodes = fingerprints.select(
        col("fingerprint").alias("node"), lit(0).cast("bigint").alias("mask")
    )
    levels, edges = _variant_masks(max_distance), []
    for masks in levels:
        segments = explode(
            F.array(*(lit(mask).cast("bigint") for mask in masks))
        ).alias("segment")
        # Repartition explicitly: Spark would size tasks for the fingerprints, not for the 64x explode into variants.
        partitioned_df = nodes.distinct().repartition(
            get_shuffle_partitions(nodes.sparkSession), "node"
        )
        variants = partitioned_df.select("node", "mask", segments)
        variants = variants.select(
            "node", col("mask").bitwiseOR(col("segment")).alias("mask")
        )
        if edges:
            variants = variants.distinct()
        # The last level needs no size limit: so few bits can still vary that every bucket is small.
        joined_df = _join_variants(
            variants, max_distance, math.inf if masks is levels[-1] else MAX_BUCKET
        )
        level_result = ScratchTable(joined_df, crowded=count("mask"))
        edges.append(level_result.rows.select("node", "neighbour").dropna())
        if not level_result.totals["crowded"]:
            break
        nodes = level_result.rows.select("node", "mask").dropna()
    return union_by_name(edges)


def _member_key(docs: DataFrame) -> Column:
    """Build a row key that is shared only by exact duplicates and sorts by id, nulls last."""
    columns = (
        col(f"`{name.replace('`', '``')}`").cast("string") for name in docs.columns
    )
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id"),
        xxhash64(*columns).alias("row_hash"),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``member`` key, ``fingerprint``, and the ``root`` fingerprint of its connected component."""
    fingerprint_udf = per_row(lambda text: fingerprint(text, shingle_words), "bigint")
    fingerprints = materialize(
        docs.select(
            _member_key(docs).alias("member"),
            fingerprint_udf("text").alias("fingerprint"),
        )
    )
    roots = (
        find_component_roots(find_near_duplicate_edges(fingerprints, max_distance))
        .select("node", "leader")
        .toDF("fingerprint", "root")
    )
    joined_df = lookup_join(fingerprints, roots, ["fingerprint"], "left")
    return materialize(joined_df.withColumn("root", coalesce("root", "fingerprint")))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``. A
    component's id is its smallest ``doc_id``, and is null only if all its ids are null. Null or blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved and counted, but duplicate texts add no
    matching cost. Empty input returns no rows.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    components = assignments.groupBy("root").agg(
        F.min("member.doc_id").alias("component_id"), count("*").alias("component_size")
    )
    joined_df = lookup_join(assignments, components, ["root"])
    return joined_df.select(
        "member.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by row hash, and null ids sort last.
    """
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min("member").alias("member"))
    )
    # Use top-level columns as join keys so the join reuses the window's shuffle.
    join_keys = {
        "id": coalesce("member.doc_id", lit(0)),
        "row_hash": col("member.row_hash"),
    }
    # Spark also applies the row number filter before the shuffle, so each task emits one copy of a duplicated row.
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy("row.doc_id")
    )
    keyed_df = pack_rows(docs, member=_member_key(docs)).withColumns(join_keys)
    deduplicated_df = keyed_df.withColumn("number", row_number).filter(
        col("number") == 1
    )
    return unpack_rows(
        deduplicated_df.join(
            representatives.withColumns(join_keys), list(join_keys), "left_semi"
        )
    )
