"""Exact substring deduplication using run-length indexes over shards of the corpus.

The corpus is too large to index in one task, so it is sharded to co-locate identical *windows* (substrings of the
minimum repeat length). A window's *anchor* is its minimizer: the smallest hash of its substrings of a fixed shorter
length, which depends only on its content. Consecutive windows with the same anchor form a *segment*. All segments with
a given anchor are routed to the shard of the first text containing it, which keeps near duplicates together in long
chunks. Anchors that occur only once are skipped. Each shard is indexed, and its matching statistics identify repeats.

An anchor that is too frequent for one shard is a hot key (``is_crowded``), and its segments are salted across several
shards. Each reports its local repeats and forwards one occurrence of every distinct window to the next pass. Later
passes reshard by longer anchors, up to the full window, so shards stay small and no match is lost.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cinelake.llm.batches import flat_map
from cinelake.llm.characters import RollingHasher
from cinelake.llm.columns import digest, null_to_empty, pack_rows, unpack_rows
from cinelake.llm.run_index import RunLengthIndex
from cinelake.llm.spans import replace_spans, merge_spans
from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import lookup_join
from cinelake.sources.scratch import ScratchTable, materialize

# Anchors with more segments than this are treated as hot keys.
MAX_SEGMENTS = 256

# A shard is keyed by a range of 2 ** 11 windows in one text, so it holds at most about MAX_SEGMENTS such ranges.
_STRETCH_BITS, _STRETCHES_PER_TEXT = 11, 1 << 20
# Small shards are batched into one index of up to about this size, so that sorting fits in the CPU cache.
_INDEX_BYTES = 50_000
_WINDOWS_AT_ONCE, _PERIODIC_CUT = 1 << 16, 512
# Each full-window pass reduces a window's occurrences at least 100-fold, so no hot keys remain after this many.
_WHOLE_WINDOW_PASSES = 8

# Join key for a part of a text: the text's digest and the part's starting byte offset.
_PART_KEY = ["key", "offset"]


class _TextChunk(NamedTuple):
    """Consecutive windows of a text, starting at ``first``. With ``has_copy``, it also represents a duplicate text."""

    shard: int
    key: bytes
    first: int
    is_crowded: bool
    has_copy: bool
    data: bytes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_segments(
    parts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each segment's ``first`` and ``last`` window, its ``anchor``, and whether that ``recurs`` within it."""

    def generate_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = RollingHasher()
        for key, offset, data in rows:
            for start in range(0, len(data) - window_bytes + 1, _WINDOWS_AT_ONCE):
                block = np.frombuffer(data, np.uint8)[
                    start : start + _WINDOWS_AT_ONCE + window_bytes - 1
                ]
                hashes = hasher.sliding(block, anchor_bytes).view(np.int64)
                anchors = _sliding_minimum(hashes, window_bytes - anchor_bytes + 1)
                is_start = np.append(True, anchors[1:] != anchors[:-1])
                # In periodic text, the minimum hash stays the same after one occurrence slides out of the window.
                recurs = np.append(
                    (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:], False
                )
                is_start[_PERIODIC_CUT::_PERIODIC_CUT] |= (
                    np.diff(anchors[::_PERIODIC_CUT]) == 0
                )
                first_windows = np.flatnonzero(is_start)
                last_windows = np.append(first_windows[1:], len(anchors)) - 1
                recurs_in_segment = np.logical_or.reduceat(recurs, first_windows)
                yield key, offset, start + first_windows, start + last_windows, anchors[
                    first_windows
                ], recurs_in_segment

    array_fields = "first array<bigint>, last array<bigint>, anchor array<bigint>, recurs array<boolean>"
    segment_arrays = flat_map(
        parts, generate_segments, f"key binary, offset int, {array_fields}"
    )
    return segment_arrays.select(
        *_PART_KEY, inline(arrays_zip("first", "last", "anchor", "recurs"))
    )


def _assign_shards(segments: DataFrame, max_segments: float) -> DataFrame:
    """Assign a ``shard`` and an ``is_crowded`` flag to each segment with a repeated anchor, grouped by part."""
    range_id = xxhash64(*_PART_KEY).bitwiseAND(-_STRETCHES_PER_TEXT) + shiftright(
        "first", _STRETCH_BITS
    )
    num_salts = col("lanes")
    # Round up to a power of two so that adjacent anchors usually route a range to the same shard.
    num_salts_expr = F.pow(
        2, ceil(log2(greatest(col("segments") / max_segments, lit(1))))
    ).cast("bigint")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            count("*").alias("segments"),
            F.max("recurs").alias("recurs"),
            F.min(range_id).alias("home"),
        )
        .filter((col("segments") > 1) | col("recurs"))
        .select("anchor", "home", num_salts_expr.alias("lanes"))
    )
    shard = xxhash64("home", num_salts, pmod(xxhash64(range_id), num_salts))
    route = struct(
        "first", "last", shard.alias("shard"), (num_salts > 1).alias("is_crowded")
    )
    return (
        lookup_join(segments, repeated_anchors, ["anchor"])
        .groupBy(*_PART_KEY)
        .agg(sort_array(collect_set(route)).alias("routes"), count("*").alias("seen"))
        .select(*_PART_KEY, "routes", (col("seen") > size("routes")).alias("has_copy"))
    )


def _extract_chunks(
    parts: DataFrame, routes: DataFrame, window_bytes: int
) -> DataFrame:
    """Extract routed segments' bytes, merging adjacent segments of a shard and deduplicating texts within each task."""

    def generate_chunks(rows: Iterator[tuple]) -> Iterator[_TextChunk]:
        seen_parts = set()
        for key, offset, data, part_routes, has_copy in rows:
            if (key, offset) in seen_parts:
                continue
            seen_parts.add((key, offset))
            merged = []
            for first, last, *destination in map(dict.values, part_routes):
                if merged and merged[-1][1:] == [first - 1, *destination]:
                    merged[-1][1] = last
                else:
                    merged.append([first, last, *destination])
            for first, last, shard, is_hot in merged:
                yield _TextChunk(
                    shard,
                    key,
                    offset + first,
                    is_hot,
                    has_copy,
                    data[first : last + window_bytes],
                )

    schema = "shard bigint, key binary, first int, is_crowded boolean, has_copy boolean, data binary"
    return flat_map(
        lookup_join(parts, routes, _PART_KEY), generate_chunks, schema, whole_task=True
    )


def _search_chunks(chunks: Sequence[_TextChunk], window_bytes: int) -> Iterator[tuple]:
    """Index a batch of shards, then yield the runs of repeated windows and the parts to search in the next pass."""
    index = RunLengthIndex(
        [chunk.data for chunk in chunks]
        + [chunk.data for chunk in chunks if chunk.has_copy]
    )

    def find_runs(mask: np.ndarray) -> Iterator[tuple[_TextChunk, int, int]]:
        bounds = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
        chunk_indices = np.searchsorted(index.starts, bounds[:, 0], side="right") - 1
        chunk_runs = zip(
            chunk_indices.tolist(),
            (bounds - index.starts[chunk_indices, None]).tolist(),
        )
        return (
            (chunks[i], start, end) for i, (start, end) in chunk_runs if i < len(chunks)
        )

    matches_previous, matches_next = index.matching_statistics() >= window_bytes
    for chunk, start, end in find_runs(matches_previous | matches_next):
        yield chunk.key, chunk.first + start, chunk.first + end - 1, None

    is_hot = np.zeros(len(matches_previous), bool)
    for chunk, start in zip(chunks, index.starts.tolist()):
        is_hot[start : start + len(chunk.data) - window_bytes + 1] = chunk.is_crowded
    for chunk, start, end in find_runs(is_hot & ~matches_previous):
        yield chunk.key, chunk.first + start, None, chunk.data[
            start : end + window_bytes - 1
        ]


def _search_shards(chunks: DataFrame, window_bytes: int) -> DataFrame:
    """Return repeated window ranges (``first`` to ``last``) and the next pass's ``data``, starting at ``first``."""

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        buffer, buffered_bytes = [], 0
        for _, shard_chunks in groupby(
            map(_TextChunk._make, rows), attrgetter("shard")
        ):
            for chunk in dict.fromkeys(shard_chunks):
                buffer.append(chunk)
                buffered_bytes += len(chunk.data) * (1 + chunk.has_copy)
            if buffered_bytes >= _INDEX_BYTES:
                yield from _search_chunks(buffer, window_bytes)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from _search_chunks(buffer, window_bytes)

    sharded_df = chunks.repartition("shard").sortWithinPartitions("shard")
    return flat_map(
        sharded_df,
        search_partition,
        "key binary, first int, last int, data binary",
        whole_task=True,
    )


def _find_repeated_windows(parts: DataFrame, window_bytes: int) -> DataFrame:
    """Find the ranges (``first`` to ``last``) of repeated windows for each ``key``. Ranges may overlap."""
    anchor_lengths = [
        math.ceil(window_bytes / 3),
        window_bytes - window_bytes // 16,
        *[window_bytes] * _WHOLE_WINDOW_PASSES,
    ]
    results = []
    for pass_number, anchor_bytes in enumerate(anchor_lengths, 1):
        segments = ScratchTable(_split_into_segments(parts, window_bytes, anchor_bytes))
        routes = ScratchTable(
            _assign_shards(
                segments.rows,
                MAX_SEGMENTS if pass_number < len(anchor_lengths) else math.inf,
            )
        )
        segments.discard()
        pass_result = ScratchTable(
            _search_shards(
                _extract_chunks(parts, routes.rows, window_bytes), window_bytes
            ),
            again=count("data"),
        )
        routes.discard()
        results.append(pass_result.rows.select("key", "first", "last").dropna())
        if not pass_result.totals["again"]:
            break
        parts = pass_result.rows.select(
            "key", col("first").alias("offset"), "data"
        ).dropna()
    return union_by_name(results)


def _merge_repeat_ranges(ranges: DataFrame, window_bytes: int) -> DataFrame:
    """Merge the window ranges of each ``key`` into maximal byte spans, returned as ``repeats``."""
    spans = ranges.select(
        "key", col("first").alias("start"), (col("last") + window_bytes).alias("end")
    )
    return merge_spans(spans, "key").withColumnRenamed("spans", "repeats")


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Add the repeated spans (``repeats``) and the bytes left after removing them (``kept``) to each row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs at another position
    in any document, including overlapping occurrences in the same one. All occurrences are removed, even the first.
    ``repeats`` lists the maximal removed spans by ``start`` and exclusive ``end``. ``kept`` is binary because a span
    boundary can split a multi-byte character.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and ids are ignored. The added columns
    overwrite existing columns of the same name. Empty input returns no rows.
    """
    text_bytes = null_to_empty("text").cast("binary")
    texts = docs.select(
        digest(text_bytes).alias("key"),
        lit(0).alias("offset"),
        text_bytes.alias("data"),
    )
    repeats = materialize(
        _merge_repeat_ranges(_find_repeated_windows(texts, min_bytes), min_bytes)
    )
    joined_df = lookup_join(
        pack_rows(docs, key=digest(text_bytes)), repeats, ["key"], "left"
    )
    remaining_bytes = replace_spans(null_to_empty("row.text"), col("repeats"))
    return unpack_rows(
        joined_df, repeats=coalesce("repeats", array()), kept=remaining_bytes
    )
