"""Detect benchmark contamination in a training corpus using seed-and-extend alignment.

*Seeds* are the word n-grams of the benchmark items. A single scan extracts the passages around seed hits, which are
joined to the items and aligned, so copies with substituted, inserted or deleted words are also detected. Frequent
seeds are never pruned, because an item that is often copied with edits makes its own seeds frequent. The benchmark
need not fit in task memory: each task holds only a bounded-size filter, and the join removes its false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
)

from cinelake.llm.alignment import MATCH, align
from cinelake.llm.batches import flat_map
from cinelake.llm.characters import (
    SPACE,
    RollingHasher,
    blocks,
    normalize_code_points,
    build_translation_table,
)
from cinelake.llm.columns import digest, null_to_empty, pack_rows, unpack_rows
from cinelake.operators.skew import lookup_join
from cinelake.sources.scratch import ScratchTable, materialize

# The seed filter uses one byte per slot, so this caps it at 64 MB regardless of benchmark size.
MAX_FILTER_BITS = 26
# Alignment cost is quadratic in length, so longer items are split into overlapping chunks of this many words.
PART_WORDS = 256

# Kana and CJK ideographs are written without spaces, so each character is treated as a word.
_UNSPACED_FROM, _UNSPACED_TO = 0x3040, 0x9FFF


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for reporting a passage as a leaked benchmark item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. Case and
    punctuation are ignored.

    Attributes:
        seed_words: Seed length in words. A leak must contain an intact seed, so shorter items are never reported.
        min_similarity: Required fraction of the item's maximum possible score.
        min_words, enough_words: Lower and upper bounds on the score threshold, measured in matching words.
            Items shorter than ``min_words`` must match in full.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 6
    enough_words: int = 13


class _TextHasher:
    """Tokenizes text and hashes its words and seed n-grams."""

    def __init__(self, seed_words: int):
        self.seed_words = seed_words
        self._table = build_translation_table("LMN")
        self._hasher = RollingHasher()

    def words(self, text: str | None) -> np.ndarray:
        """Return the hash of each word in the text."""
        hashes = [np.empty(0, np.uint64)]
        for block in blocks(text):
            code_points = normalize_code_points(block, self._table)
            is_word = code_points != SPACE
            is_joinable = is_word & (
                (code_points < _UNSPACED_FROM) | (code_points > _UNSPACED_TO)
            )
            is_break = ~(is_joinable[1:] & is_joinable[:-1])
            starts = np.flatnonzero(is_word[1:] & is_break) + 1
            ends = np.flatnonzero(is_word[:-1] & is_break) + 1
            hashes.append(self._hasher.between(code_points, starts, ends))
        return np.concatenate(hashes).view(np.int64)

    def seeds(self, words: np.ndarray) -> np.ndarray:
        """Return the hash of each seed n-gram, ordered by start position."""
        return self._hasher.sliding(words.view(np.uint64), self.seed_words).view(
            np.int64
        )


def _hash_benchmark_items(benchmark: DataFrame, hasher: _TextHasher) -> DataFrame:
    """Compute the ``words`` and ``seeds`` hashes of each distinct benchmark text, splitting long texts into chunks."""

    def hash_items(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, item_id, text in rows:
            words = hasher.words(text)
            last_start = max(len(words) - PART_WORDS, 0)
            for start in [*range(0, last_start, PART_WORDS // 2), last_start]:
                chunk = words[start : start + PART_WORDS]
                yield (key, start), item_id, len(chunk), chunk, hasher.seeds(chunk)

    deduplicated = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select(_text_key(), "item_id", "text")
    )
    schema = """
        item struct<key: binary, start: int>, item_id bigint, item_words int, words array<bigint>, seeds array<bigint>
    """
    return flat_map(deduplicated, hash_items, schema)


def _build_seed_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a lookup table from a seed's low bits to log2 of its search radius, rounded up, or 0 for unused slots."""
    num_slots = 1 << min(MAX_FILTER_BITS, count.bit_length() + 10)
    log2_radius = ceil(log2(2 * F.max("item_words"))).cast("tinyint")
    used_slots = (
        seeds.groupBy(col("seed").bitwiseAND(num_slots - 1).cast("int"))
        .agg(log2_radius)
        .toArrow()
    )
    seed_filter = np.zeros(num_slots, np.uint8)
    seed_filter[used_slots.column(0).to_numpy()] = used_slots.column(1).to_numpy()
    return seed_filter


def _extract_candidate_passages(
    docs: DataFrame, hasher: _TextHasher, seed_filter: np.ndarray
) -> DataFrame:
    """Extract the span within the search radius of each seed hit, merging overlapping spans into one passage."""

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            words = hasher.words(text)
            seeds = hasher.seeds(words)
            log2_radius = seed_filter[seeds & (len(seed_filter) - 1)]
            hits = np.flatnonzero(log2_radius)
            if not len(hits):
                continue
            radius = 1 << log2_radius[hits].astype(np.int64)
            starts = np.maximum(np.minimum.accumulate((hits - radius)[::-1])[::-1], 0)
            ends = np.maximum.accumulate(hits + radius)
            for group in np.split(
                np.arange(len(hits)), np.flatnonzero(starts[1:] > ends[:-1]) + 1
            ):
                start = int(starts[group[0]])
                end = ends[group[-1]]
                yield key, start, words[start:end], seeds[hits[group]], (
                    hits[group] - start
                ).astype(np.int32)

    schema = "text_key binary, first_word int, passage array<bigint>, seed array<bigint>, place array<int>"
    return flat_map(
        docs.select(_text_key().alias("text_key"), "text"), extract_passages, schema
    )


def _text_key() -> Column:
    return digest(null_to_empty("text"))


def _score_alignment(item: Column, passage: Column) -> Column:
    def to_sequences(column: pa.Array) -> list[np.ndarray]:
        return np.split(
            column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
        )[:-1]

    def apply(items: pa.Array, passages: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            align(to_sequences(items), to_sequences(passages)), ["score", "end"]
        )

    return arrow_udf(apply, "struct<score: int, end: int>")(item, passage)


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the ``leaks`` of each contaminated ``text_key``, materialized so Spark has accurate size statistics."""
    hasher = _TextHasher(config.seed_words)
    item_table = ScratchTable(
        _hash_benchmark_items(benchmark, hasher), seeds=F.sum(size("seeds"))
    )
    items = item_table.rows
    num_seeds = item_table.totals["seeds"] or 0
    seeds = items.select(
        "item", "item_words", posexplode("seeds").alias("item_place", "seed")
    )
    passages = materialize(
        _extract_candidate_passages(docs, hasher, _build_seed_filter(seeds, num_seeds))
    )

    # Group hits by the item's implied start offset into item-length buckets, so each bucket is aligned only once.
    passage_keys = ["text_key", "first_word"]
    item_length = col("item_words")
    offset_bucket = floor((col("place") - col("item_place")) / item_length).cast("int")
    hits = passages.select(
        *passage_keys, inline(arrays_zip("seed", "place"))
    ).distinct()
    seed_matches = lookup_join(hits, seeds, ["seed"])
    candidates = seed_matches.select(
        *passage_keys, "item", item_length, offset_bucket.alias("stretch")
    ).distinct()
    window_start = greatest((col("stretch") - 1) * item_length, lit(0))
    windows = lookup_join(
        candidates,
        passages.select(*passage_keys, "passage").dropDuplicates(passage_keys),
        passage_keys,
    ).select(
        "text_key",
        "item",
        (col("first_word") + window_start).alias("first_word"),
        F.slice("passage", window_start + 1, 4 * item_length).alias("passage"),
    )
    aligned = lookup_join(windows, items, ["item"]).withColumn(
        "best", _score_alignment(col("words"), col("passage"))
    )
    end_word = (col("first_word") + col("best.end")).alias("end_word")
    best_alignments = aligned.groupBy(
        "text_key", "item.key", "item_id", "item_words"
    ).agg(F.max(struct("best.score", end_word)).alias("best"))

    required_words = greatest(
        config.min_similarity * item_length, least(item_length, lit(config.min_words))
    )
    similarity = col("best.score") / (MATCH * item_length)
    leak = struct(
        "item_id", "best.score", similarity.alias("similarity"), "best.end_word"
    )
    return materialize(
        best_alignments.filter(
            col("best.score") >= MATCH * least(required_words, lit(config.enough_words))
        )
        .groupBy("text_key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the ``doc_id`` and a ``leaks`` array for each row of ``docs``. The array is empty for clean documents.

    Each leak holds the ``item_id`` of the ``benchmark`` row, the alignment ``score``, a ``similarity`` from 0 to 1, and
    ``end_word``, the exclusive word offset where the match ends in the document. Items with identical text are
    reported under their lowest ID, and long items by their best-matching chunk.

    Null and empty texts never match on either side. Duplicate rows and null IDs are preserved, and other columns are
    ignored. If the benchmark is empty, every document is clean.
    """
    doc_keys = docs.select("doc_id", _text_key().alias("text_key"))
    joined = lookup_join(
        doc_keys, _find_leaks_by_text(docs, benchmark, config), ["text_key"], "left"
    )
    return joined.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` detects a leak, leaving the rest unchanged."""
    leaks = _find_leaks_by_text(docs, benchmark, config)
    return unpack_rows(
        lookup_join(
            pack_rows(docs, text_key=_text_key()), leaks, ["text_key"], "left_anti"
        )
    )
