"""Upsample and downsample documents to each source's target share of words. No Python runs on executors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cinelake.llm.columns import null_to_empty, pack_rows, unpack_rows
from cinelake.operators.ordering import with_running_total
from cinelake.operators.skew import lookup_join
from cinelake.sources.scratch import ScratchTable, materialize

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0. Alternatively, a sequence of
            weights assigned round-robin to the sources in code point order, with the null source last.
        volume: Target word count of the mixture, as a multiple of the corpus word count.
        max_epochs: Maximum sampling rate for any source. The excess is redistributed to the other sources by weight.
        seed: Seed for sampling which documents get an extra copy for the fractional part of the rate.
        tolerance, trials: A few long documents can cause a large sampling error in a small source. A source whose
            relative error exceeds ``tolerance`` is resampled, for up to ``trials`` attempts in total. If none is
            within tolerance, the closest is used.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    tolerance: float = 0.01
    trials: int = 24


def _sampling_columns(seed: int) -> dict[str, Column]:
    """Return columns for the word count, the sampling hash, and a null-safe source join key that sorts nulls last."""
    return {
        "size": regexp_count(null_to_empty("text"), lit(_WORD)).cast("bigint"),
        "ticket": xxhash64(lit(seed), "doc_id", "text"),
        "key": struct(col("source").isNull().alias("is_null"), col("source")),
    }


def _assign_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("key.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered_df = with_running_total(
        materialize(sources_df), [], ["key"], lit(1), "number"
    )
    index = (col("number") % len(weights)).cast("int")
    return numbered_df.select(
        *sources_df.columns,
        lit([float(weight) for weight in weights])[index].alias("weight")
    )


def _compute_source_targets(
    doc_stats_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each source's ``key``, ``source_size`` and ``target``. Only aggregates are collected to the driver."""
    sizes_df = doc_stats_df.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = ScratchTable(
        _assign_weights(sizes_df, config.weights),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    target_words = config.volume * (sources.totals["words"] or 0)
    cap = float(config.max_epochs) * col("source_size")

    # Water-filling: raise the words per unit of weight as sources hit their caps, until no more sources are capped.
    words_per_weight = 0.0
    num_capped = 0
    capped_words = 0.0
    uncapped_weight = sources.totals["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (target_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
        is_capped = cap <= words_per_weight * col("weight")
        num_capped, capped_words, uncapped_weight = sources.rows.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped:
            break
    return sources.rows.select(
        "key",
        "source_size",
        least(cap, words_per_weight * col("weight")).alias("target"),
    )


def _copy_count(trial: Column) -> Column:
    """Return ``floor(rate)``, plus one if the document's random draw for this trial is below the fractional part."""
    draw = shiftrightunsigned(xxhash64("ticket", trial.cast("int")), 11) / 2.0**53
    return (floor("rate") + (draw < col("rate") - floor("rate")).cast("int")).cast(
        "int"
    )


def _select_source_trials(doc_stats_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's target, sampling ``rate`` and selected ``trial``. All trials are aggregated in one pass."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates_df = _compute_source_targets(doc_stats_df, config).withColumn("rate", rate)
    target = col("target")
    sampled_words = array(
        *(
            F.sum(_copy_count(lit(trial)) * col("size"))
            for trial in range(config.trials)
        )
    )
    trials_df = (
        lookup_join(doc_stats_df, rates_df, ["key"])
        .groupBy(*rates_df.columns)
        .agg(sampled_words.alias("taken"))
    )
    errors = transform(
        "taken",
        lambda num_words: greatest(
            F.abs(num_words - target), config.tolerance * target
        ),
    )
    return materialize(
        trials_df.select(
            *rates_df.columns,
            (array_position(errors, array_min(errors)) - 1).alias("trial")
        )
    )


def _measure_documents(docs_df: DataFrame, seed: int) -> DataFrame:
    return materialize(
        docs_df.select(
            "doc_id",
            *(column.alias(name) for name, column in _sampling_columns(seed).items())
        )
    )


def _with_copies(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    return lookup_join(df, sources_df, ["key"]).withColumn(
        "copies", _copy_count(col("trial"))
    )


def plan_mixture(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each input row.

    A source's sampling rate is its target divided by its size. Each document gets ``floor(rate)`` copies, plus one if
    a hash of the seed, its id and its text falls below the fractional part. This keeps the result deterministic across
    reruns and task retries.

    Null text counts as zero words, and a source with no words gets no copies. A null source is treated as its own
    source. Duplicate rows are all counted and sampled identically. Other columns are ignored, and empty input returns
    no rows.
    """
    doc_stats_df = _measure_documents(docs_df, config.seed)
    plan_df = _with_copies(doc_stats_df, _select_source_trials(doc_stats_df, config))
    return plan_df.select(
        "doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture described by :func:`plan_mixture`, emitting each full row once per copy.

    Adds ``epoch``, the zero-based index of each copy, overwriting any existing column with that name.
    """
    plan_df = _with_copies(
        pack_rows(docs_df, **_sampling_columns(config.seed)),
        _select_source_trials(_measure_documents(docs_df, config.seed), config),
    )
    copies = posexplode(array_repeat(lit(True), "copies")).alias("epoch", "unit")
    return unpack_rows(plan_df.select("row", copies), epoch=col("epoch"))
