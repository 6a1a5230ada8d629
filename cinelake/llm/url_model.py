"""URL classifier based on the likelihood ratio of two character-level language models.

Each model is a variable-order Markov model over UTF-8 bytes with Witten-Bell smoothing, which interpolates with shorter
contexts. Platt scaling, fitted on held-out hosts, converts the mean log-likelihood ratio per byte to a probability.

The most frequent contexts are kept in memory in every task. The rest are stored in a table and joined to the URLs that
contain them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    flatten,
    floor,
    inline,
    lit,
    log2,
    nullif,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from cinelake.llm.batches import iter_python_rows
from cinelake.llm.columns import digest, null_to_empty, url_host
from cinelake.operators.skew import lookup_join
from cinelake.sources.scratch import ScratchTable

MAX_ORDER = 5

# An n-gram is packed into an integer: a leading 1, the context bytes and the predicted byte.
# The start and end markers never occur in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_CONTEXT_BITS = 8 * MAX_ORDER + 1
_NGRAM_COUNTS_TYPE = "array<struct<gram: bigint, accepted: bigint, rejected: bigint>>"
_CHUNK_BYTES = 1 << 19
_CALIBRATION_FOLDS, _RATIO_DECIMALS = 5, 3


def _iter_ngram_chunks(urls: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield, per chunk of URLs, the row index of each predicted byte and its n-gram of each order."""

    def encode_ngrams(
        padded_urls: list[bytes], first_row: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        symbols = np.frombuffer(b"".join(padded_urls), np.uint8).astype(np.int64)
        positions = np.flatnonzero(symbols != _START[0])
        row_ids = first_row + np.repeat(
            np.arange(len(padded_urls)), [len(url) - MAX_ORDER for url in padded_urls]
        )
        suffixes = np.cumsum(
            [symbols[positions - order] << 8 * order for order in range(MAX_ORDER + 1)],
            axis=0,
        )
        return row_ids, [
            suffix | 1 << 8 * (order + 1) for order, suffix in enumerate(suffixes)
        ]

    chunk, chunk_bytes = [], 0
    for row_number, (url,) in enumerate(iter_python_rows(urls), 1):
        chunk.append(_START * MAX_ORDER + url.encode().lower() + _END)
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_BYTES or row_number == len(urls):
            yield encode_ngrams(chunk, row_number - len(chunk))
            chunk, chunk_bytes = [], 0


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the row of ``values`` for each query key, or zeros if the key is missing."""
    if not len(keys):
        return np.zeros((len(query_keys), values.shape[1]))
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[indices] * (keys[indices] == query_keys)[:, None]


def _aggregate_ngram_counts(
    ngrams: pa.Array, accepted: pa.Array, rejected: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated n-grams and their accepted and rejected counts."""
    unique_ngrams, indices = np.unique(ngrams.to_numpy(), return_index=True)
    return unique_ngrams, np.column_stack([accepted.to_numpy(), rejected.to_numpy()])[
        indices
    ].astype(np.float64)


def _aggregate_by_context(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contexts of sorted n-grams, with per-class totals and numbers of distinct next bytes."""
    contexts, start_indices = np.unique(ngrams >> 8, return_index=True)
    return contexts, np.add.reduceat(np.hstack([counts, counts > 0]), start_indices)


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, with their calibration parameters.

    Attributes:
        grams, counts: Sorted n-grams and their counts in accepted and rejected URLs.
        slope, intercept: Coefficients that map a log-likelihood ratio to the log-odds of rejection.
        stored: Table of ``grams`` for each ``context`` beyond the per-task size limit, or None if all fit in memory.
    """

    grams: np.ndarray
    counts: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    stored: ScratchTable | None = None

    def with_rare_grams(self, df: DataFrame) -> DataFrame:
        """Add a ``rare`` column with the stored n-grams for the contexts in ``url``, or null if there are none."""
        if self.stored is None:
            return df.withColumn("rare", lit(None).cast(_NGRAM_COUNTS_TYPE))
        in_memory = np.unique(self.grams >> 8)

        def find_missing_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_ids, ngrams_by_order in _iter_ngram_chunks(batch["url"]):
                    contexts = np.array(ngrams_by_order) >> 8
                    start = row_ids[0]
                    pairs = np.unique(
                        ((row_ids - start) << _CONTEXT_BITS | contexts)[
                            ~np.isin(contexts, in_memory)
                        ]
                    )
                    offsets, contexts = np.divmod(pairs, 1 << _CONTEXT_BITS)
                    yield pa.record_batch(
                        [batch["_key"].take(start + offsets), contexts],
                        ["_key", "context"],
                    )

        keyed = df.withColumn("_key", digest(null_to_empty("url")))
        urls = keyed.select("_key", null_to_empty("url").alias("url")).distinct()
        matched = lookup_join(
            urls.mapInArrow(find_missing_contexts, "_key binary, context bigint"),
            self.stored.rows,
            ["context"],
        )
        rare_ngrams = matched.groupBy("_key").agg(
            flatten(collect_list("grams")).alias("rare")
        )
        return lookup_join(keyed, rare_ngrams, ["_key"], "left").drop("_key")

    def ratio(self, url: Column | str, rare: Column | str | None = None) -> Column:
        """Return the URL's log-likelihood ratio of rejected to accepted, in nats per byte.

        Raises:
            ValueError: The model has stored contexts, and ``rare`` from :meth:`with_rare_grams` is not given.
        """
        if rare is None and self.stored is not None:
            raise ValueError(
                "A model with stored contexts needs the rare grams of each URL"
            )
        in_memory = self.grams, self.counts
        in_memory_contexts = _aggregate_by_context(*in_memory)

        def score_batch(urls: pa.Array, rare_ngrams: pa.Array) -> pa.Array:
            joined = _aggregate_ngram_counts(*rare_ngrams.flatten().flatten())
            joined_contexts = _aggregate_by_context(*joined)
            log_ratio_sums, lengths = np.zeros((2, len(urls)))
            for row_ids, ngrams_by_order in _iter_ngram_chunks(urls):
                probs = np.full((len(row_ids), 2), 1 / 256)
                for ngrams in ngrams_by_order:
                    stats = _lookup_or_zero(
                        *in_memory_contexts, ngrams >> 8
                    ) + _lookup_or_zero(*joined_contexts, ngrams >> 8)
                    counts = _lookup_or_zero(*in_memory, ngrams) + _lookup_or_zero(
                        *joined, ngrams
                    )
                    totals, num_successors = np.hsplit(stats, 2)
                    num_successors = np.maximum(num_successors, 1)
                    probs = (counts + num_successors * probs) / (
                        totals + num_successors
                    )
                log_ratio_sums += np.bincount(
                    row_ids, np.log(probs[:, 1] / probs[:, 0]), len(urls)
                )
                lengths += np.bincount(row_ids, minlength=len(urls))
            return pa.array(log_ratio_sums / lengths)

        return arrow_udf(score_batch, "double")(
            null_to_empty(url),
            lit(None).cast(_NGRAM_COUNTS_TYPE) if rare is None else rare,
        )

    def rejection(self, url: Column | str, rare: Column | str | None = None) -> Column:
        """Return the calibrated probability that the URL belongs to the rejected class."""
        return 1 / (1 + exp(-(self.slope * self.ratio(url, rare) + self.intercept)))


def _count_ngrams(examples: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_rejected = batch["is_rejected"].to_numpy(zero_copy_only=False)
            for row_ids, ngrams_by_order in _iter_ngram_chunks(batch["url"]):
                labelled, counts = np.unique(
                    np.array(ngrams_by_order) << 1 | is_rejected[row_ids],
                    return_counts=True,
                )
                columns = [
                    labelled >> 1,
                    counts * (1 - (labelled & 1)),
                    counts * (labelled & 1),
                ]
                yield pa.record_batch(columns, ["gram", "accepted", "rejected"])

    return examples.mapInArrow(
        count_partition, "gram bigint, accepted bigint, rejected bigint"
    )


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
    )


def _build_model(counts: DataFrame, max_grams: int) -> UrlModel:
    """Build a model with the most frequent contexts in memory, up to ``max_grams`` n-grams, and the rest in a table."""
    contexts = ScratchTable(
        counts.groupBy(shiftright("gram", 8).alias("context")).agg(
            floor(log2(F.sum(col("accepted") + col("rejected")))).alias("magnitude"),
            collect_list(struct("gram", "accepted", "rejected")).alias("grams"),
        )
    )
    buckets = sorted(
        contexts.rows.groupBy("magnitude").agg(F.sum(size("grams"))).collect(),
        reverse=True,
    )
    top_buckets = [
        row[0]
        for row, total in zip(buckets, np.cumsum([row[1] for row in buckets]))
        if total <= max_grams
    ]
    is_frequent = col("magnitude").isin(top_buckets)
    in_memory = contexts.rows.filter(is_frequent).select(inline("grams")).toArrow()
    stored = (
        ScratchTable(contexts.rows.filter(~is_frequent).drop("magnitude"))
        if len(top_buckets) < len(buckets)
        else None
    )
    contexts.discard()
    return UrlModel(*_aggregate_ngram_counts(*in_memory.columns), stored=stored)


def _fit_platt_scaling(
    ratios: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit the logistic slope and intercept to a histogram of ratios using damped Newton steps.

    Labels are smoothed as if each class had one example of the other, so the fit stays finite on separable data.
    """
    totals = accepted + rejected
    design = np.column_stack([ratios, np.ones(len(ratios))])
    targets = rejected * (rejected.sum() + 1) / (rejected.sum() + 2) + accepted / (
        accepted.sum() + 2
    )

    def loss(coefs: np.ndarray) -> float:
        return totals @ np.logaddexp(0, design @ coefs) - targets @ (design @ coefs)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (totals * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (totals * probs - targets))
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _has_both_classes(model: UrlModel) -> bool:
    has_class = model.counts.any(axis=0)
    if model.stored is not None and not has_class.all():
        has_class |= (
            np.array(
                model.stored.rows.select(inline("grams"))
                .groupBy()
                .max("accepted", "rejected")
                .first()
            )
            > 0
        )
    return bool(has_class.all())


def _fit_calibration(model: UrlModel, held_out: DataFrame) -> tuple[float, float]:
    """Fit the calibration slope and intercept on held-out examples.

    Return the model's current values if the model or the held-out set lacks a class, or if the ratio separates the
    held-out classes no better than chance.
    """
    # Smoothing bounds the ratio, and therefore the number of histogram bins collected to the driver.
    histogram = (
        model.with_rare_grams(held_out)
        .groupBy(F.round(model.ratio("url", "rare"), _RATIO_DECIMALS))
        .agg(count_if(~col("is_rejected")), count_if("is_rejected"))
    )
    ratios, accepted, rejected = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    if _has_both_classes(model) and accepted.any() and rejected.any():
        slope, intercept = _fit_platt_scaling(ratios, accepted, rejected)
        if slope > 0:
            return slope, intercept
    return model.slope, model.intercept


def fit_url_model(examples: DataFrame, max_grams: int = 1_000_000) -> UrlModel:
    """Train a model on the distinct (``url``, ``is_rejected``) pairs, skipping rows with a null in either column.

    The model is meant for unseen hosts, where it should be less confident. It is therefore calibrated by holding out
    a fifth of the hosts and scoring them with a model trained on the rest. If the examples lack a class, every URL
    gets a probability of 0.5. ``max_grams`` limits the n-grams each task keeps in memory and does not affect scores.
    """
    split_key = coalesce(nullif(url_host("url"), lit("")), "url")
    is_held_out = pmod(xxhash64(split_key), lit(_CALIBRATION_FOLDS)) == 0
    deduplicated = ScratchTable(
        examples.select("url", "is_rejected", is_held_out.alias("is_held_out"))
        .dropna()
        .distinct()
    )
    held_out = deduplicated.rows.filter("is_held_out")
    train_counts = ScratchTable(
        _summed(_count_ngrams(deduplicated.rows.filter(~col("is_held_out"))))
    )
    calibration_model = _build_model(train_counts.rows, max_grams)
    slope, intercept = _fit_calibration(calibration_model, held_out)
    if calibration_model.stored is not None:
        calibration_model.stored.discard()
    model = _build_model(
        _summed(train_counts.rows.union(_count_ngrams(held_out))), max_grams
    )
    deduplicated.discard()
    train_counts.discard()
    if not _has_both_classes(model):
        return UrlModel(model.grams[:0], model.counts[:0])
    return replace(model, slope=slope, intercept=intercept)
