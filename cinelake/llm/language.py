"""Language identification with support for multilingual documents.

Each language is a distribution over character n-grams, counted by Spark over all labelled texts. A document's words
are modelled as samples from a mixture of languages, with proportions estimated by expectation-maximisation (EM). A
language is added to the mixture only if its log-likelihood gain exceeds a penalty (based on Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents").
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, shiftright

from cinelake.llm.batches import flat_map, per_row
from cinelake.llm.characters import (
    BLOCK_CHARS,
    SPACE,
    blocks,
    normalize_code_points,
    build_translation_table,
)
from cinelake.llm.columns import pack_rows, unpack_rows
from cinelake.sources.scratch import materialize

UNDETERMINED = "und"

# Caps the model at 64 MB, since every task holds a copy. Above 64 languages, each gets fewer buckets.
MAX_MODEL_CELLS = 1 << 24

_ORDERS, _BUCKET_BITS = 4, 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the pooled distribution, so that a single unseen n-gram cannot rule out a language.
_SMOOTHING = 0.02
_MAX_STEPS, _SETTLED = 100, 1e-3


def _iter_ngram_buckets(
    code_points: np.ndarray, bucket_bits: int
) -> Iterator[np.ndarray]:
    """Yield, per n-gram order, the hash bucket of the n-gram at each position. Each order has its own bucket range."""
    rolling_hash = np.zeros(len(code_points) + 1, np.uint32)
    for order in range(_ORDERS):
        rolling_hash = (rolling_hash[:-1] + code_points[order:]) * _HASH_MULTIPLIER
        yield (rolling_hash >> np.uint32(32 - bucket_bits)).astype(np.intp) + (
            order << bucket_bits
        )


def _fit_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a word-by-language likelihood matrix and return the mixture weights and the log-likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    for _ in range(_MAX_STEPS):
        prev_weights = weights
        weights = (
            weights * ((1 / (likelihoods @ weights)) @ likelihoods) / len(likelihoods)
        )
        if np.abs(weights - prev_weights).max() < _SETTLED:
            break
    return weights / weights.sum(), float(
        np.log(likelihoods @ weights).sum(dtype=np.float64)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram distributions for a set of languages.

    Attributes:
        languages: Sorted language names.
        log_probabilities: Matrix with one row per n-gram bucket and one column per language.
        is_known: Whether each unigram bucket was seen in training.
        letters: Translation table that lowercases letters and maps everything else to a space.
        penalty: Log-likelihood gain required to add a language, scaled by the log of the word count.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    is_known: np.ndarray
    letters: np.ndarray
    penalty: float = 2.0

    def _word_likelihoods(self, text: str) -> tuple[np.ndarray, float]:
        """Return each word's likelihoods relative to its best language, and the fraction of letters seen in training."""
        likelihoods, num_letters, num_known = [], 0, 0
        for block in blocks(text):
            code_points = normalize_code_points(block, self.letters)
            unigram_buckets, *higher_order_buckets = _iter_ngram_buckets(
                code_points, len(self.is_known).bit_length() - 1
            )
            char_log_probs = self.log_probabilities.take(unigram_buckets, axis=0)
            for buckets in higher_order_buckets:
                char_log_probs[: len(buckets)] += self.log_probabilities.take(
                    buckets, axis=0
                )
            space_indices = np.flatnonzero(code_points == SPACE)
            # All n-gram orders cover the same characters, so average them to avoid overcounting.
            word_log_probs = (
                np.add.reduceat(char_log_probs, space_indices[:-1]) / _ORDERS
            )
            likelihoods.append(
                np.exp(
                    np.maximum(
                        word_log_probs - word_log_probs.max(axis=1, keepdims=True), -40
                    )
                )
            )
            num_letters += len(code_points) - len(space_indices)
            num_known += np.count_nonzero(self.is_known[unigram_buckets]) - len(
                space_indices
            )
        return np.concatenate(likelihoods), num_known / num_letters

    def infer(self, text: str | None) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language of a text, its confidence score, and the proportion of each detected language."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0, []
        likelihoods, known_fraction = self._word_likelihoods(text)
        monolingual_logliks = np.log(likelihoods).sum(axis=0, dtype=np.float64)
        selected, weights, loglik = (
            [int(monolingual_logliks.argmax())],
            np.ones(1),
            monolingual_logliks.max(),
        )
        min_gain = self.penalty * np.log(len(likelihoods) + 1)

        all_weights, max_loglik = _fit_mixture(likelihoods)
        for candidate in np.argsort(-all_weights, kind="stable").tolist():
            if max_loglik - loglik <= min_gain:
                break
            if candidate not in selected:
                candidate_weights, candidate_loglik = _fit_mixture(
                    likelihoods[:, [*selected, candidate]]
                )
                if candidate_loglik - loglik > min_gain:
                    selected, weights, loglik = (
                        [*selected, candidate],
                        candidate_weights,
                        candidate_loglik,
                    )

        mixture = sorted(
            zip((self.languages[i] for i in selected), weights.tolist()),
            key=lambda pair: -pair[1],
        )
        posterior = 1 / (
            1 + np.exp(np.delete(monolingual_logliks, selected) - loglik).sum()
        )
        return (
            mixture[0][0],
            float(min(mixture[0][1] * posterior * known_fraction, 1)),
            mixture,
        )

    def guess(self, text: Column | str) -> Column:
        """Apply :meth:`infer` to a column, returning a struct of ``lang_pred``, ``score`` and ``mixture``."""
        return_type = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"
        return per_row(self.infer, return_type)(text)


def _count_ngrams(labelled_df: DataFrame, translation_table: np.ndarray) -> DataFrame:
    """Return the n-gram ``count`` per ``lang`` and ``bucket``, pre-aggregating each batch before the shuffle."""

    def count_batch(rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks_by_lang = defaultdict(list)
        for lang, text in rows:
            blocks_by_lang[lang].extend(blocks(text))
        for lang, lang_blocks in blocks_by_lang.items():
            counts = np.zeros(_ORDERS << _BUCKET_BITS, np.int64)
            buffer = []
            buffered_chars = 0
            for block_number, block in enumerate(lang_blocks, 1):
                buffer.extend(
                    _iter_ngram_buckets(
                        normalize_code_points(block, translation_table), _BUCKET_BITS
                    )
                )
                buffered_chars += len(block)
                if buffered_chars >= BLOCK_CHARS or block_number == len(lang_blocks):
                    counts += np.bincount(np.concatenate(buffer), minlength=len(counts))
                    buffer, buffered_chars = [], 0
            yield lang, np.flatnonzero(counts), counts[counts > 0]

    batch_counts_df = flat_map(
        labelled_df,
        count_batch,
        "lang string, bucket array<bigint>, count array<bigint>",
    )
    exploded_df = batch_counts_df.select("lang", inline(arrays_zip("bucket", "count")))
    return exploded_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))


def fit_languages(docs_df: DataFrame) -> LanguageModel:
    """Fit a model on the rows with non-null ``lang`` and ``text``. If there are none, the model has no languages."""
    translation_table = build_translation_table("LM")
    counts_df = materialize(
        _count_ngrams(docs_df.select("lang", "text").dropna(), translation_table)
    )
    num_languages = counts_df.select("lang").distinct().count()
    bits = min(
        _BUCKET_BITS,
        max(1, (MAX_MODEL_CELLS // (_ORDERS * max(num_languages, 1))).bit_length() - 1),
    )
    arrow_table = (
        counts_df.groupBy(
            "lang", shiftright("bucket", _BUCKET_BITS - bits).alias("bucket")
        )
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    labels = arrow_table["lang"].combine_chunks().dictionary_encode()
    languages, lang_indices = np.unique(
        np.array(labels.dictionary.to_pylist(), object), return_inverse=True
    )
    counts = np.zeros((_ORDERS << bits, len(languages)), np.float32)
    counts[
        arrow_table["bucket"].to_numpy(), lang_indices[labels.indices.to_numpy()]
    ] = arrow_table["count"].to_numpy()

    counts = counts.reshape(_ORDERS, 1 << bits, len(languages))
    probs = counts / np.maximum(
        counts.sum(axis=1, keepdims=True, dtype=np.float64), 1
    ).astype(np.float32)
    pooled = probs.sum(axis=2, keepdims=True) / max(len(languages), 1) + 0.1 / (
        1 << bits
    )
    log_probabilities = np.log((1 - _SMOOTHING) * probs + _SMOOTHING * pooled).reshape(
        _ORDERS << bits, len(languages)
    )
    return LanguageModel(
        tuple(languages), log_probabilities, counts[0].any(axis=1), translation_table
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the primary language ``lang_pred``, a ``score`` from 0 to 1, and the language ``mixture`` to every row.

    The score is the primary language's share of the words, discounted when another language fits about as well or
    when letters were not seen in training. Only ``text`` is read, without truncation. Text that is null or has no
    letters is labelled ``und`` with score 0, as is all text if the model has no languages. Ties are broken by language
    name, ascending. Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """
    predictions_df = pack_rows(docs_df, guess=model.guess("text"))
    return unpack_rows(
        predictions_df,
        **{name: col("guess")[name] for name in ("lang_pred", "score", "mixture")}
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, whose primary language scores at least ``min_score``.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs_df.filter(col("text").rlike(r"\p{L}"))

    def meets_min_score(text: str | None) -> bool:
        _, score, mixture = model.infer(text)
        return bool(mixture) and score >= min_score

    return docs_df.filter(per_row(meets_min_score, "boolean")("text"))
