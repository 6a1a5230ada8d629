"""Fit a weighted lexicon on labelled documents and use it to score toxicity."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    split,
    trim,
    when,
    xxhash64,
)

from cinelake.llm.batches import flat_map, per_row
from cinelake.llm.columns import null_to_empty, pack_rows, unpack_rows
from cinelake.llm.lexicon import STEM_WILDCARD, TextNormalizer, Lexicon
from cinelake.operators.frames import union_by_name
from cinelake.sources.scratch import ScratchTable

_STEM_LENGTHS = range(3, 9)
# Term selection thresholds: the toxic-to-clean frequency ratio, and the log-likelihood ratio for significance.
_MIN_LIFT, _MIN_EVIDENCE = 6, 9.0
# L2 regularization strengths towards the mean weight and towards zero, respectively.
_POOLING, _SHRINKAGE = 3e-3, 2e-5
_FIT_STEPS = 400


def _sampling_offset(doc_labels: DataFrame, max_per_class: int) -> float:
    """Return the log-odds correction for downsampling each class to ``max_per_class`` examples."""
    num_toxic, num_clean = doc_labels.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    return math.log(max(num_toxic, max_per_class) / max(num_clean, max_per_class))


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, max_per_class: int
) -> ScratchTable:
    """Sample up to ``max_per_class`` distinct normalized texts (``folded``) per ``toxic`` value, by id hash."""
    class_dfs = (
        doc_labels.filter(col("toxic") == is_toxic) for is_toxic in (True, False)
    )
    sampled_ids = union_by_name(
        df.orderBy(xxhash64("doc_id")).limit(max_per_class) for df in class_dfs
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    deduplicated_df = texts.groupBy("doc_id", "toxic").agg(
        F.max(null_to_empty("text")).alias("text")
    )
    normalized_df = deduplicated_df.select(
        "toxic", per_row(TextNormalizer(), "string")("text").alias("folded")
    ).distinct()
    num_words = F.size(_distinct_words())
    return ScratchTable(
        normalized_df,
        toxic_words=F.sum(when(col("toxic"), num_words)),
        words=F.sum(num_words),
    )


def _distinct_words() -> Column:
    return array_distinct(split(trim("folded"), " "))


def _stems(term: Column) -> list[Column]:
    return [
        when(length(term) >= size, concat(left(term, lit(size)), lit(STEM_WILDCARD)))
        for size in _STEM_LENGTHS
    ]


def _find_candidate_terms(examples: ScratchTable) -> list[str]:
    """Find words and stems that are significantly overrepresented in toxic texts, counting each word once per text."""
    toxic_share = (examples.totals["toxic_words"] or 0) / (
        examples.totals["words"] or 1
    )
    if not 0 < toxic_share < 1:
        return []
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")

    def compute_llr_term(count: Column, expected_share: float) -> Column:
        return count * coalesce(log(count / ((toxic + clean) * expected_share)), lit(0))

    log_likelihood_ratio = compute_llr_term(toxic, toxic_share) + compute_llr_term(
        clean, 1 - toxic_share
    )
    candidates = ScratchTable(
        examples.rows.select("toxic", explode(_distinct_words()).alias("word"))
        .groupBy("word")
        .agg(count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean"))
        .select(explode(array(word, *_stems(word))).alias("term"), "toxic", "clean")
        .filter(col("term") != "")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic / toxic_share >= _MIN_LIFT * clean / (1 - toxic_share))
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        .select("term", "toxic")
    )
    # A stem is redundant if a longer stem or a whole word covers all of its toxic matches.
    stems = candidates.rows.select(
        "term", explode(array(*_stems(col("term")))).alias("stem"), "toxic"
    )
    redundant_stems = stems.filter(col("stem") != col("term")).select(
        col("stem").alias("term"), "toxic"
    )
    terms = (
        candidates.rows.join(redundant_stems, ["term", "toxic"], "left_anti")
        .select("term")
        .collect()
    )
    candidates.discard()
    return sorted(row.term for row in terms)


def _find_exception_phrases(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    """Find matched words, and bigrams containing them, that occur in multiple clean texts and no toxic texts."""

    def extract_phrases(rows: Iterator[tuple]) -> Iterator[tuple]:
        for is_toxic, text in rows:
            phrases = set()
            for start, _ in lexicon.matches(text):
                end = text.index(" ", start + 1)
                previous_start = max(text.rfind(" ", 0, start), 0)
                next_end = max(text.find(" ", end + 1), end)
                phrases |= {
                    text[start + 1 : end],
                    text[previous_start + 1 : end],
                    text[start + 1 : next_end],
                }
            yield from ((phrase, is_toxic) for phrase in phrases)

    exceptions = (
        flat_map(examples, extract_phrases, "phrase string, toxic boolean")
        .groupBy("phrase")
        .agg(F.count("*").alias("texts"), F.max("toxic").alias("toxic"))
        .filter(~col("toxic") & (col("texts") > 1))
    )
    return sorted(row.phrase for row in exceptions.select("phrase").collect())


def _fit_weights(
    text_ids: np.ndarray,
    term_ids: np.ndarray,
    densities: np.ndarray,
    labels: np.ndarray,
    num_terms: int,
):
    """Fit a logistic regression with non-negative weights using accelerated projected gradient descent.

    Toxic terms tend to co-occur, so a few could explain every example and leave the rest with zero weight. Regularizing
    towards the mean keeps each term's weight close to the others unless the data indicates otherwise.
    """
    # Model the bias as an extra feature present in every text.
    text_ids = np.append(text_ids, np.arange(len(labels)))
    term_ids = np.append(term_ids, np.full(len(labels), num_terms))
    densities = np.append(densities, np.ones(len(labels)))
    is_term = np.arange(num_terms + 1) < num_terms
    curvature = (
        np.bincount(
            term_ids,
            densities * np.bincount(text_ids, densities)[text_ids],
            num_terms + 1,
        )
        / 4
    )
    curvature += np.where(is_term, _POOLING + _SHRINKAGE, 1)
    weights = lookahead = np.zeros(num_terms + 1)
    for step in range(_FIT_STEPS):
        errors = (
            1
            + np.tanh(
                np.bincount(text_ids, densities * lookahead[term_ids], len(labels)) / 2
            )
        ) / 2 - labels
        penalty_gradient = (
            _POOLING * (lookahead - lookahead[:num_terms].sum() / max(num_terms, 1))
            + _SHRINKAGE * lookahead
        )
        gradient = (
            np.bincount(term_ids, densities * errors[text_ids], num_terms + 1)
            + is_term * penalty_gradient
        )
        new_weights = lookahead - gradient / curvature
        new_weights[:num_terms] = np.maximum(new_weights[:num_terms], 0)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[:num_terms], float(weights[num_terms])


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000
) -> Lexicon:
    """Learn terms, exception phrases and weights from the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Up to ``max_per_class`` texts are sampled per class, and every term and exception supported by the sample is kept.
    The bias is corrected to the class proportions of the full label set, so scores are comparable across dataset sizes.
    Null labels and ids are skipped, ids with conflicting labels are treated as toxic, and duplicate texts count once.
    If either class has no examples, the lexicon has no terms.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    examples = _sample_examples(docs, doc_labels, max_per_class)
    terms = _find_candidate_terms(examples)
    unit_weights = dict.fromkeys(terms, 1.0)
    lexicon = Lexicon(
        unit_weights, _find_exception_phrases(examples.rows, Lexicon(unit_weights))
    )
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        for is_toxic, text in rows:
            densities = lexicon.densities(text)
            yield is_toxic, [term_to_id[term] for term in densities], list(
                densities.values()
            )

    table = flat_map(
        examples.rows,
        extract_features,
        "toxic boolean, term array<int>, density array<double>",
    ).toArrow()
    examples.discard()
    toxic, term, density = (column.combine_chunks() for column in table.columns)
    coo_arrays = (
        column.to_numpy()
        for column in (term.value_parent_indices(), term.flatten(), density.flatten())
    )
    weights, bias = _fit_weights(
        *coo_arrays, toxic.to_numpy(zero_copy_only=False), len(terms)
    )
    # Round to remove floating-point differences caused by row order.
    term_weights = {
        term: weight for term, weight in zip(terms, weights.round(4).tolist()) if weight
    }
    return Lexicon(
        term_weights,
        lexicon.exceptions,
        round(bias + _sampling_offset(doc_labels, max_per_class), 4),
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a document-level ``toxicity`` score from 0 to 1 and the matched ``toxic_terms`` to each row of ``docs``.

    Null and empty texts score the same as texts with no matching terms. Duplicate rows are preserved, and the added
    columns overwrite existing columns of the same name. No shuffle is required.
    """
    score_udf = per_row(
        lexicon.judge, "struct<toxicity: double, toxic_terms: array<string>>"
    )
    scored_df = pack_rows(docs, judged=score_udf("text"))
    return unpack_rows(
        scored_df,
        toxicity=col("judged.toxicity"),
        toxic_terms=col("judged.toxic_terms"),
    )
