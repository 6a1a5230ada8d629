import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from cinelake.llm import queries
from cinelake.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets, remaining_budget = (
        dict(zip(sources, [3, 1, 2] * len(sources))),
        {},
        1.5 * sizes.total(),
    )
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def compute_source_sizes(texts_and_sources) -> Counter:
    sizes = Counter()
    for text, source in texts_and_sources:
        sizes[source] += len((text or "").encode().split())
    return sizes


def test_query_matches_reference_targets_and_samples_whole_documents(
    spark, medium_catalogue
):
    docs_by_id = {
        doc["doc_id"]: doc for doc in read_table_rows(medium_catalogue, "documents")
    }
    sizes = compute_source_sizes(
        (doc["text"], doc["source"]) for doc in docs_by_id.values()
    )
    targets = reference_targets(sizes)
    rows = queries.source_mixture(spark, medium_catalogue).collect()
    assert len(rows) == len(docs_by_id)
    sampled_sizes = Counter()
    for row in rows:
        source = docs_by_id[row.doc_id]["source"]
        sampled_sizes[source] += row.taken
        sampling_rate = targets[source] / sizes[source]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (
            math.floor(sampling_rate) * row["size"],
            math.ceil(sampling_rate) * row["size"],
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def test_resamples_only_sources_outside_tolerance(spark):
    rows = [
        (doc_id, "a " * (1 + doc_id % 7) ** 2, "en", f"src{doc_id % 30}", 0)
        for doc_id in range(1200)
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)

    def compute_relative_errors(trials: int) -> dict:
        plan_df = plan_mixture(
            docs_df, MixtureConfig([1], volume=0.5, tolerance=0.1, trials=trials)
        )
        return dict(
            plan_df.groupBy("source")
            .agg(expr("abs(sum(copies * size) / max(target) - 1)"))
            .collect()
        )

    single_trial_errors = compute_relative_errors(1)
    resampled_errors = compute_relative_errors(24)
    assert max(resampled_errors.values()) <= 0.1 < max(single_trial_errors.values())
    assert all(
        resampled_errors[source] == error
        for source, error in single_trial_errors.items()
        if error <= 0.1
    )


def test_mixture_approximates_targets_regardless_of_partitioning(spark):
    docs_df = create_df(
        spark,
        [(doc_id, "a b c", "en", "aab"[doc_id % 3], 5) for doc_id in range(9000)],
        DOCUMENTS_SCHEMA,
    )
    config = MixtureConfig({"a": 1, "b": 3})
    mixed_df = mix_sources(docs_df, config)
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"a": 2250, "b": 6750}, rel=0.05
    )
    assert_rows_equal(mixed_df, mix_sources(docs_df.repartition(5), config))
    assert mixed_df.select("doc_id", "epoch").distinct().count() == mixed_df.count()


def test_caps_targets_at_max_epochs_and_skips_unweighted_sources(spark):
    plan_df = plan_mixture(
        documents(spark, ["a b", "c"]),
        MixtureConfig({"src0": 1}, volume=9, max_epochs=3),
    )
    assert_rows_equal(
        plan_df.select("source", "target", "copies"),
        [("src0", 6.0, 3), ("src1", 0.0, 0)],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    targets = reference_targets(
        compute_source_sizes((row[1], row[3]) for row in make_edge_case_rows())
    )
    docs_df = make_edge_case_documents(spark)
    plan_df = plan_mixture(docs_df, queries.TRAINING_MIX)
    expected = [
        (row[0], row[3], float(targets[row[3]])) for row in make_edge_case_rows()
    ]
    assert_rows_equal(plan_df.select("doc_id", "source", "target"), expected)
    mixed_df = mix_sources(docs_df, queries.TRAINING_MIX)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert mixed_df.filter("copies = 'theirs'").count() == sum(
        row.copies for row in plan_df.collect()
    )
    assert plan_mixture(documents(spark, []), queries.TRAINING_MIX).isEmpty()
