import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

import corpus_pipeline
from cinelake.sources.scratch import materialize
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_arrow_table, assert_rows_equal

BENCHMARK_TEXT = generate_text(100, 30)


def write_corpus(output_dir, rows) -> str:
    pq.write_table(
        create_arrow_table(rows, StructType.fromDDL(DOCUMENTS_SCHEMA)),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_TEXT)], StructType.fromDDL(BENCHMARK_SCHEMA)),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks before every Parquet write."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)


def test_output_reflects_every_stage_despite_executor_loss(
    spark, tmp_path, losing_executors
):
    # The password is a fake test value.
    texts = [
        generate_text(1, 200),
        "1 2 3",
        generate_text(1, 200),
        f"{generate_text(2, 200)} {BENCHMARK_TEXT}",
        f"{generate_text(3, 199)} password=k3x9v1q7",
    ]
    rows = [
        (doc_id, text, lang, "only", n_chars)
        for doc_id, text, lang, _, n_chars in make_document_rows(texts)
    ]
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    masked_text = f"{generate_text(3, 199)} password=<SECRET>"
    expected = [(0, texts[0], len(texts[0])), (4, masked_text, len(masked_text))]
    assert_rows_equal(
        mixed_df.filter("epoch = 0").select("doc_id", "text", "n_chars"), expected
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", 7),
        ("simhash_near_dedup", 8),
        ("benchmark_decontamination", 11),
        ("secret_scan", 11),
    ],
)
def test_filter_stage_preserves_columns_of_edge_case_rows(spark, tmp_path, stage, kept):
    docs_df = make_edge_case_documents(spark)
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[stage](spark, docs_df, write_corpus(tmp_path, []))
    )
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.filter("row = 'theirs' AND score = 'theirs'").count() == kept


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert mixed_df.isEmpty()
    assert mixed_df.columns == [*StructType.fromDDL(DOCUMENTS_SCHEMA).names, "epoch"]
