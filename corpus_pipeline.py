"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

The data folder holds the Parquet tables ``documents`` and ``benchmark``. Each stage's output is materialized under
``spark.checkpoint.dir`` before the next stage reads it, so executor loss only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cinelake.llm.decontamination import drop_leaks
from cinelake.llm.language import fit_languages, filter_by_language_score
from cinelake.llm.mixing import mix_sources
from cinelake.llm.queries import TRAINING_MIX, read_table
from cinelake.llm.secrets import MASK, redact_secrets
from cinelake.llm.simhash import drop_near_duplicates
from cinelake.session import build_session
from cinelake.sources.scratch import ScratchTable


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, or no dominant language among the corpus's language labels."""
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest document ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live credentials and recompute ``n_chars`` for texts that contain the mask. No documents are dropped."""
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. ``epoch`` numbers a document's copies."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder. An empty input table produces an empty mix."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
