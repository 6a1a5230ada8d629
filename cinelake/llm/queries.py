"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from cinelake.llm.columns import in_fold, null_to_empty
from cinelake.llm.decontamination import find_leaks
from cinelake.llm.extraction import extract_main_text
from cinelake.llm.language import fit_languages, identify_languages
from cinelake.llm.mixing import MixtureConfig, plan_mixture
from cinelake.llm.neighbours import nearest_neighbours
from cinelake.llm.repeats import remove_repeats
from cinelake.llm.simhash import find_near_duplicate_groups
from cinelake.llm.toxicity import fit_lexicon, score_toxicity
from cinelake.llm.urls import ALLOW, BLOCK, Rule, classify_urls

TRAINING_MIX = MixtureConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), count=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "template_blocks",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    plan_df = plan_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (plan_df.copies * plan_df["size"]).alias("taken"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and the maximum similarity."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return per-document statistics and a hash of the remaining bytes."""
    num_bytes = octet_length(null_to_empty("text")).cast("bigint")
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the labels, holding out a third for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", folds=3, fold=1)
    lexicon = fit_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a model fitted on the labels, holding out a fifth for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", folds=5, fold=0)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    num_languages = size("mixture").alias("n_languages")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", num_languages
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to URL heuristics."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "rejection"
    )
