"""Small test corpora. All texts, names and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th he in er an re on st ly ing".split(),
    "fr": "ou é que oi eau ai ê le ç ment".split(),
    "ru": "ра но ст во ли ка ен то ми щу".split(),
}
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row key data score size target copies draw member root fingerprint number site main host path rule id vector "
    "document rank spans value text_key guess judged _route shard"
).split() + ["a.b", "odd `name"]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", f"src{doc_id}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, make_document_rows(texts), DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None, "en", "a", None),
        (2, "", "en", "a", 0),
        (3, " \t\n", None, None, 3),
        (4, "12 345 !?", "en", "b", 9),
        (5, generate_text(5, 60_000), "en", "b", 1),
        (6, generate_text(6, 120, "fr"), "fr", None, 1),
        (6, generate_text(6, 120, "fr"), "fr", None, 1),
        (7, generate_text(7, 90), "en", "c", 1),
        (7, generate_text(8, 90, "ru") + " 😀", "ru", "c", 1),
        (None, generate_text(9, 90), "en", "c", 1),
        (None, generate_text(10, 90), None, "é", 1),
    ]


def with_conflicting_columns(
    df: DataFrame, column_names: Sequence[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    unhashable_col = create_map(lit(1), lit(2)).alias("extras")
    return df.select(
        "*", *(lit("theirs").alias(name) for name in column_names), unhashable_col
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
