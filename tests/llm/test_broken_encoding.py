import pytest
from pyspark.sql.functions import col, lit

from cinelake.llm.decontamination import find_leaks
from cinelake.llm.extraction import extract_main_text
from cinelake.llm.language import fit_languages, filter_by_language_score
from cinelake.llm.simhash import find_near_duplicate_groups
from tests.llm.corpus import BENCHMARK_SCHEMA, generate_text
from tests.support import assert_rows_equal, create_df

TEXT = generate_text(1, 40)
# Deliberately invalid UTF-8: a Latin-1 byte and a truncated multi-byte sequence. The password is fake.
INVALID_UTF8 = b"caf\xe9 " + TEXT.encode() + b" password=k3x9v1q7 \xe2\x82"


@pytest.fixture
def docs(spark):
    binary_df = create_df(
        spark,
        [(1, INVALID_UTF8), (2, INVALID_UTF8), (3, None)],
        "doc_id bigint, data binary",
    )
    return binary_df.selectExpr(
        "doc_id", "string(data) AS text", "'en' AS lang", "'web' AS source"
    )


def test_language_filter_preserves_invalid_bytes(docs):
    assert_rows_equal(
        filter_by_language_score(docs, fit_languages(docs)).selectExpr("binary(text)"),
        [(INVALID_UTF8,)] * 2,
    )


def test_detects_duplicates_and_leaks_in_invalid_utf8(spark, docs):
    assert_rows_equal(
        find_near_duplicate_groups(docs).select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 3)],
    )
    leaks_df = find_leaks(docs, create_df(spark, [(7, TEXT)], BENCHMARK_SCHEMA))
    assert_rows_equal(
        leaks_df.select("doc_id", "leaks.item_id"), [(1, [7]), (2, [7]), (3, [])]
    )


def test_extracted_text_has_replacement_characters(docs):
    pages_df = docs.filter("doc_id = 1").select(
        lit("http://a.test/").alias("url"), col("text").alias("html")
    )
    assert extract_main_text(pages_df).first().text == INVALID_UTF8.decode(
        errors="replace"
    )
