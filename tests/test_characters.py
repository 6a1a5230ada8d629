"""Counting the titles and performers of character names. All credits here are made up for the tests."""

from pyspark.sql.functions import lit

from cinelake.operators import skew
from cinelake.reports.acting import count_characters
from tests.support import assert_rows_equal, create_df

CREDITS_SCHEMA = "tconst string, nconst string, characters string"


def generate_credits(spark, num_rows: int):
    """Generate five credits per title. Nearly all (character, performer) pairs are distinct."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "concat('tt', id DIV 5) AS tconst",
        "concat('nm', pmod(hash(id), 50000)) AS nconst",
        "to_json(array(concat('Part ', pmod(xxhash64(id), 200)))) AS characters",
    )


def test_handles_duplicate_and_incomplete_credits(spark, either_size):
    rows = [
        *[("t1", "n2", '["Guard"]')] * 40,
        ("t1", "n1", '["Guard","Guard","Cook"]'),
        ("t1", "n3", '["Extra"]'),
        ("t2", "n2", '["Guard",""]'),
        ("t2", "n2", '["Cook","Guard"]'),
        ("t2", "n3", '["Guard","guard"]'),
        *[(None, "n1", '["Guard"]')] * 40,
        ("t1", None, '["Nobody"]'),
        ("t3", None, '["Guard"]'),
        *[("t3", "n1", value) for value in (None, "[]", '[""]', '["Guard"', "Guard")],
    ]
    expected = [
        ("Guard", 2, 3, "n2"),
        ("Cook", 2, 2, "n1"),
        ("Extra", 1, 1, "n3"),
        ("guard", 1, 1, "n3"),
    ]
    assert_rows_equal(
        count_characters(create_df(spark, rows, CREDITS_SCHEMA)), expected
    )
    assert_rows_equal(count_characters(create_df(spark, [], CREDITS_SCHEMA)), [])


def test_counts_titles_without_extra_shuffle(spark, shuffled_by):
    credits = generate_credits(spark, 40_000)
    single_shuffle_bytes = shuffled_by(credits.repartition("tconst").collect)
    assert (
        shuffled_by(lambda: count_characters(credits).collect())
        < 2.2 * single_shuffle_bytes
    )


def test_deduplicates_hot_key_credits_before_shuffle(spark, shuffled_by, monkeypatch):
    monkeypatch.setattr(skew, "LANE_ROWS", 1_000)
    credits = generate_credits(spark, 20_000)
    duplicates = generate_credits(spark, 100_000).withColumns(
        {"tconst": lit("hot"), "nconst": lit("nm1")}
    )
    baseline_bytes = shuffled_by(lambda: count_characters(credits).collect())
    assert (
        shuffled_by(lambda: count_characters(credits.union(duplicates)).collect())
        < 1.2 * baseline_bytes
    )
