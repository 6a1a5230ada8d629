"""Validity periods of ratings. All readings here are made up for the tests."""

from pyspark.sql.functions import lit

from cinelake.history.ratings import build_rating_periods
from cinelake.operators import skew
from tests.readings import day, generate_rating_history, make_edge_case_ratings
from tests.support import assert_rows_equal


def test_handles_duplicate_corrected_and_invalid_ratings(spark, either_size):
    expected = [
        ("a", day(1), day(3), False, 5.0, 10),
        ("a", day(3), None, True, 7.0, 30),
        ("b", day(1), day(3), False, 8.0, 4),
        ("b", day(3), None, True, 3.0, 6),
        ("c", day(2), None, True, 9.0, 1),
    ]
    assert_rows_equal(build_rating_periods(make_edge_case_ratings(spark)), expected)
    assert_rows_equal(build_rating_periods(make_edge_case_ratings(spark).limit(0)), [])


def test_history_is_shuffled_once(spark, shuffled_by):
    history_df = generate_rating_history(spark, titles=5_000)
    single_shuffle_bytes = shuffled_by(history_df.repartition("tconst").collect)
    assert (
        shuffled_by(lambda: build_rating_periods(history_df).collect())
        < 1.1 * single_shuffle_bytes
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, shuffled_by, monkeypatch):
    monkeypatch.setattr(skew, "LANE_ROWS", 10_000)
    baseline_df = generate_rating_history(spark, titles=5_000)
    skewed_df = baseline_df.union(baseline_df.withColumn("tconst", lit("hot")))
    single_shuffle_bytes = shuffled_by(baseline_df.repartition("tconst").collect)
    assert (
        shuffled_by(lambda: build_rating_periods(skewed_df).collect())
        < 1.1 * single_shuffle_bytes
    )
