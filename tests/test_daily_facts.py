"""The backfill of dated facts. All titles and readings here are made up for the tests."""

import pytest
from pyspark.sql.functions import input_file_name, lit

from cinelake.history.daily_facts import DailyFacts
from cinelake.operators import skew
from cinelake.plans.cleaning import clean_titles
from cinelake.plans.entities import get_daily_ratings
from cinelake.session import overridden
from cinelake.sources.datasets import RAW_SCHEMAS
from tests.readings import day, generate_rating_history, make_edge_case_ratings
from tests.support import assert_rows_equal, create_df


def make_movies(spark, title_ids):
    rows = [
        (title_id, "movie", "Name", "Name", 0, 2000, None, 90, "Drama")
        for title_id in title_ids
    ]
    return clean_titles(create_df(spark, rows, RAW_SCHEMAS["title_basics"].toDDL()))


def test_backfill_keeps_duplicate_titles_and_deduplicates_ratings(
    spark, tmp_path, either_size
):
    titles = make_movies(spark, ["a", "b", "b", "unrated", None, "", "\\N"])
    history = make_edge_case_ratings(spark)
    facts = DailyFacts(str(tmp_path), titles, history).backfill()
    expected_a = [
        ("a", day(1), 5.0, 10),
        ("a", day(2), 5.0, 20),
        ("a", day(3), 7.0, 30),
    ]
    expected_b = [("b", day(1), 8.0, 4), ("b", day(3), 3.0, 6)]
    assert_rows_equal(
        facts.select("tconst", "dump_date", "average_rating", "number_of_votes"),
        expected_a + 2 * expected_b,
    )
    assert_rows_equal(
        DailyFacts(str(tmp_path), titles, history.limit(0)).backfill(), []
    )
    assert_rows_equal(
        DailyFacts(str(tmp_path), titles.limit(0), history).backfill(), []
    )


@pytest.mark.parametrize("has_hot_title", [False, True])
def test_backfill_shuffles_full_history_only_once(
    spark, tmp_path, shuffled_by, monkeypatch, has_hot_title
):
    monkeypatch.setattr(skew, "LANE_ROWS", 10_000)
    titles = make_movies(spark, [f"tt{i}" for i in range(500)])
    history = generate_rating_history(spark, titles=5_000)
    single_shuffle_bytes = shuffled_by(history.repartition("tconst").collect)
    if has_hot_title:
        history = history.union(history.withColumn("tconst", lit("tt0")))
    assert (
        shuffled_by(DailyFacts(str(tmp_path), titles, history).backfill)
        < 1.3 * single_shuffle_bytes
    )


def test_smaller_shuffle_does_not_increase_rows_sorted_per_task(spark, tmp_path):
    titles = make_movies(spark, [f"tt{i}" for i in range(10_000)])
    history = generate_rating_history(spark, titles=10_000)
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "600k",
    }

    def get_max_rows_per_file(df) -> int:
        return max(
            row_count
            for _, row_count in df.groupBy(input_file_name()).count().collect()
        )

    with overridden(spark, scaled_down_conf):
        baseline_df = skew.lookup_join(titles, get_daily_ratings(history), ["tconst"])
        baseline_df.write.parquet(str(tmp_path / "plain"), partitionBy="dump_date")
        facts = DailyFacts(str(tmp_path / "facts"), titles, history).backfill()
        assert {
            key: spark.conf.get(key) for key in scaled_down_conf
        } == scaled_down_conf
    assert get_max_rows_per_file(facts) <= get_max_rows_per_file(
        spark.read.parquet(str(tmp_path / "plain"))
    )
