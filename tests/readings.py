"""Rating histories that are made up for the tests."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.cleaning import tidy
from cinelake.sources.datasets import RAW_SCHEMAS
from tests.support import create_df


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def make_edge_case_ratings(spark: SparkSession) -> DataFrame:
    """Build three days of ratings with duplicates, corrections, ties and invalid rows, skewed towards title ``a``."""
    rows = [
        *[("a", 5.0, 10, 1, 1)] * 40,
        ("a", 6.0, 99, 2, 2),
        ("a", 5.0, 20, 2, 3),
        ("a", 6.0, 30, 3, 3),
        ("a", 7.0, 30, 3, 3),
        ("a", 9.0, 29, 3, 3),
        ("a", 11.0, 31, 3, 4),
        *[("b", 8.0, 4, 1, 1)] * 2,
        *[
            ("b", rating, votes, 2, 2)
            for rating, votes in ((None, 5), (float("nan"), 5), (2.0, None), (2.0, 0))
        ],
        ("b", 3.0, 6, 3, 3),
        ("c", 9.0, 1, 2, 2),
        *[(missing_key, 5.0, 10, 1, 1) for missing_key in (None, "", "\\N")] * 20,
    ]
    dated_rows = [
        (*row[:3], day(row[3]), datetime(2025, 3, row[4], 13)) for row in rows
    ]
    return tidy(create_df(spark, dated_rows, RAW_SCHEMAS["rating_history"].toDDL()))


def generate_rating_history(spark: SparkSession, titles: int) -> DataFrame:
    """Generate ten daily rating snapshots for titles ``tt0``, ``tt1``, etc. Each title gains one vote per day."""
    return (
        spark.range(10 * titles, numPartitions=4)
        .selectExpr(f"id % {titles} AS title", f"int(id DIV {titles}) + 1 AS day")
        .selectExpr(
            "concat('tt', title) AS tconst",
            "1 + pmod(hash(title), 90) / 10 AS average_rating",
            "pmod(hash(title), 1009) + day AS number_of_votes",
            "make_date(2025, 3, day) AS dump_date",
            "make_timestamp_ntz(2025, 3, day, 13, 0, 0) AS loaded_at",
        )
    )
