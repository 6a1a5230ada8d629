"""Deduplicated views of cleaned tables, with one row per title, person or daily rating.

Dumps contain duplicate ids, sometimes with conflicting values. The deduplication rules are defined here to
keep reports consistent. Each is an aggregation, so duplicates are combined map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    sort_array,
    struct,
)

from cinelake.functions.lists import filled_items, trimmed_items
from cinelake.operators.skew import salted_join
from cinelake.plans.marts import drop_null_title_ids

# Valid value ranges (inclusive).
PLAUSIBLE_YEARS = (1870, 2040)
RUNTIME_MINUTES_RANGE = (1, 1440)
RATING_SCALE = (1, 10)


def filter_movies(titles: DataFrame) -> DataFrame:
    """Filter cleaned titles to those of type ``Movie`` with a non-null id."""
    return drop_null_title_ids(titles).filter(col("title_type") == "Movie")


def get_title_ids(titles: DataFrame) -> DataFrame:
    """Return the distinct non-null ``tconst`` values."""
    return drop_null_title_ids(titles).select("tconst").distinct()


def filter_by_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep rows whose ``tconst`` exists in ``titles``."""
    return salted_join(
        drop_null_title_ids(df),
        drop_null_title_ids(titles).select("tconst"),
        ["tconst"],
        "left_semi",
    )


def get_title_names(titles: DataFrame) -> DataFrame:
    """Return the lexicographically smallest ``primary_title`` for each ``tconst``."""
    return (
        drop_null_title_ids(titles)
        .groupBy("tconst")
        .agg(F.min("primary_title").alias("primary_title"))
    )


def get_title_years(titles: DataFrame) -> DataFrame:
    """Return the earliest valid ``start_year`` for each ``tconst`` that has one."""
    valid_titles = drop_null_title_ids(titles).filter(
        col("start_year").between(*PLAUSIBLE_YEARS)
    )
    return valid_titles.groupBy("tconst").agg(F.min("start_year").alias("start_year"))


def get_person_names(people: DataFrame) -> DataFrame:
    """Return the lexicographically smallest ``primary_name`` for each ``nconst``."""
    return (
        people.dropna(subset="nconst")
        .groupBy("nconst")
        .agg(F.min("primary_name").alias("primary_name"))
    )


def explode_genres(titles: DataFrame) -> DataFrame:
    """Explode genre lists into (``tconst``, ``genre``) rows, skipping empty items and keeping duplicates."""
    return drop_null_title_ids(titles).select(
        "tconst", explode(filled_items(col("genres"))).alias("genre")
    )


def collect_genre_sets(titles: DataFrame) -> DataFrame:
    """Collect a sorted array of distinct, non-empty ``genres`` for each ``tconst``.

    The array size is bounded by the number of distinct genres, regardless of how many rows a title has.
    """
    return (
        drop_null_title_ids(titles)
        .withColumn("genre", explode_outer(filled_items(col("genres"))))
        .groupBy("tconst")
        .agg(sort_array(collect_set("genre")).alias("genres"))
    )


def is_valid_rating() -> Column:
    """Check whether a ratings row has a title id, an in-range rating and at least one vote."""
    return (
        col("tconst").isNotNull()
        & col("average_rating").between(*RATING_SCALE)
        & (col("number_of_votes") > 0)
    )


def best_ratings(ratings: DataFrame) -> DataFrame:
    """Return each title's valid ratings row with the most votes, breaking ties by highest rating."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy("tconst")
        .agg(F.max(struct("number_of_votes", "average_rating")).alias("best"))
        .select("tconst", "best.average_rating", "best.number_of_votes")
    )


def reading() -> Column:
    """Pack a history row into a struct so that ``max`` selects the latest record, by dump date then load time."""
    return struct("dump_date", "loaded_at", "number_of_votes", "average_rating")


def get_daily_ratings(history: DataFrame) -> DataFrame:
    """Return the latest valid rating and votes per title and dump date, deduplicating retries and corrections."""
    return (
        history.filter(is_valid_rating())
        .groupBy("tconst", "dump_date")
        .agg(F.max(reading()).alias("reading"))
        .select(
            "tconst", "dump_date", "reading.average_rating", "reading.number_of_votes"
        )
    )


def filter_valid_credits(credits: DataFrame) -> DataFrame:
    """Keep credits that have both a title id and a person id."""
    return drop_null_title_ids(credits).filter(col("nconst").isNotNull())


def get_cast_members(credits: DataFrame) -> DataFrame:
    """Return the distinct (``tconst``, ``nconst``) pairs in the credits."""
    return filter_valid_credits(credits).select("tconst", "nconst").distinct()


def explode_crew(crew: DataFrame, list_col: str) -> DataFrame:
    """Explode a crew list column into (``tconst``, ``nconst``) rows, keeping duplicates."""
    return drop_null_title_ids(crew).select(
        "tconst", explode(trimmed_items(col(list_col))).alias("nconst")
    )


def directors(crew: DataFrame) -> DataFrame:
    """Return the distinct (``tconst``, ``nconst``) pairs of titles and their directors."""
    return explode_crew(crew, "directors").distinct()
