"""Reports on series, their seasons and their episodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    regr_slope,
    sequence,
    struct,
    when,
)

from cinelake.operators.ordering import with_neighbours
from cinelake.operators.skew import lookup_join, salted_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import PLAUSIBLE_YEARS, best_ratings
from cinelake.plans.marts import drop_null_title_ids

SERIES_TYPES = ("TvSeries", "TvMiniSeries")


def count_on_air(titles: DataFrame, last_year: int = 2025) -> DataFrame:
    """Count the series that aired, started and ended in each year. A null end year means still on air.

    Series are pre-aggregated by start and end year before each range is exploded into years.
    """
    start = col("start_year")
    end = col("end_year")
    year = col("air_year")
    year_ranges = (
        drop_null_title_ids(titles)
        .filter(col("title_type").isin(*SERIES_TYPES))
        .groupBy("tconst")
        .agg(F.min(start).alias("start_year"), F.max(end).alias("end_year"))
        .filter(
            start.between(PLAUSIBLE_YEARS[0], last_year)
            & (end.isNull() | (end >= start))
        )
        .groupBy(start, end)
        .agg(count("*").alias("series"))
    )

    def count_series_if(condition: Column) -> Column:
        return F.sum(when(condition, col("series")).otherwise(0))

    return (
        year_ranges.withColumn(
            "air_year", explode(sequence(start, least(end, lit(last_year))))
        )
        .groupBy(year)
        .agg(
            F.sum("series").alias("on_air"),
            count_series_if(year == start).alias("started"),
            count_series_if(year == end).alias("ended"),
        )
    )


def aggregate_season_ratings(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each season's episode counts, votes, mean rating and best episode, plus the previous season's mean."""
    valid_episodes = episodes.dropna(subset=["tconst", "parent_tconst"]).select(
        "parent_tconst", "season_number", "tconst"
    )
    rating = col("average_rating")
    votes = col("number_of_votes")
    rank_key = when(rating.isNotNull(), struct(-rating, -votes, "tconst"))
    seasons = (
        salted_join(valid_episodes, best_ratings(ratings), ["tconst"], "left")
        .distinct()
        .groupBy("parent_tconst", "season_number")
        .agg(
            count("*").alias("episode_count"),
            count(rating).alias("rated_count"),
            coalesce(F.sum(votes), lit(0)).alias("total_votes"),
            avg(rating).alias("mean_rating"),
            F.min(rank_key).tconst.alias("best_tconst"),
        )
    )
    previous_rating = when(
        col("previous.season_number").isNotNull(), col("previous.mean_rating")
    )
    return with_neighbours(
        seasons, ["parent_tconst"], ["season_number", "mean_rating"]
    ).select(*seasons.columns, previous_rating.alias("previous_mean_rating"))


def build_episode_sequence(episodes: DataFrame) -> DataFrame:
    """Return fully numbered episodes with their series position, previous and next episode, and numbering gap."""
    numbered = (
        episodes.dropna()
        .groupBy("parent_tconst", "tconst")
        .agg(F.min(struct("season_number", "episode_number")).alias("slot"))
        .select("parent_tconst", "tconst", "slot.*")
    )
    is_same_season = col("previous.season_number") == col("season_number")
    previous_number = greatest(
        when(is_same_season, col("previous.episode_number")), lit(0)
    )
    num_skipped = greatest(
        col("episode_number").cast("bigint") - previous_number - 1, lit(0)
    )
    return with_neighbours(
        numbered, ["parent_tconst"], ["season_number", "episode_number", "tconst"]
    ).select(
        *numbered.columns,
        col("position").alias("series_position"),
        col("previous.tconst").alias("previous_tconst"),
        col("next.tconst").alias("next_tconst"),
        num_skipped.alias("skipped_before"),
    )


def fit_rating_trends(
    episodes: DataFrame, ratings: DataFrame, min_episodes: int = 3
) -> DataFrame:
    """Return each series' first and last rating in viewing order, and the least-squares slope per episode."""
    episode_positions = build_episode_sequence(episodes).select(
        "parent_tconst", "tconst", "series_position"
    )
    rating = col("average_rating")
    position = col("series_position")
    return (
        lookup_join(episode_positions, best_ratings(ratings), ["tconst"])
        .groupBy("parent_tconst")
        .agg(
            count("*").alias("rated_count"),
            min_by(rating, position).alias("first_rating"),
            max_by(rating, position).alias("last_rating"),
            F.round(regr_slope(rating, position), 9).alias("change_per_episode"),
        )
        .filter(col("rated_count") >= min_episodes)
    )


def series_on_air_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that started, aired and ended in each year."""
    return count_on_air(Catalogue(spark, data_dir).titles())


def series_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate episode ratings by series and season."""
    catalogue = Catalogue(spark, data_dir)
    return aggregate_season_ratings(
        catalogue.tidy("title_episode"), catalogue.ratings()
    )


def episode_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's position in viewing order, its adjacent episodes and any gap in numbering."""
    return build_episode_sequence(Catalogue(spark, data_dir).tidy("title_episode"))


def series_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of episode ratings for each series."""
    catalogue = Catalogue(spark, data_dir)
    return fit_rating_trends(catalogue.tidy("title_episode"), catalogue.ratings())
