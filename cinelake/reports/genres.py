"""Reports by genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
)

from cinelake.functions.lists import all_items
from cinelake.operators.frames import union_by_name
from cinelake.operators.ordering import top_per_group
from cinelake.operators.skew import salted_join, grid_salted_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import (
    best_ratings,
    collect_genre_sets,
    explode_genres,
    filter_movies,
    get_title_ids,
)
from cinelake.plans.marts import drop_null_title_ids
from cinelake.sources.scratch import materialize


def split_genres(facts: DataFrame) -> DataFrame:
    """Explode each fact's genre list into rows with the unmodified genre and its 1-based position."""
    exploded = facts.select(
        "tconst", posexplode(all_items(col("genres"))).alias("offset", "genre")
    )
    return exploded.select(
        "tconst", (col("offset") + 1).alias("genre_position"), "genre"
    )


def rank_movies_by_genre(
    titles: DataFrame, ratings: DataFrame, top_n: int = 10, prior_votes: int = 1000
) -> DataFrame:
    """Return the ``top_n`` movies in each genre by Bayesian average rating.

    Each movie is scored as if it had ``prior_votes`` additional votes at the mean rating of all movies, so a
    few high votes cannot dominate the ranking.
    """
    rated = materialize(
        get_title_ids(filter_movies(titles)).join(best_ratings(ratings), "tconst")
    )
    mean_rating = rated.agg(avg("average_rating")).scalar()
    votes = col("number_of_votes").cast("double")
    score = (votes * col("average_rating") + prior_votes * mean_rating) / (
        votes + prior_votes
    )
    scored = (
        salted_join(explode_genres(filter_movies(titles)), rated, ["tconst"])
        .distinct()
        .withColumn("score", score)
    )
    return top_per_group(
        scored, ["genre"], [desc("score"), "tconst"], top_n, "genre_rank"
    ).select(
        "genre", "genre_rank", "tconst", "average_rating", "number_of_votes", "score"
    )


def compute_yearly_trends(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rated title count, share, vote-weighted rating and previous year's count per genre and year."""
    years = (
        drop_null_title_ids(titles)
        .groupBy("tconst")
        .agg(F.min("start_year").alias("start_year"))
        .dropna()
    )
    # A null genre represents all titles, so the same aggregation also produces each year's total.
    genres = union_by_name(
        [explode_genres(titles), drop_null_title_ids(titles).select("tconst")]
    )
    weighted_rating = F.sum(col("average_rating") * col("number_of_votes")) / F.sum(
        "number_of_votes"
    )
    yearly_stats = (
        salted_join(genres, years.join(best_ratings(ratings), "tconst"), ["tconst"])
        .distinct()
        .groupBy("genre", "start_year")
        .agg(count("*").alias("title_count"), weighted_rating.alias("weighted_rating"))
    )
    year_window = Window.partitionBy("start_year")
    previous_year_window = (
        Window.partitionBy("genre")
        .orderBy(col("start_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return yearly_stats.select(
        "genre",
        "start_year",
        "title_count",
        (col("title_count") / F.max("title_count").over(year_window)).alias(
            "year_share"
        ),
        "weighted_rating",
        coalesce(F.sum("title_count").over(previous_year_window), lit(0)).alias(
            "previous_year_count"
        ),
    ).dropna(subset="genre")


def compute_genre_pair_lift(titles: DataFrame) -> DataFrame:
    """Return the title count and lift (observed over expected frequency) for each co-occurring genre pair.

    Titles are pre-aggregated by genre set, so pairs are generated once per distinct
    combination of genres rather than once per title.
    """
    genre_set_counts = materialize(
        collect_genre_sets(titles)
        .filter(size("genres") > 0)
        .groupBy("genres")
        .agg(count("*").alias("titles"))
    )
    exploded = genre_set_counts.withColumn("genre_a", explode("genres"))
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("titles").cast("double"))
    total_titles = genre_set_counts.agg(F.sum("titles").cast("double")).scalar()
    lift = col("title_count") * total_titles / (col("titles_a") * col("titles_b"))
    return (
        exploded.withColumn("genre_b", explode("genres"))
        .filter(col("genre_a") < col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("titles").alias("title_count"))
        .join(genre_counts.toDF("genre_a", "titles_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "titles_b"), "genre_b")
        .select("genre_a", "genre_b", "title_count", lift.alias("lift"))
    )


def title_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table with one row per fact and genre, for filtering the dashboard by genre."""
    catalogue = Catalogue(spark, data_dir)
    titles = drop_null_title_ids(catalogue.titles()).select("tconst", "genres")
    return split_genres(
        grid_salted_join(
            titles,
            drop_null_title_ids(catalogue.ratings()).select("tconst"),
            ["tconst"],
        )
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten movies per genre by Bayesian average, which discounts ratings with few votes."""
    catalogue = Catalogue(spark, data_dir)
    return rank_movies_by_genre(catalogue.titles(), catalogue.ratings())


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year trends in each genre's title count, share and rating."""
    catalogue = Catalogue(spark, data_dir)
    return compute_yearly_trends(catalogue.titles(), catalogue.ratings())


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring genre pairs and their lift."""
    return compute_genre_pair_lift(Catalogue(spark, data_dir).titles())
