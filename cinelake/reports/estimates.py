"""Approximate reports that use fixed-size mergeable sketches where exact results would need a large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from cinelake.functions.cells import decade
from cinelake.functions.lists import filled_items
from cinelake.operators.frequent import find_frequent_values
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import (
    PLAUSIBLE_YEARS,
    filter_valid_credits,
    get_daily_ratings,
)
from cinelake.plans.marts import drop_null_title_ids

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
PERCENTILE_LEVELS = [25, 50, 75, 90, 99]
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def estimate_performers(credits: DataFrame, all_titles: DataFrame) -> DataFrame:
    """Estimate distinct performers per genre and decade, and per genre overall (null decade), within 5 percent.

    Each title's cast is aggregated into one HyperLogLog sketch before the join, so even a very large cast is
    a single small row. Genre totals are computed by merging the per-decade sketches.
    """
    cast_sketches = (
        filter_valid_credits(credits)
        .groupBy("tconst")
        .agg(hll_sketch_agg("nconst", HLL_LOG_REGISTERS).alias("sketch"))
    )
    title_genre_decades = (
        drop_null_title_ids(all_titles)
        .filter(col("start_year").between(*PLAUSIBLE_YEARS))
        .select(
            "tconst",
            explode(filled_items(col("genres"))).alias("genre"),
            decade(col("start_year")).alias("decade"),
        )
        .distinct()
    )
    return (
        title_genre_decades.join(cast_sketches, "tconst")
        .groupBy("genre", "decade")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("performer_estimate"))
    )


def estimate_vote_percentiles(rating_history: DataFrame) -> DataFrame:
    """Estimate percentiles of votes per title for each dump date. Each estimate is an observed value."""
    fractions = [level / 100 for level in PERCENTILE_LEVELS]
    estimates = percentile_approx("number_of_votes", fractions, PERCENTILE_ACCURACY)
    estimates_by_level = map_from_arrays(lit(PERCENTILE_LEVELS), "estimates")
    return (
        get_daily_ratings(rating_history)
        .groupBy("dump_date")
        .agg(count("*").alias("title_count"), estimates.alias("estimates"))
        .select(
            "*", explode(estimates_by_level).alias("percent_level", "votes_estimate")
        )
        .select("dump_date", "percent_level", "title_count", "votes_estimate")
    )


def find_frequent_characters(
    credits: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the ``characters`` values that account for at least ``1 / inverse_support`` of non-null values."""
    frequent_values = find_frequent_values(
        filter_valid_credits(credits), col("characters"), inverse_support
    )
    return frequent_values.select(
        col("value").alias("characters"), col("estimate").alias("credit_estimate")
    )


def approx_performers_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distinct performer count per genre and decade."""
    catalogue = Catalogue(spark, data_dir)
    return estimate_performers(
        catalogue.acting_credits(), catalogue.tidy("title_basics")
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate percentiles of votes per title for each daily dump."""
    return estimate_vote_percentiles(Catalogue(spark, data_dir).rating_history())


def approx_frequent_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent characters in acting credits, with approximate counts."""
    return find_frequent_characters(Catalogue(spark, data_dir).acting_credits())
