"""Monitoring of the daily ratings deliveries."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    log,
    when,
    zip_with,
)

from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import RATING_SCALE, reading


def is_late() -> Column:
    """Check whether a history row was loaded on a calendar day after its dump date."""
    return col("loaded_at").cast("date") > col("dump_date")


def audit_deliveries(history: DataFrame, min_title_percent: int = 90) -> DataFrame:
    """Report the size, duplicate and late row counts, and a truncation flag for each dump date.

    A dump is flagged ``is_short`` if its title count is below ``min_title_percent`` percent of the previous
    dump's. The unpartitioned window processes only one row per day.
    """
    title_count = count_distinct("tconst")
    daily_stats = history.groupBy("dump_date").agg(
        count("*").alias("row_count"),
        title_count.alias("title_count"),
        (count("tconst") - title_count).alias("surplus_rows"),
        count_if(is_late()).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    prev_title_count = lag("title_count", default=0).over(Window.orderBy("dump_date"))
    return daily_stats.withColumn(
        "is_short", col("title_count") * 100 < prev_title_count * min_title_percent
    )


def measure_drift(history: DataFrame) -> DataFrame:
    """Compute the mean rating and the distribution drift from the previous dump for each dump date.

    Uses the latest finite rating loaded for each title, even if out of range. ``stability_index`` is the population
    stability index (PSI) over whole-star bins plus an underflow and an overflow bin; a value above 0.1 commonly
    indicates drift. Bin counts are smoothed by adding 0.5, so empty bins have a nonzero share. The unpartitioned
    window processes only one row per day.
    """
    (min_rating, max_rating), rating = RATING_SCALE, col("average_rating")
    star_bins = (
        (rating >= star) & (rating < star + 1) & (rating <= max_rating)
        for star in range(min_rating, max_rating + 1)
    )
    bins = [rating < min_rating, *star_bins, rating > max_rating]
    shares = [
        (count_if(in_bin) + 0.5) / (count(rating) + len(bins) / 2) for in_bin in bins
    ]
    has_id_and_finite_rating = col("tconst").isNotNull() & (F.abs(rating) < math.inf)
    date_window = Window.orderBy("dump_date")
    psi_terms = zip_with(
        "shares", "shares_before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    return (
        history.groupBy("dump_date", "tconst")
        .agg(
            F.max(when(has_id_and_finite_rating, reading())).average_rating.alias(
                "average_rating"
            )
        )
        .groupBy("dump_date")
        .agg(
            count(rating).alias("title_count"),
            count_if(~rating.between(min_rating, max_rating)).alias("off_scale_count"),
            avg(rating).alias("mean_rating"),
            array(*shares).alias("shares"),
        )
        .withColumn("previous_date", lag("dump_date").over(date_window))
        .withColumn("shares_before", lag("shares").over(date_window))
        .withColumn(
            "stability_index",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term),
        )
        .drop("shares", "shares_before")
    )


def dump_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, duplicated and truncated ratings dumps."""
    return audit_deliveries(Catalogue(spark, data_dir).rating_history())


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating distribution drift between consecutive dumps, which may indicate a scale change or partial dump."""
    return measure_drift(Catalogue(spark, data_dir).rating_history())
