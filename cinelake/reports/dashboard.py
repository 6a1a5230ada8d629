"""Dashboard metrics.

Metrics are computed from facts weighted by ``fact_count``: use ``add_unit_counts`` on the published fact table, or
``build_compact_facts`` on the cleaned tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, when

from cinelake.functions.cells import decade
from cinelake.operators.percentiles import exact_percentiles
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.marts import build_compact_facts

RUNTIME_PERCENTILES = {"p10_minutes": 0.1, "median_minutes": 0.5, "p90_minutes": 0.9}


def _num_of_films() -> Column:
    return F.sum("fact_count").alias("num_of_films")


def _is_movie() -> Column:
    return col("title_type") == "Movie"


def longest_movie(counted: DataFrame) -> DataFrame:
    """Return the maximum movie runtime in minutes and hours. Outliers are not removed."""
    max_runtime = F.max("runtime_minutes")
    return counted.filter(_is_movie()).agg(
        max_runtime.alias("longest_minutes"), (max_runtime / 60).alias("longest_hours")
    )


def share_per_type(counted: DataFrame) -> DataFrame:
    """Return the film count and percentage per title type. The unpartitioned window covers at most five rows."""
    total_films = F.sum("num_of_films").over(Window.partitionBy())
    type_counts = counted.groupBy("title_type").agg(_num_of_films())
    return type_counts.withColumn(
        "share_percent", 100.0 * col("num_of_films") / total_films
    )


def film_totals(counted: DataFrame) -> DataFrame:
    """Count films across all title types, and those of type ``Movie``."""
    movie_count = F.sum(when(_is_movie(), col("fact_count")))
    return counted.agg(_num_of_films(), movie_count.alias("num_of_movies")).fillna(0)


def films_per_year(counted: DataFrame) -> DataFrame:
    """Count films per release year. Null years are grouped into one row."""
    return counted.groupBy("start_year").agg(_num_of_films())


def build_filter_cube(counted: DataFrame) -> DataFrame:
    """Compute metrics for every combination of the title type, year and adult filters.

    ``rolled_up`` is a bitmask that distinguishes a rolled-up dimension from a null value: 4 for the title type,
    2 for the year and 1 for the adult flag. The cube expands its input eightfold, so the facts are
    pre-aggregated to the cube's finest grain.
    """
    dimensions = ["title_type", "start_year", "is_adult"]
    pre_aggregated = counted.groupBy(*dimensions).agg(
        F.sum("fact_count").alias("fact_count"),
        F.sum("total_votes").alias("total_votes"),
        F.max("runtime_minutes").alias("runtime_minutes"),
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            _num_of_films(),
            F.sum("total_votes").alias("total_votes"),
            F.max("runtime_minutes").alias("longest_minutes"),
        )
        .select(
            "rolled_up", *dimensions, "num_of_films", "total_votes", "longest_minutes"
        )
    )


def compute_runtime_percentiles(counted: DataFrame) -> DataFrame:
    """Compute exact percentiles of positive runtimes per title type and decade."""
    valid_runtimes = counted.filter(col("runtime_minutes") > 0).withColumn(
        "decade", decade(col("start_year"))
    )
    percentiles = exact_percentiles(
        valid_runtimes,
        ["title_type", "decade"],
        "runtime_minutes",
        "fact_count",
        RUNTIME_PERCENTILES,
    )
    return percentiles.withColumnRenamed("fact_count", "num_of_films")


def _facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    catalogue = Catalogue(spark, data_dir)
    return build_compact_facts(catalogue.titles(), catalogue.ratings(), *columns)


def longest_movie_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runtime of the longest rated movie."""
    return longest_movie(_facts(spark, data_dir, "title_type", "runtime_minutes"))


def title_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each title type's share of rated films."""
    return share_per_type(_facts(spark, data_dir, "title_type"))


def total_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rated films and how many of them are movies."""
    return film_totals(_facts(spark, data_dir, "title_type"))


def films_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of rated films by release year."""
    return films_per_year(_facts(spark, data_dir, "start_year"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard metrics for every filter combination, so filtering only needs a lookup."""
    return build_filter_cube(
        _facts(
            spark, data_dir, "title_type", "start_year", "is_adult", "runtime_minutes"
        )
    )


def runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report p10, median and p90 runtimes per title type and decade. These are robust to outliers."""
    return compute_runtime_percentiles(
        _facts(spark, data_dir, "title_type", "start_year", "runtime_minutes")
    )
