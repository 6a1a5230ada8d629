"""Reports on localized title names by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
)

from cinelake.operators.skew import lookup_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import filter_by_titles
from cinelake.plans.marts import drop_null_title_ids


def select_localized_titles(
    akas: DataFrame, titles: DataFrame, all_titles: DataFrame
) -> DataFrame:
    """Select the preferred name in each region for each of the cleaned ``titles``.

    Display names take priority, with ties broken by ``ordering`` (nulls last), then by name. ``is_renamed`` is true
    if the selected name matches no ``primary_title`` for that title in ``all_titles``, regardless of title type.
    """
    sort_key = struct(
        ~col("types").eqNullSafe("display"),
        col("ordering").isNull(),
        col("ordering"),
        col("title"),
    )
    regional_names = akas.dropna(subset=["region", "title"]).select(
        "tconst", "region", "title", "types", "ordering"
    )
    preferred_names = (
        filter_by_titles(regional_names, titles)
        .groupBy("tconst", "region")
        .agg(
            F.min(sort_key).title.alias("local_title"),
            count_distinct("title").alias("name_count"),
        )
    )
    primary_titles = (
        all_titles.select("tconst", col("primary_title").alias("local_title"))
        .dropna()
        .distinct()
        .withColumn("is_usual", lit(True))
    )
    return preferred_names.join(
        primary_titles, ["tconst", "local_title"], "left"
    ).select(
        "tconst",
        "region",
        "local_title",
        "name_count",
        isnull("is_usual").alias("is_renamed"),
    )


def measure_coverage(akas: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the count and share of titles with a regional name, and the language count, per region and title type."""
    title_types = drop_null_title_ids(titles).select("tconst", "title_type").distinct()
    # Small enough to broadcast: one row for each of the five retained title types.
    type_totals = broadcast(
        title_types.groupBy("title_type").agg(count("*").alias("all_titles"))
    )
    regional_names = akas.dropna(subset=["tconst", "region"]).select(
        "tconst", "region", "language"
    )
    return (
        lookup_join(regional_names, title_types, ["tconst"])
        .groupBy("region", "title_type")
        .agg(
            count_distinct("tconst").alias("covered_titles"),
            count_distinct("language").alias("language_count"),
        )
        .join(type_totals, "title_type")
        .withColumn("coverage", col("covered_titles") / col("all_titles"))
        .select("region", "title_type", "covered_titles", "coverage", "language_count")
    )


def localized_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the preferred name for each title and region."""
    catalogue = Catalogue(spark, data_dir)
    return select_localized_titles(
        catalogue.tidy("title_akas"), catalogue.titles(), catalogue.tidy("title_basics")
    )


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of titles with a regional name, per region and title type."""
    catalogue = Catalogue(spark, data_dir)
    return measure_coverage(catalogue.tidy("title_akas"), catalogue.titles())
