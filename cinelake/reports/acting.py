"""Reports on acting credits: characters and careers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cinelake.functions.lists import json_strings
from cinelake.operators.skew import hot_keys, salted_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import filter_valid_credits, get_title_years
from cinelake.plans.marts import drop_null_title_ids
from cinelake.session import get_shuffle_partitions


def _explode_characters(credits: DataFrame) -> DataFrame:
    """Explode character lists into rows of ``tconst``, ``nconst`` and ``name``, keeping duplicates."""
    return filter_valid_credits(credits).select(
        "tconst", "nconst", explode(json_strings(col("characters"))).alias("name")
    )


def _count_roles(credits: DataFrame) -> DataFrame:
    """Return partial title counts per performer (``nconst``) and character (``name``), using one shuffle by title.

    ``counts_title`` flags one row per title and character, so counting distinct titles needs no extra shuffle.
    The partition count is explicit because Spark would otherwise coalesce by compressed size, causing larger sorts.
    """
    character_window = Window.partitionBy("tconst", "name").orderBy("nconst")
    return (
        _explode_characters(credits)
        .repartition(get_shuffle_partitions(credits.sparkSession), "tconst")
        .withColumn("before", lag("nconst").over(character_window))
        .filter(~col("nconst").eqNullSafe(col("before")))
        .select(
            "name",
            "nconst",
            lit(1).alias("count"),
            isnull("before").alias("counts_title"),
        )
    )


def _count_skewed_roles(credits: DataFrame) -> DataFrame:
    """Variant of :func:`_count_roles` for titles too large for one task. Flagged rows have a null ``nconst``."""
    return (
        _explode_characters(credits)
        .distinct()
        .groupingSets(
            [["name", "tconst"], ["name", "nconst"]], "name", "tconst", "nconst"
        )
        .count()
        .select("name", "nconst", "count", isnotnull("tconst").alias("counts_title"))
    )


def count_characters(credits: DataFrame) -> DataFrame:
    """Return each character name's title count, performer count and top performer by number of titles."""
    if hot_titles := hot_keys(drop_null_title_ids(credits), ["tconst"]):
        annotated = hot_titles.with_lane_counts(credits)
        is_hot = col("_lanes") > 1
        role_counts = _count_roles(annotated.filter(~is_hot)).unionByName(
            _count_skewed_roles(annotated.filter(is_hot))
        )
    else:
        role_counts = _count_roles(credits)
    performer_sort_key = when(isnotnull("nconst"), struct(-col("count"), "nconst"))
    return (
        role_counts.groupBy("name", "nconst")
        .agg(F.sum("count").alias("count"), count_if("counts_title").alias("titles"))
        .groupBy(col("name").alias("character_name"))
        .agg(
            F.sum("titles").alias("title_count"),
            count("nconst").alias("performer_count"),
            F.min(performer_sort_key).nconst.alias("top_nconst"),
        )
    )


def _max_year_gap(years: Column) -> Column:
    """Return the largest number of years strictly between adjacent elements of a sorted array."""
    gaps = transform(years, lambda year, i: get(years, i + 1) - year - 1)
    return coalesce(array_max(gaps), lit(0))


def summarise_careers(credits: DataFrame, all_titles: DataFrame) -> DataFrame:
    """Return each performer's title count, top-billed role count, active years and longest career gap.

    Only plausible years are included, which bounds each performer's set of years to 171 entries.
    """
    roles = filter_valid_credits(credits).select("tconst", "nconst", "ordering")
    years = sort_array(collect_set("start_year"))
    return (
        salted_join(roles, get_title_years(all_titles), ["tconst"], "left")
        .groupBy("tconst", "start_year", "nconst")
        .agg(bool_or(col("ordering") == 1).alias("is_lead"))
        .groupBy("nconst")
        .agg(
            count("*").alias("title_count"),
            count_if("is_lead").alias("lead_count"),
            years.alias("years"),
        )
        .select(
            "nconst",
            "title_count",
            "lead_count",
            array_min("years").alias("first_year"),
            array_max("years").alias("last_year"),
            size("years").alias("active_years"),
            _max_year_gap(col("years")).alias("longest_break"),
        )
    )


def character_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the title count, performer count and most frequent performer for each character name."""
    return count_characters(Catalogue(spark, data_dir).acting_credits())


def performer_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each performer's title count, lead role count, active years and longest career gap."""
    catalogue = Catalogue(spark, data_dir)
    return summarise_careers(catalogue.acting_credits(), catalogue.tidy("title_basics"))
