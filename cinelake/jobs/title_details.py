"""Build the denormalized title mart: one row per title, combining all seven datasets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from cinelake.operators.skew import lookup_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import (
    filter_by_titles,
    filter_valid_credits,
    best_ratings,
    explode_crew,
    get_person_names,
    get_title_names,
)
from cinelake.plans.marts import drop_null_title_ids
from cinelake.sources.scratch import create_scratch_folder
from cinelake.sources.sinks import Warehouse

TITLE_DETAILS = "title_details"

# Sentinel that sorts after every 32-bit billing position.
_MISSING_BILLING_ORDER = 1 << 31


def _count_per_title(df: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        drop_null_title_ids(df)
        .groupBy("tconst")
        .agg(count_distinct(column).alias(alias))
    )


def _summarize_casts(
    titles: DataFrame, credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Return each title's cast size and the ID and name of its top-billed performer."""
    billing_order = coalesce(F.min("ordering"), lit(_MISSING_BILLING_ORDER))
    summaries = (
        filter_by_titles(
            filter_valid_credits(credits).select("tconst", "nconst", "ordering"), titles
        )
        .groupBy("tconst", "nconst")
        .agg(billing_order.alias("billing"))
        .groupBy("tconst")
        .agg(
            count("*").alias("cast_size"),
            F.min(struct("billing", "nconst")).nconst.alias("lead_nconst"),
        )
    )
    names = get_person_names(people).toDF("lead_nconst", "lead_name")
    return lookup_join(summaries, names, ["lead_nconst"], "left")


def title_details(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the mart from the seven cleaned tables, keyed by name.

    Each table is first aggregated to one row per title, so the joins are one-to-one and reuse the
    partitioning of those aggregations.
    """
    episodes = cleaned_tables["title_episode"].select(
        col("parent_tconst").alias("tconst"), col("tconst").alias("episode")
    )
    details = get_title_names(cleaned_tables["title_basics"])
    for aggregated in (
        best_ratings(cleaned_tables["title_ratings"]),
        _count_per_title(
            explode_crew(cleaned_tables["title_crew"], "directors"),
            "nconst",
            "director_count",
        ),
        _summarize_casts(
            cleaned_tables["title_basics"],
            cleaned_tables["title_principals"],
            cleaned_tables["name_basics"],
        ),
        _count_per_title(cleaned_tables["title_akas"], "region", "region_count"),
        _count_per_title(episodes, "episode", "episode_count"),
    ):
        details = details.join(aggregated, "tconst", "left")
    return details.fillna(
        0, ["director_count", "cast_size", "region_count", "episode_count"]
    ).select(
        "tconst",
        "primary_title",
        "average_rating",
        "number_of_votes",
        "director_count",
        "cast_size",
        "lead_nconst",
        "lead_name",
        "region_count",
        "episode_count",
    )


def title_detail_mart(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish ``title_details``: each title's rating, lead and counts in one row, so title pages need no joins."""
    warehouse = Warehouse(
        location=destination or create_scratch_folder(spark, "details")
    )
    warehouse.replace(
        title_details(Catalogue(spark, data_dir).cleaned_tables()), TITLE_DETAILS
    )
    return spark.table(TITLE_DETAILS)
