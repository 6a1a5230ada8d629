"""Build the person dimension: one row per person, with filmography metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import SaltedRows
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import filter_valid_credits, best_ratings, explode_crew
from cinelake.session import estimate_num_tasks
from cinelake.sources.scratch import create_scratch_folder
from cinelake.sources.sinks import Warehouse

PERSON_DETAILS = "person_details"

# A credit row uses about 50x more memory during aggregation than in a shuffle, so tasks are sized by row count.
LISTINGS_PER_TASK = 250_000

_ROLES = ("acted", "directed", "written")


def _aggregate_filmographies(
    credits: DataFrame, crew: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each person's title count per role, total votes and most-voted title. Votes count once per title."""
    role_dfs = (
        filter_valid_credits(credits),
        explode_crew(crew, "directors"),
        explode_crew(crew, "writers"),
    )
    all_credits = union_by_name(
        df.select("tconst", "nconst", lit(True).alias(role))
        for role, df in zip(_ROLES, role_dfs)
    )
    votes = col("number_of_votes")
    num_tasks = estimate_num_tasks(
        all_credits.sparkSession, all_credits.count(), LISTINGS_PER_TASK
    )
    return (
        SaltedRows(all_credits, ["tconst"])
        .join(best_ratings(ratings), "left", num_tasks)
        .groupBy("tconst", "nconst", votes)
        .agg(*(bool_or(role).alias(role) for role in _ROLES))
        .groupBy("nconst")
        .agg(
            *(count(role).alias(f"titles_{role}") for role in _ROLES),
            F.sum(votes).alias("total_votes"),
            F.min(when(votes.isNotNull(), struct(-votes, "tconst"))).tconst.alias(
                "top_tconst"
            ),
        )
    )


def person_details(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the mart from the cleaned tables, keyed by name. All title types are included."""
    people = (
        cleaned_tables["name_basics"]
        .dropna(subset="nconst")
        .groupBy("nconst")
        .agg(
            F.min("primary_name").alias("primary_name"),
            F.min("birth_year").alias("birth_year"),
            F.max("death_year").alias("death_year"),
        )
    )
    filmographies = _aggregate_filmographies(
        cleaned_tables["title_principals"],
        cleaned_tables["title_crew"],
        cleaned_tables["title_ratings"],
    )
    return people.join(filmographies, "nconst", "left").fillna(
        0, [*(f"titles_{role}" for role in _ROLES), "total_votes"]
    )


def person_detail_mart(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish ``person_details``: each person's title count per role, total votes and most-voted title."""
    warehouse = Warehouse(
        location=destination or create_scratch_folder(spark, "details")
    )
    warehouse.replace(
        person_details(Catalogue(spark, data_dir).cleaned_tables()), PERSON_DETAILS
    )
    return spark.table(PERSON_DETAILS)
