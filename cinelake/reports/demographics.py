"""Cast demographics: the share of movie roles and age at release for actors and actresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, percentile, when

from cinelake.operators.skew import lookup_join, salted_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import filter_valid_credits, filter_movies, get_title_years

VALID_AGE_RANGE = (0, 110)


def summarise_casts(
    credits: DataFrame, titles: DataFrame, people: DataFrame
) -> DataFrame:
    """Return role and lead counts, share of the decade's roles and median age at release per decade and category.

    Roles are pre-aggregated by age, so the exact median is computed over at most 111 values.
    """
    acting_credits = filter_valid_credits(credits).filter(
        col("category").isin("actor", "actress")
    )
    roles = (
        salted_join(acting_credits, get_title_years(filter_movies(titles)), ["tconst"])
        .groupBy("tconst", "start_year", "nconst", "category")
        .agg(bool_or(col("ordering") == 1).alias("is_lead"))
    )
    birth_years = people.groupBy("nconst").agg(
        F.min("birth_year").cast("bigint").alias("birth_year")
    )
    year = col("start_year")
    age = year - col("birth_year")
    return (
        lookup_join(roles, birth_years, ["nconst"], "left")
        .groupBy(
            (year - year % 10).alias("decade"),
            "category",
            when(age.between(*VALID_AGE_RANGE), age).alias("age"),
        )
        .agg(count("*").alias("parts"), count_if("is_lead").alias("leads"))
        .groupBy("decade", "category")
        .agg(
            F.sum("parts").alias("part_count"),
            F.sum("leads").alias("lead_count"),
            F.sum(when(col("age").isNotNull(), col("parts")).otherwise(0)).alias(
                "aged_count"
            ),
            (
                F.sum("parts")
                / F.sum(F.sum("parts")).over(Window.partitionBy("decade"))
            ).alias("part_share"),
            percentile("age", 0.5, col("parts")).alias("median_age"),
        )
    )


def cast_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie roles, lead roles and median age for actors and actresses by decade."""
    catalogue = Catalogue(spark, data_dir)
    return summarise_casts(
        catalogue.acting_credits(), catalogue.titles(), catalogue.tidy("name_basics")
    )
