"""Entity resolution checks: titles with multiple ids, and credits misattributed to a person with the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, when

from cinelake.functions.cells import first_matching_label
from cinelake.functions.words import words
from cinelake.operators.skew import lookup_join, salted_join, with_group_aggregates
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import filter_valid_credits, get_title_years
from cinelake.plans.marts import drop_null_title_ids
from cinelake.sources.scratch import materialize

# Birth and death years below this are data entry errors, such as two-digit years.
_MIN_LIFE_YEAR = 1000


def find_duplicate_titles(titles: DataFrame) -> DataFrame:
    """Find titles with different ids but the same type, start year and normalized name.

    Duplicates are labelled with their group's lowest id and size, which avoids a pairwise join on common names.
    """
    match_keys = ["title_type", "start_year", "name_words"]
    normalized = (
        drop_null_title_ids(titles)
        .withColumn("name_words", array_join(words(col("primary_title")), " "))
        .filter(col("start_year").isNotNull() & (col("name_words") != ""))
        .select("tconst", *match_keys)
        .distinct()
    )
    with_counts = with_group_aggregates(
        materialize(normalized),
        match_keys,
        first_tconst=F.min("tconst"),
        twin_count=count("*"),
    )
    return with_counts.filter(col("twin_count") > 1)


def find_impossible_credits(
    credits: DataFrame,
    people: DataFrame,
    all_titles: DataFrame,
    posthumous_years: int = 5,
) -> DataFrame:
    """Find credits in titles released before the performer's birth or more than ``posthumous_years`` after their death.

    If a person has conflicting rows, the earliest birth year and latest death year are used.
    """
    birth_year, death_year = (
        when(col(name) >= _MIN_LIFE_YEAR, col(name))
        for name in ("birth_year", "death_year")
    )
    lifespans = (
        people.filter(
            col("nconst").isNotNull() & coalesce(birth_year, death_year).isNotNull()
        )
        .groupBy("nconst")
        .agg(
            F.min(birth_year).alias("birth_year"), F.max(death_year).alias("death_year")
        )
    )
    enriched_credits = salted_join(
        filter_valid_credits(credits).select("tconst", "nconst"), lifespans, ["nconst"]
    ).distinct()
    year = col("start_year")
    conflict = first_matching_label(
        {
            "before_birth": year < col("birth_year"),
            "after_death": year - posthumous_years > col("death_year"),
        }
    )
    return (
        lookup_join(enriched_credits, get_title_years(all_titles), ["tconst"])
        .select(
            "tconst",
            "nconst",
            "start_year",
            "birth_year",
            "death_year",
            conflict.alias("conflict"),
        )
        .dropna(subset="conflict")
    )


def duplicate_title_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report titles that appear to be listed under multiple ids and are therefore double-counted."""
    return find_duplicate_titles(Catalogue(spark, data_dir).titles())


def credit_lifespan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report acting credits that conflict with the performer's lifespan."""
    catalogue = Catalogue(spark, data_dir)
    people = catalogue.tidy("name_basics")
    all_titles = catalogue.tidy("title_basics")
    return find_impossible_credits(catalogue.acting_credits(), people, all_titles)
