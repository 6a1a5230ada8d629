"""Validation and source reconciliation checks for the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    size,
    trim,
)

from cinelake.functions.cells import first_matching_label
from cinelake.functions.lists import all_items
from cinelake.operators.skew import lookup_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.cleaning import TITLE_TYPE_LABELS
from cinelake.plans.entities import RUNTIME_MINUTES_RANGE, PLAUSIBLE_YEARS, RATING_SCALE
from cinelake.plans.marts import (
    build_compact_facts,
    drop_null_title_ids,
    compute_genre_list_weights,
)
from cinelake.sources.scratch import materialize


def get_title_rules() -> dict[str, Column]:
    """Return the violation conditions for title rows, keyed by rule name. Nulls are not violations."""
    genres = all_items(col("genres"))
    has_malformed_genre = exists(
        genres, lambda genre: (genre == "") | (genre != trim(genre))
    )
    return {
        "adult_flag": ~col("is_adult").isin(0, 1),
        "start_year": ~col("start_year").between(*PLAUSIBLE_YEARS),
        "end_before_start": col("end_year") < col("start_year"),
        "runtime": ~col("runtime_minutes").between(*RUNTIME_MINUTES_RANGE),
        "genre_list": has_malformed_genre
        | (size(array_distinct(genres)) < size(genres)),
    }


def get_rating_rules() -> dict[str, Column]:
    """Return the violation conditions for ratings rows, keyed by rule name. Nulls are not violations."""
    return {
        "rating": ~col("average_rating").between(*RATING_SCALE),
        "votes": col("number_of_votes") < 1,
    }


def find_rule_violations(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per title and violated rule, with the number of affected facts.

    Each rule applies to one side of the join. The fact count is that side's violation count multiplied by
    the other side's row count, which avoids building the full join.
    """

    def count_violations(
        df: DataFrame, total_col: str, rules: dict[str, Column]
    ) -> DataFrame:
        violation_counts = [
            count_if(condition).alias(name) for name, condition in rules.items()
        ]
        return (
            drop_null_title_ids(df)
            .groupBy("tconst")
            .agg(count("*").alias(total_col), *violation_counts)
        )

    title_rules = get_title_rules()
    rating_rules = get_rating_rules()
    return (
        count_violations(titles, "title_rows", title_rules)
        .join(count_violations(ratings, "rating_rows", rating_rules), "tconst")
        .withColumns({name: col(name) * col("rating_rows") for name in title_rules})
        .withColumns({name: col(name) * col("title_rows") for name in rating_rules})
        .unpivot("tconst", [*title_rules, *rating_rules], "rule_name", "fact_count")
        .filter(col("fact_count") > 0)
    )


def reconcile_titles(all_titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count source title rows and the resulting fact rows by title type and outcome."""
    is_supported_type = col("title_type").isin(*TITLE_TYPE_LABELS).eqNullSafe(True)
    is_joinable = is_supported_type & col("tconst").isNotNull()
    titles = all_titles.select("tconst", "title_type")
    rating_counts = (
        drop_null_title_ids(ratings).groupBy("tconst").agg(count("*").alias("facts"))
    )
    joined = lookup_join(titles.filter(is_joinable), rating_counts, ["tconst"], "left")
    outcome = first_matching_label(
        {
            "type_dropped": ~is_supported_type,
            "missing_key": isnull("tconst"),
            "unrated": isnull("facts"),
            "published": lit(True),
        }
    )
    return (
        joined.unionByName(titles.filter(~is_joinable), allowMissingColumns=True)
        .groupBy(col("title_type").alias("raw_type"), outcome.alias("outcome"))
        .agg(
            count("*").alias("title_rows"),
            coalesce(F.sum("facts"), lit(0)).alias("fact_rows"),
        )
    )


def measure_genre_count_inflation(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each genre's published count with its distinct rated titles to measure overcounting from duplicates."""
    return (
        compute_genre_list_weights(
            materialize(build_compact_facts(titles, ratings, "genres"))
        )
        .withColumn("genres_name", explode(all_items(col("genres"))))
        .groupBy("genres_name")
        .agg(
            F.sum("weight").alias("num_of_films"),
            count_distinct("tconst").alias("title_count"),
        )
        .withColumn(
            "surplus_percent",
            100.0 * (col("num_of_films") - col("title_count")) / col("title_count"),
        )
    )


def validate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid years, runtimes, ratings and genre lists before they reach the dashboard."""
    catalogue = Catalogue(spark, data_dir)
    return find_rule_violations(catalogue.titles(), catalogue.ratings())


def title_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many title rows of each type are excluded from the fact table, and why."""
    catalogue = Catalogue(spark, data_dir)
    return reconcile_titles(catalogue.tidy("title_basics"), catalogue.ratings())


def genre_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate ids and list items inflate each count in the genre table."""
    catalogue = Catalogue(spark, data_dir)
    return measure_genre_count_inflation(catalogue.titles(), catalogue.ratings())
