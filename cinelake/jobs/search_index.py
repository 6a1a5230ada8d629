"""Inverted index for the dashboard's title search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    size,
)

from cinelake.functions.words import words
from cinelake.operators.ordering import with_running_total
from cinelake.operators.skew import lookup_join, salted_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import best_ratings, get_title_ids
from cinelake.plans.marts import drop_null_title_ids
from cinelake.sources.scratch import materialize


def build_inverted_index(
    titles: DataFrame, akas: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per (word, title) pair, with the word's title count and the title's rank by votes.

    Regional names are also indexed, so titles are searchable in every language. Unrated titles have 0 votes.
    """
    main_names = titles.select(
        "tconst", concat_ws(" ", "primary_title", "original_title").alias("title")
    )
    all_names = drop_null_title_ids(
        main_names.unionByName(akas.select("tconst", "title"))
    )
    title_votes = (
        get_title_ids(titles)
        .join(best_ratings(ratings), "tconst", "left")
        .fillna(0, "number_of_votes")
    )
    postings = materialize(
        salted_join(all_names, title_votes, ["tconst"])
        .select(explode(words(col("title"))).alias("word"), "tconst", "number_of_votes")
        .distinct()
    )
    ranked = with_running_total(
        postings, ["word"], [desc("number_of_votes"), "tconst"], lit(1), "ahead"
    )
    index = lookup_join(
        ranked,
        postings.groupBy("word").agg(F.count("*").alias("title_count")),
        ["word"],
    )
    return index.select(
        "word",
        "title_count",
        (col("ahead") + 1).alias("match_rank"),
        "tconst",
        "number_of_votes",
    )


def search(index: DataFrame, query: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` titles by votes whose names contain every word in the query."""
    query_terms = array_distinct(words(lit(query)))
    return (
        index.filter(array_contains(query_terms, col("word")))
        .groupBy("tconst", "number_of_votes")
        .count()
        .filter(col("count") == size(query_terms))
        .orderBy(desc("number_of_votes"), "tconst")
        .limit(count)
        .drop("count")
    )


def title_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's search index, mapping each word to its matching titles ranked by votes."""
    catalogue = Catalogue(spark, data_dir)
    return build_inverted_index(
        catalogue.titles(), catalogue.tidy("title_akas"), catalogue.ratings()
    )
