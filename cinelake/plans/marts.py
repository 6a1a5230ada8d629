"""Transformations that build the fact table and the genre table.

A fact is a cleaned title row joined to a ratings row on the title id. Ids are not guaranteed to be unique,
so duplicates cause join fan-out. Plans that only need fact counts pre-aggregate to avoid it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from cinelake.functions.lists import all_items
from cinelake.operators.skew import lookup_join, grid_salted_join, with_group_aggregates

FACT_COLUMNS = {
    "tconst": "string",
    "title_type": "string",
    "primary_title": "string",
    "original_title": "string",
    "is_adult": "int",
    "start_year": "int",
    "end_year": "int",
    "runtime_minutes": "int",
    "genres": "string",
    "average_rating": "double",
    "number_of_votes": "int",
    "title_link": "string",
}


def drop_null_title_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``tconst``."""
    return df.filter(col("tconst").isNotNull())


def join_facts(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join titles and ratings into fact rows, dropping unrated titles and unmatched ratings."""
    return grid_salted_join(
        drop_null_title_ids(titles), drop_null_title_ids(ratings), ["tconst"]
    ).select(*FACT_COLUMNS)


def build_compact_facts(
    titles: DataFrame, ratings: DataFrame, *columns: str
) -> DataFrame:
    """Build pre-aggregated facts: one row per rated title row, with its id and the given ``columns``.

    ``fact_count`` is the number of facts the row represents, and ``total_votes`` is the sum of their votes.
    """
    rating_totals = (
        drop_null_title_ids(ratings)
        .groupBy("tconst")
        .agg(
            count("*").alias("fact_count"),
            F.sum("number_of_votes").alias("total_votes"),
        )
    )
    return lookup_join(
        drop_null_title_ids(titles).select("tconst", *columns),
        rating_totals,
        ["tconst"],
    )


def add_unit_counts(facts: DataFrame) -> DataFrame:
    """Convert a stored fact table to the :func:`build_compact_facts` format, with a ``fact_count`` of 1 per row."""
    return facts.withColumns(
        {
            "fact_count": lit(1).cast("bigint"),
            "total_votes": col("number_of_votes").cast("bigint"),
        }
    )


def sum_weights_by_genre(weighted_lists: DataFrame) -> DataFrame:
    """Explode ``genres`` and sum ``weight`` per genre, returning ``genres_name`` and ``num_of_films``.

    Items are used as is, including empty and duplicate ones. Identical lists are aggregated before being split.
    """
    return (
        weighted_lists.groupBy("genres")
        .agg(F.sum("weight").alias("weight"))
        .select(explode(all_items(col("genres"))).alias("genres_name"), "weight")
        .groupBy("genres_name")
        .agg(F.sum("weight").alias("num_of_films"))
    )


def compute_genre_list_weights(counted: DataFrame) -> DataFrame:
    """Return the ``genres`` of compact facts, with the ``weight`` that each item contributes to the genre table.

    Each genre of a fact is counted once per fact of the same title, so a title with one fact contributes 1
    and a title with two contributes 4. Multiplying counts avoids a self-join of the facts.
    """
    genre_lists = drop_null_title_ids(counted).select("tconst", "genres", "fact_count")
    with_totals = with_group_aggregates(
        genre_lists, ["tconst"], title_facts=F.sum("fact_count")
    )
    return with_totals.select(
        "tconst", "genres", (col("fact_count") * col("title_facts")).alias("weight")
    )


def count_genres(counted: DataFrame) -> DataFrame:
    """Build the genre table from compact facts."""
    return sum_weights_by_genre(compute_genre_list_weights(counted))
