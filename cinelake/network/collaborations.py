"""Frequent collaborators and cast-based movie similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cinelake.operators.overlap import Overlap, with_group_count
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import (
    filter_by_titles,
    get_cast_members,
    directors,
    filter_movies,
)


def to_title_memberships(people: DataFrame) -> DataFrame:
    """Convert (``tconst``, ``nconst``) pairs to memberships, with titles as groups and people as members."""
    return people.select(col("tconst").alias("group"), col("nconst").alias("member"))


def _jaccard() -> Column:
    return col("shared") / (col("groups") + col("partner_groups") - col("shared"))


def find_costar_pairs(credits: DataFrame, min_titles: int = 2) -> DataFrame:
    """Return performer pairs sharing at least ``min_titles`` titles, with the Jaccard similarity of their titles."""
    memberships = with_group_count(to_title_memberships(get_cast_members(credits)))
    pairs = Overlap(memberships.filter(col("groups") >= min_titles)).repeated_pairs(
        min_titles
    )
    return pairs.select("member", "partner", "shared", _jaccard()).toDF(
        "nconst_a", "nconst_b", "shared_titles", "overlap"
    )


def find_frequent_performers(
    crew: DataFrame, credits: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each director's most frequent performers, with the share of the director's titles they act in."""
    overlap = Overlap(
        with_group_count(to_title_memberships(directors(crew))),
        to_title_memberships(get_cast_members(credits)),
    )
    return (
        overlap.best_partners(top_n, score=col("shared"))
        .select("member", "rank", "partner", "shared", col("shared") / col("groups"))
        .toDF(
            "director_nconst",
            "regular_rank",
            "performer_nconst",
            "shared_titles",
            "title_share",
        )
    )


def find_similar_movies(
    titles: DataFrame, credits: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the ``top_n`` most similar movies for each movie, ranked by the Jaccard similarity of their casts."""
    movie_casts = get_cast_members(
        filter_by_titles(credits.select("tconst", "nconst"), filter_movies(titles))
    )
    by_performer = movie_casts.select(
        col("nconst").alias("group"), col("tconst").alias("member")
    )
    return (
        Overlap(with_group_count(by_performer).filter(col("groups") >= min_shared))
        .best_partners(top_n, _jaccard(), min_shared, prefer_low=["partner_groups"])
        .select("member", "rank", "partner", "shared", "score")
        .toDF(
            "tconst",
            "similarity_rank",
            "similar_tconst",
            "shared_performers",
            "similarity",
        )
    )


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of performers who act together in at least two titles."""
    return find_costar_pairs(Catalogue(spark, data_dir).acting_credits())


def director_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three performers each director works with most often."""
    catalogue = Catalogue(spark, data_dir)
    return find_frequent_performers(catalogue.crew(), catalogue.acting_credits())


def similar_movies_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five movies with the most similar casts for each movie."""
    catalogue = Catalogue(spark, data_dir)
    return find_similar_movies(catalogue.titles(), catalogue.acting_credits())
