"""Publish the fact and genre marts, each as a folder and as a warehouse table."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.catalogue import Catalogue
from cinelake.plans.marts import count_genres, add_unit_counts, join_facts
from cinelake.session import run_concurrently
from cinelake.sources.scratch import create_scratch_folder
from cinelake.sources.sinks import (
    DEFAULT_NUM_FILES,
    Warehouse,
    overwrite_folder,
    replace_folder,
)

FACTS, GENRES = "facts_movies", "dim_genres"


@dataclass(frozen=True)
class MartTargets:
    """Output folders and warehouse tables that a mart build overwrites."""

    facts_folder: str
    genres_folder: str
    facts_table: str = FACTS
    genres_table: str = GENRES

    @classmethod
    def within(cls, lake_dir: str, database: str | None = None) -> "MartTargets":
        """Return the default layout: folders under ``lake_dir`` and tables of the same names in ``database``."""
        qualifier = f"{database}." if database else ""
        return cls(
            f"{lake_dir}/{FACTS}",
            f"{lake_dir}/{GENRES}",
            qualifier + FACTS,
            qualifier + GENRES,
        )


class Marts(NamedTuple):
    """DataFrames for the two published marts."""

    facts: DataFrame
    genres: DataFrame


def build_marts(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    targets: MartTargets,
    warehouse: Warehouse = Warehouse(),
    files: int | None = DEFAULT_NUM_FILES,
) -> Marts:
    """Rebuild both marts from the cleaned titles and ratings, given as folders or glob patterns.

    ``files`` sets the number of fact files, or one per task if None. Existing facts are preserved if the join fails.
    The join runs once; the warehouse table and the genre counts are derived from the written facts.
    Also registers the temporary views ``cleaned_titles``, ``cleaned_ratings`` and
    ``movie_facts``.
    """
    titles = spark.read.parquet(titles_path)
    ratings = spark.read.parquet(ratings_path)
    facts = replace_folder(join_facts(titles, ratings), targets.facts_folder, files)
    for view, df in {
        "cleaned_titles": titles,
        "cleaned_ratings": ratings,
        "movie_facts": facts,
    }.items():
        df.createOrReplaceTempView(view)

    def publish_facts() -> DataFrame:
        warehouse.replace(facts, targets.facts_table)
        return facts

    def publish_genres() -> DataFrame:
        genres = replace_folder(
            count_genres(add_unit_counts(facts)), targets.genres_folder, files=1
        )
        warehouse.replace(genres, targets.genres_table)
        return genres

    return Marts(*run_concurrently(spark, [publish_facts, publish_genres]))


def _publish_from_raw_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> None:
    catalogue = Catalogue(spark, data_dir)
    lake_dir = lake_dir or create_scratch_folder(spark, "marts")
    titles_path = f"{lake_dir}/title_basics"
    ratings_path = f"{lake_dir}/title_ratings"
    cleaned_by_path = {
        titles_path: catalogue.titles(),
        ratings_path: catalogue.ratings(),
    }
    run_concurrently(
        spark,
        [partial(overwrite_folder, df, path) for path, df in cleaned_by_path.items()],
    )
    warehouse = Warehouse(location=f"{lake_dir}/warehouse")
    build_marts(
        spark,
        f"{titles_path}/*",
        f"{ratings_path}/*",
        MartTargets.within(lake_dir),
        warehouse,
    )


def build_facts_movies(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Clean the raw titles and ratings, publish both marts and return the fact table."""
    _publish_from_raw_tables(spark, data_dir, destination)
    return spark.table(FACTS)


def build_dim_genres(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Clean the raw titles and ratings, publish both marts and return the genre table."""
    _publish_from_raw_tables(spark, data_dir, destination)
    return spark.table(GENRES)
