"""Export all datasets with adult titles excluded."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    trim,
    when,
)

from cinelake.functions.cells import NULL_TOKEN, is_missing
from cinelake.functions.lists import all_items, trimmed_items
from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import lookup_join
from cinelake.plans.catalogue import Catalogue
from cinelake.session import run_concurrently
from cinelake.sources.scratch import materialize, create_scratch_folder
from cinelake.sources.sinks import overwrite_folder

_TITLE_IDS = ("tconst", "titleId", "parentTconst")
_TITLE_LIST = "knownForTitles"


def find_adult_titles(titles: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values of titles flagged as adult in any raw row, and of their episodes."""
    adult_titles = titles.filter(
        (col("isAdult") == 1) & ~is_missing(col("tconst"))
    ).select("tconst")
    adult_episodes = lookup_join(
        episodes, adult_titles.toDF("parentTconst"), ["parentTconst"], "left_semi"
    )
    return (
        adult_titles.union(adult_episodes.select("tconst"))
        .toDF("id")
        .filter(~is_missing(col("id")))
        .distinct()
    )


def _filter_title_lists(people: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return each distinct list with an excluded title, its filtered value (``left``) and row count (``rows``)."""
    exploded = people.select(
        _TITLE_LIST,
        explode(array_distinct(trimmed_items(col(_TITLE_LIST)))).alias("id"),
    )
    remaining = F.filter(
        all_items(col(_TITLE_LIST)), lambda item: ~array_contains("ids", trim(item))
    )
    return (
        lookup_join(exploded, excluded_ids, ["id"], "left_semi")
        .groupBy(_TITLE_LIST, "id")
        .count()
        .groupBy(_TITLE_LIST)
        .agg(collect_list("id").alias("ids"), F.max("count").alias("rows"))
        .withColumn(
            "left",
            when(size(remaining) > 0, array_join(remaining, ",")).otherwise(NULL_TOKEN),
        )
    )


def export_excluding_titles(
    tables: Mapping[str, DataFrame], excluded_ids: DataFrame, destination: str
) -> DataFrame:
    """Overwrite one folder per raw table, omitting all references to titles whose ``id`` is in ``excluded_ids``.

    Rows for an excluded title or its episodes are dropped, and its ID is removed from title lists. Returns the number
    of kept, removed and edited rows per table.
    """
    excluded_ids = materialize(excluded_ids)

    def export_table(name: str, df: DataFrame) -> DataFrame:
        filtered = df
        count_dfs = [df.select(lit(1).alias("read"))]
        for column in (column for column in df.columns if column in _TITLE_IDS):
            filtered = lookup_join(
                filtered, excluded_ids.toDF(column), [column], "left_anti"
            )
        if _TITLE_LIST in df.columns:
            list_updates = materialize(_filter_title_lists(df, excluded_ids))
            filtered = lookup_join(filtered, list_updates, [_TITLE_LIST], "left")
            filtered = filtered.withColumn(_TITLE_LIST, coalesce("left", _TITLE_LIST))
            count_dfs.append(list_updates.select(col("rows").alias("edited")))
        written = overwrite_folder(
            filtered.select(*df.columns), f"{destination}/{name}"
        )
        counts = union_by_name(
            [*count_dfs, written.select(lit(1).alias("stored"), lit(0).alias("edited"))]
        )
        return counts.agg(
            lit(name).alias("table_name"),
            count("stored").alias("kept_rows"),
            (count("read") - count("stored")).alias("removed_rows"),
            coalesce(F.sum("edited"), lit(0)).alias("edited_rows"),
        )

    return union_by_name(
        run_concurrently(
            excluded_ids.sparkSession,
            [partial(export_table, name, df) for name, df in tables.items()],
        )
    )


def export_without_adult_titles(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the seven datasets without adult titles, their episodes or references to them, and return row counts."""
    tables = Catalogue(spark, data_dir).delivery()
    excluded_ids = find_adult_titles(tables["title_basics"], tables["title_episode"])
    return export_excluding_titles(
        tables, excluded_ids, destination or create_scratch_folder(spark, "export")
    )
