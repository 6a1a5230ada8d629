"""Incremental sync of the fact table using daily inserts and deletes instead of a full reload.

Facts have no primary key and can be duplicated, so the table stores each distinct fact once with its row count in
``copies``. A change record holds the new count rather than a delta, so applying it is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
)

from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import grid_salted_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.marts import FACT_COLUMNS, drop_null_title_ids
from cinelake.sources.scratch import create_scratch_folder
from cinelake.sources.sinks import overwrite_folder
from cinelake.sources.storage import is_complete
from cinelake.sources.versioned import VersionedTable

_COPIES_PER_ARRAY = 1 << 16


def synced_facts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the fact table maintained by :func:`apply_fact_changes`."""
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()
    )
    return VersionedTable(
        spark, path, f"fact_id string, {columns_ddl}, copies bigint", key=["fact_id"]
    )


def read_synced_facts(table: VersionedTable) -> DataFrame:
    """Read the table and explode each fact into ``copies`` rows, matching the output of a full rebuild."""
    chunk_offset = explode(sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_ARRAY)))
    copy_indices = sequence(
        lit(1), least(col("copies") - col("earlier"), lit(_COPIES_PER_ARRAY))
    )
    return (
        table.read()
        .withColumn("earlier", chunk_offset)
        .withColumn("copy", explode(copy_indices))
        .select(*FACT_COLUMNS)
    )


def _fact_id() -> Column:
    return sha2(to_json(struct(*FACT_COLUMNS)), 256)


def count_distinct_facts(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each distinct fact with its count in ``copies``. Duplicates are pre-aggregated to avoid join fan-out."""

    def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
        return (
            drop_null_title_ids(df)
            .groupBy(*df.columns)
            .agg(count("*").alias(count_col))
        )

    joined = grid_salted_join(
        count_duplicates(titles, "title_rows"),
        count_duplicates(ratings, "rating_rows"),
        ["tconst"],
    )
    return joined.select(
        *FACT_COLUMNS, (col("title_rows") * col("rating_rows")).alias("copies")
    )


def diff_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return distinct facts whose ``copies`` differ, with ``copies_before`` and ``copies_after``. Matching is null-safe."""
    snapshots = {"copies_before": old_facts, "copies_after": new_facts}
    return (
        union_by_name(
            facts.withColumnRenamed("copies", count_col)
            for count_col, facts in snapshots.items()
        )
        .groupBy(*FACT_COLUMNS)
        .agg(
            *(
                coalesce(F.sum(count_col), lit(0)).alias(count_col)
                for count_col in snapshots
            )
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def apply_fact_changes(table: VersionedTable, changes: DataFrame, label: str) -> None:
    """Apply a change set: upsert facts with a positive count and delete those whose count is zero."""
    changes = changes.withColumns(
        {"fact_id": _fact_id(), "copies": col("copies_after")}
    )
    table.upsert(
        changes.filter(col("copies") > 0),
        label,
        deleted_keys=changes.filter(col("copies") == 0),
    )


def sync_facts(
    table: VersionedTable, facts: DataFrame, changes_path: str, label: str
) -> DataFrame:
    """Diff the table against the distinct ``facts``, store and apply the change set once per ``label``, and return it."""
    changes = diff_facts(table.read(), facts)
    change_set_path = f"{changes_path}/{label}"
    if not is_complete(table.spark, change_set_path):
        overwrite_folder(changes, change_set_path)
    stored_changes = table.spark.read.schema(changes.schema).parquet(change_set_path)
    apply_fact_changes(table, stored_changes, label)
    return stored_changes


def sync_warehouse_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the fact table from yesterday's snapshot to today's and return the applied inserts and deletes."""
    catalogue = Catalogue(spark, data_dir)
    scratch_path = create_scratch_folder(spark, "synced-facts")
    table = synced_facts_table(spark, f"{scratch_path}/facts")
    prior_facts = count_distinct_facts(
        catalogue.prior_titles(), catalogue.prior_ratings()
    )
    table.replace(prior_facts.withColumn("fact_id", _fact_id()), "yesterday")
    return sync_facts(
        table,
        count_distinct_facts(catalogue.titles(), catalogue.ratings()),
        f"{scratch_path}/changes",
        "today",
    )
