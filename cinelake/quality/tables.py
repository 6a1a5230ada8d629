"""Data quality audits of a delivery's raw tables, keyed by table name."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from cinelake.functions.cells import null_if_missing
from cinelake.functions.lists import trimmed_items
from cinelake.operators.frames import union_by_name
from cinelake.operators.skew import lookup_join, with_group_aggregates
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.cleaning import cleaned_name, tidy
from cinelake.plans.entities import filter_valid_credits, explode_crew
from cinelake.session import run_concurrently
from cinelake.sources.datasets import find_dataset
from cinelake.sources.scratch import materialize


class ForeignKey(NamedTuple):
    """A column whose values, or list items, reference ids in the ``target`` table."""

    table: str
    column: str
    target: str
    is_list: bool = False


FOREIGN_KEYS = (
    ForeignKey("title_akas", "titleId", "title_basics"),
    ForeignKey("title_crew", "tconst", "title_basics"),
    ForeignKey("title_episode", "tconst", "title_basics"),
    ForeignKey("title_episode", "parentTconst", "title_basics"),
    ForeignKey("title_principals", "tconst", "title_basics"),
    ForeignKey("title_ratings", "tconst", "title_basics"),
    ForeignKey("name_basics", "knownForTitles", "title_basics", is_list=True),
    ForeignKey("title_principals", "nconst", "name_basics"),
    ForeignKey("title_crew", "directors", "name_basics", is_list=True),
    ForeignKey("title_crew", "writers", "name_basics", is_list=True),
)


def _cast_to_string(column: StructField) -> Column:
    """Cast a column to string, with null for missing values. Adding 0 normalizes negative zero."""
    if isinstance(column.dataType, StringType):
        return null_if_missing(col(column.name))
    return (col(column.name) + 0).cast("string")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, missing count, exact distinct count and maximum string length.

    Each table is scanned once. Value counts are partially aggregated before the shuffle.
    """
    column_specs, value_dfs = [], []
    for name, df in tables.items():
        unpivoted = df.select(
            posexplode(array(*map(_cast_to_string, df.schema))).alias("offset", "value")
        )
        value_dfs.append(
            unpivoted.select(
                (col("offset") + len(column_specs)).alias("column_id"), "value"
            )
        )
        column_specs += [[name, column, data_type] for column, data_type in df.dtypes]
    value_counts = union_by_name(value_dfs).groupBy("column_id", "value").count()
    profiles = value_counts.groupBy("column_id").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("value"), col("count"))).alias("missing_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
    )
    column_metadata = value_counts.sparkSession.tvf.posexplode(lit(column_specs)).toDF(
        "column_id", "column"
    )
    table_name, column_name, data_type = (col("column")[i] for i in range(3))
    return column_metadata.join(profiles, "column_id", "left").select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        *(
            coalesce(metric, lit(0)).alias(metric)
            for metric in ("row_count", "missing_count", "distinct_count")
        ),
        when(data_type == "string", col("max_length")).alias("max_length"),
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys. A ``variant_count`` of 1 means exact duplicates; more means conflicting rows.

    Keys are counted first, so only the few rows with duplicate keys are compared across all columns.
    """

    def count_variants(name: str, raw: DataFrame) -> DataFrame:
        keys = [cleaned_name(column) for column in find_dataset(name).key]
        df = tidy(raw).dropna(subset=keys)
        ordering = col("ordering") if "ordering" in keys else lit(None).cast("int")
        duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1)
        variants = (
            lookup_join(df, materialize(duplicate_keys), keys, "left_semi")
            .groupBy(*df.columns)
            .count()
        )
        return variants.select(
            lit(name).alias("table_name"),
            col(keys[0]).alias("record_id"),
            ordering.alias("ordering"),
            "count",
        )

    spark = next(iter(tables.values())).sparkSession
    return (
        union_by_name(
            run_concurrently(
                spark,
                [partial(count_variants, name, raw) for name, raw in tables.items()],
            )
        )
        .groupBy("table_name", "record_id", "ordering")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter(col("row_count") > 1)
    )


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the references, orphaned references and distinct orphaned ids for each foreign key.

    References and target ids are unioned and aggregated by id. This needs one shuffle and no join,
    and hot keys are partially aggregated before the shuffle.
    """

    def select_ids(
        table: str, column: str, target: str, is_list: bool = False
    ) -> DataFrame:
        value = null_if_missing(col(column))
        id_col = explode(trimmed_items(value)) if is_list else value
        return (
            tables[table]
            .select(id_col.alias("id"), lit(target).alias("target"))
            .dropna()
        )

    references = [
        select_ids(*fk).withColumn("key", lit(i)) for i, fk in enumerate(FOREIGN_KEYS)
    ]
    targets = sorted({fk.target for fk in FOREIGN_KEYS})
    target_ids = [
        select_ids(target, find_dataset(target).key[0], target) for target in targets
    ]
    counts_by_id = (
        union_by_name(references + target_ids)
        .groupBy("target", "id")
        .agg(
            bool_and(isnotnull("key")).alias("is_orphan"),
            *(
                count_if(col("key") == i).alias(f"mentions_{i}")
                for i in range(len(FOREIGN_KEYS))
            ),
        )
    )

    def build_metrics(fk: ForeignKey, ref_count: Column) -> Column:
        return struct(
            lit(f"{fk.table}.{fk.column}").alias("source_column"),
            coalesce(F.sum(ref_count), lit(0)).alias("reference_count"),
            coalesce(F.sum(when(col("is_orphan"), ref_count)), lit(0)).alias(
                "orphan_count"
            ),
            count_if(col("is_orphan") & (ref_count > 0)).alias("orphan_ids"),
        )

    fk_metrics = array(
        *(build_metrics(fk, col(f"mentions_{i}")) for i, fk in enumerate(FOREIGN_KEYS))
    )
    return counts_by_id.agg(fk_metrics.alias("per_key")).select(inline("per_key"))


def compare_directors(crew: DataFrame, all_credits: DataFrame) -> DataFrame:
    """Return directors found only in the crew or only in the credits, for titles with directors in both."""
    credited = (
        filter_valid_credits(all_credits)
        .filter(col("category") == "director")
        .select("tconst", "nconst")
    )
    combined = union_by_name(
        [
            explode_crew(crew, "directors").withColumns(
                {"in_crew": lit(True), "in_credits": lit(False)}
            ),
            credited.withColumns({"in_crew": lit(False), "in_credits": lit(True)}),
        ]
    )
    in_crew = bool_or("in_crew")
    in_credits = bool_or("in_credits")
    directors = combined.groupBy("tconst", "nconst").agg(
        in_crew.alias("in_crew"), in_credits.alias("in_credits")
    )
    return (
        with_group_aggregates(
            materialize(directors), ["tconst"], has_crew=in_crew, has_credits=in_credits
        )
        .filter(
            col("has_crew") & col("has_credits") & (col("in_crew") != col("in_credits"))
        )
        .select(
            "tconst",
            "nconst",
            when(col("in_crew"), "crew").otherwise("credits").alias("only_in"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing count, distinct count and maximum length to detect data drift."""
    return profile_columns(Catalogue(spark, data_dir).delivery())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the dumps, which fan out fact rows and inflate genre counts."""
    return find_duplicate_keys(Catalogue(spark, data_dir).delivery())


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of title and person ids in the dumps."""
    return count_orphans(Catalogue(spark, data_dir).delivery())


def crew_credit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose directors differ between the crew dump and the credits dump."""
    catalogue = Catalogue(spark, data_dir)
    return compare_directors(catalogue.crew(), catalogue.tidy("title_principals"))
