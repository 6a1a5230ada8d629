"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetrize_pairs(
    pairs: DataFrame, left_col: str, right_col: str, *extra_cols: str
) -> DataFrame:
    """Emit each pair in both directions, passing ``extra_cols`` through unchanged."""
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    return pairs.select(
        inline(array(struct(left_col, right_col), swapped)), *extra_cols
    )


def align_by_key(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each side's non-key columns in the structs ``before`` and ``after``.

    A struct is null if the key is missing from that side. Duplicate keys are resolved by keeping the greatest
    row, comparing columns left to right with nulls lowest. This takes a single shuffle, with map-side
    deduplication before it.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *key_cols,
            struct(*(name for name in df.columns if name not in key_cols)).alias(side)
        )

    return (
        union_by_name([pack_values(before, "before"), pack_values(after, "after")])
        .groupBy(*key_cols)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
