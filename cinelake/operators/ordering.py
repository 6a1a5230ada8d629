"""Skew-tolerant ranks, running totals and lag/lead for groups that may be too large for one task.

A window function processes each group in a single task. If there are hot keys, the rows are instead range-partitioned
into equal-sized slices. Windows then run within each slice, and per-slice summary rows carry state across boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from cinelake.operators.skew import hot_keys
from cinelake.session import get_shuffle_partitions
from cinelake.sources.scratch import ScratchTable, materialize

_SLICE_GROUP_KEY = ["_slice", "_group"]


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this kind of rank filter before the shuffle, so each task shuffles at most ``limit`` rows
    per group.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Tag rows with their group and slice, materializing them so that all readers see the same slice boundaries."""
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return materialize(partitioned).withColumn(
        "_group", struct(*group_by) if group_by else lit(True)
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id for per-slice windows. Hash partitioning would give some tasks several slices."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), "_slice")


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, excluding the current row. The first row gets 0."""

    def sum_preceding(
        amount: Column,
        partition_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(amount).over(window), lit(0))

    if not hot_keys(df, group_by):
        return df.withColumn(output_col, sum_preceding(value, group_by, order_by))
    sliced = _assign_slices(df, group_by, order_by)
    # Only a slice's first group can continue from an earlier slice, so this has at most one row per slice.
    offsets = (
        sliced.groupBy(*_SLICE_GROUP_KEY)
        .agg(F.sum(value).alias("_total"))
        .select(
            *_SLICE_GROUP_KEY,
            sum_preceding(col("_total"), ["_group"], ["_slice"]).alias("_carried"),
        )
        .filter(col("_carried") != 0)
    )
    total = sum_preceding(value, _SLICE_GROUP_KEY, order_by) + coalesce(
        "_carried", lit(0)
    )
    joined = _repartition_by_slice(sliced).join(
        broadcast(offsets), _SLICE_GROUP_KEY, "left"
    )
    return joined.select(*df.columns, total.alias(output_col))


def assign_row_numbers(df: DataFrame, order_by: Sequence[str]) -> ScratchTable:
    """Materialize the rows with a zero-based ``number`` and a ``count`` total. ``order_by`` must have no ties."""
    staged = ScratchTable(df)
    result = ScratchTable(
        with_running_total(staged.rows, [], order_by, lit(1), "number"),
        count=count("*"),
    )
    staged.discard()
    return result


def with_neighbours(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's one-based ``position`` in its group, along with its ``previous`` and ``next`` rows.

    Rows are sorted ascending with nulls first. ``previous`` and ``next`` are structs of the ``order_by`` columns,
    and are null for the group's first and last row respectively.
    """
    sort_key = struct(*order_by)

    def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return {
            "position": row_number().over(window).cast("bigint"),
            "previous": lag(sort_key).over(window),
            "next": lead(sort_key).over(window),
        }

    if not hot_keys(df, group_by):
        return df.withColumns(build_window_columns(group_by))
    sliced = _assign_slices(df, group_by, order_by)
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    # Only a slice's first and last group can cross a boundary, so this has at most two rows per slice.
    boundaries = (
        sliced.groupBy(*_SLICE_GROUP_KEY)
        .agg(
            count("*").alias("_rows"),
            F.min(sort_key).alias("_first"),
            F.max(sort_key).alias("_last"),
        )
        .select(
            *_SLICE_GROUP_KEY,
            (F.sum("_rows").over(slice_window) - col("_rows")).alias("_offset"),
            lag("_last").over(slice_window).alias("_before"),
            lead("_first").over(slice_window).alias("_after"),
        )
        .filter(col("_before").isNotNull() | col("_after").isNotNull())
    )
    return (
        _repartition_by_slice(sliced)
        .withColumns(build_window_columns(_SLICE_GROUP_KEY))
        .join(broadcast(boundaries), _SLICE_GROUP_KEY, "left")
        .select(
            *df.columns,
            (col("position") + coalesce("_offset", lit(0))).alias("position"),
            coalesce("previous", "_before").alias("previous"),
            coalesce("next", "_after").alias("next"),
        )
    )
