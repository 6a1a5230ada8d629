"""Exact percentiles computed without loading a group's values into memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, struct, when

from cinelake.operators.ordering import with_running_total
from cinelake.operators.skew import with_group_aggregates
from cinelake.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the sum of ``weight_col`` and one column per entry in ``percentiles``.

    ``weight_col`` is the row's frequency. Percentile p is the value at position ``p * (n - 1)`` of the group's
    sorted values, with linear interpolation. Rows are first aggregated into a histogram, whose running totals
    give the range of positions for each value.
    """
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(
            struct(*group_by).alias("group"),
            col(value_col).cast("double").alias("value"),
        )
        .agg(F.sum(weight_col).alias("count"))
    )
    cumulative = materialize(
        with_running_total(
            histogram, ["group"], ["value"], col("count"), "first_position"
        )
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("first_position") <= position, col("value")))

    def compute_percentile(fraction: float) -> Column:
        position = fraction * (col("total") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        with_group_aggregates(cumulative, ["group"], total=F.sum("count"))
        .groupBy("group", "total")
        .agg(
            *(
                compute_percentile(fraction).alias(name)
                for name, fraction in percentiles.items()
            )
        )
        .select("group.*", col("total").alias(weight_col), *percentiles)
    )
