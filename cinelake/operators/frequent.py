"""Single-pass heavy-hitter detection that avoids shuffling the distinct values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A frequent-items sketch with m counters overestimates by at most 3.5 / m of all rows.
_COUNTERS_PER_VALUE = 8
_MERGE_GROUPS = 512


def find_frequent_values(df: DataFrame, value: Column, one_in: int) -> DataFrame:
    """Return ``value``, ``estimate`` and ``share`` for values in at least ``1 / one_in`` of the non-null rows.

    There are no false negatives. Counts are never underestimated and are overestimated by less than half the
    threshold, so the result has at most ``2 * one_in`` rows. Each task builds a fixed-size sketch, and the
    sketches are merged in two stages so that no single task has to merge them all.
    """
    num_counters = lit(_COUNTERS_PER_VALUE * one_in)
    sketches = (
        df.filter(value.isNotNull())
        .select(
            value.alias("value"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), num_counters).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        merged.select("total", inline(top_k).alias("value", "estimate"))
        .filter(col("estimate") * one_in >= col("total"))
        .select("value", "estimate", (col("estimate") / col("total")).alias("share"))
    )
