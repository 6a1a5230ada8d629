"""Utilities for merging and replacing text spans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)


def merge_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Aggregate rows of ``start`` and exclusive ``end`` into one sorted ``spans`` array per text.

    Overlapping or adjacent spans are merged.
    """
    window_spec = Window.partitionBy(key_col).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            when(coalesce(col("start") > previous_max_end, lit(True)), col("start")),
        )
        .select(key_col, F.max("opening").over(window_spec).alias("start"), "end")
        .groupBy(key_col, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(key_col)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Return the text's UTF-8 bytes with each span replaced by ``replacement``.

    Spans must be sorted, disjoint structs of ``start`` and ``end`` byte offsets. Byte offsets avoid scanning for
    character positions, so the runtime is linear regardless of the number of spans.
    """

    def apply_replacements(args: Column) -> Column:
        starts = array_prepend(args.spans.end, 0)
        ends = array_append(args.spans.start, length(args.data))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substr(args.data, start + 1, end - start).cast("string"),
        )
        return concat_ws(replacement, gaps).cast("binary")

    # Pass the bytes as a lambda argument so they are evaluated once rather than once per span.
    wrapped_args = array(
        struct(text.cast("binary").alias("data"), spans.alias("spans"))
    )
    return when(
        size(spans) > 0, transform(wrapped_args, apply_replacements)[0]
    ).otherwise(text.cast("binary"))
