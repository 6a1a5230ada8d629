"""Convert between Arrow batches and Python rows within a task, using bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_CONVERSION_BATCH_SIZE = 1024


def _to_python_values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a column to a list. Invalid UTF-8, which Spark allows and web crawls contain, becomes U+FFFD."""
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        raw_values = column.cast(pa.large_binary()).to_pylist()
        return [
            None if value is None else value.decode(errors="replace")
            for value in raw_values
        ]


def iter_python_rows(*columns: pa.Array | pa.ChunkedArray) -> Iterator[tuple]:
    """Yield the rows of Arrow columns as Python tuples, converting them in small batches."""
    for start in range(0, len(columns[0]), _CONVERSION_BATCH_SIZE):
        yield from zip(
            *(
                _to_python_values(column.slice(start, _CONVERSION_BATCH_SIZE))
                for column in columns
            )
        )


def per_row(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row of a batch."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*row) for row in iter_python_rows(*columns)], arrow_type
        )

    return arrow_udf(apply, spark_type)


def flat_map(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    whole_task: bool = False,
) -> DataFrame:
    """Flat-map ``function`` over the row iterator of each Arrow batch, or of each partition if ``whole_task`` is set.

    Values for array columns may be NumPy arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iters = (iter_python_rows(*batch.columns) for batch in batches)
        output_rows = chain.from_iterable(
            map(function, [chain.from_iterable(row_iters)] if whole_task else row_iters)
        )
        while chunk := list(islice(output_rows, _CONVERSION_BATCH_SIZE)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(apply, schema)
