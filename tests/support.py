"""Helpers for building small inputs and comparing results."""

import gzip
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.sources.datasets import RAW_SCHEMAS
from cinelake.sqltext import get_query_sql, with_shared_views

NO_SUCCESS_FILES = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, StructType.fromDDL(schema)))


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write the rows of a raw table to a single Parquet file. Short rows are padded with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, RAW_SCHEMAS[table]), path)


def write_raw_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all raw tables to ``folder``. Omitted tables are written with no rows."""
    for table in RAW_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a gzipped TSV file, replacing each ``|`` with a tab."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(
            "".join(line.replace("|", "\t") + "\n" for line in lines).encode()
        )
    )
    return str(path)


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement on the raw tables in ``data_dir`` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        columns = connection.sql(f"DESCRIBE {statement}").fetchall()
        return [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in columns
        ], connection.sql(statement).fetchall()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement that may also reference the cleaned tables and marts, and return its rows."""
    return run_sql(data_dir, with_shared_views(statement))[1]


def collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that tolerates small floating-point differences."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            f"{value + 0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, get_query_sql(query))
    result_df = query(spark, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(result_df, expected_rows)
