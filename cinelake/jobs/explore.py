"""Exploratory summaries of a delivery: schemas, previews and row counts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from cinelake.functions.cells import add_prefix
from cinelake.operators.frames import union_by_name
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.cleaning import normalize_column_names
from cinelake.sources.datasets import find_dataset
from cinelake.sources.dumps import read_dump

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class TableOverview:
    """A table's schema, preview rows and row count."""

    schema: StructType
    preview: list[Row]
    row_count: int

    def __str__(self) -> str:
        lines = ["\t".join(map(str, row)) for row in [self.schema.names, *self.preview]]
        return "\n".join([self.schema.treeString(), *lines, f"{self.row_count} rows"])


def describe_table(df: DataFrame, preview_rows: int = PREVIEW_ROWS) -> TableOverview:
    """Return the schema, first rows and row count of a DataFrame."""
    return TableOverview(df.schema, df.take(preview_rows), df.count())


def read_people(spark: SparkSession, source: str, *, quoted: bool = True) -> DataFrame:
    """Read the people dump with its schema, normalize column names, and add a birth-year sentence, ``year_statement``.

    Null tokens in string columns are preserved so that the data can be inspected as delivered.
    """
    people = normalize_column_names(
        read_dump(spark, source, find_dataset("name_basics").schema, quoted=quoted)
    )
    return people.withColumn(
        "year_statement", add_prefix("The year is ", col("birth_year"))
    )


def describe_delivery(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each raw table, with its position, data type and the table's row count."""

    def describe_columns(table_name: str, df: DataFrame) -> DataFrame:
        column_structs = [
            struct(
                lit(position).alias("column_position"),
                lit(column_name).alias("column_name"),
                lit(data_type).alias("data_type"),
            )
            for position, (column_name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(count("*").alias("row_count")).select(
            lit(table_name).alias("table_name"),
            lit(find_dataset(table_name).source_name).alias("source_name"),
            inline(array(*column_structs)),
            "row_count",
        )

    return union_by_name(
        describe_columns(table_name, df) for table_name, df in tables.items()
    )


def dataset_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared columns and row count of each of the seven datasets."""
    return describe_delivery(Catalogue(spark, data_dir).delivery())


def preview_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 raw rows of the credits, the largest dump."""
    return Catalogue(spark, data_dir).raw("title_principals").limit(PREVIEW_ROWS)
