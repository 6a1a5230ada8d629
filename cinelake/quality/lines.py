"""Pre-ingestion validation of source files.

The input has one row per line: ``lineId``, ``fileId``, ``sourceName``, ``lineNumber`` and ``lineText``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, get, lit, size, split, when

from cinelake.functions.cells import (
    NUMBER_PATTERNS,
    first_matching_label,
    is_missing,
    parse_cell,
)
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.cleaning import normalize_column_names
from cinelake.session import run_concurrently
from cinelake.sources.datasets import DATASETS, Dataset, find_dataset
from cinelake.sources.scratch import create_scratch_folder, scratch_scope
from cinelake.sources.sinks import overwrite_folder

# Matches a field that starts with a double quote and has no closing quote.
_UNCLOSED_QUOTE_PATTERN = r'(?:\A|\t)"[^"\t]*+(?:\t|\z)'


def _lookup_by_source(values_by_source: dict[str, Column | str]) -> Column:
    """Return the value mapped to the row's source name, or null for unmapped sources."""
    return coalesce(
        *(
            when(col("sourceName") == source, value)
            for source, value in values_by_source.items()
        )
    )


def _split_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("lineNumber") != 1).withColumn(
        "fields", split("lineText", "\t")
    )


def _parse_fields(dataset: Dataset) -> list[Column]:
    return [
        parse_cell(get("fields", i), column.dataType).alias(column.name)
        for i, column in enumerate(dataset.schema)
    ]


def _detect_line_defect(dataset: Dataset) -> Column:
    """Return the first defect that would silently corrupt the line during ingestion, or null if it is valid."""
    has_invalid_number = lit(False)
    for i, column in enumerate(dataset.schema):
        if column.dataType in NUMBER_PATTERNS:
            field = get("fields", i)
            has_invalid_number |= (
                ~is_missing(field) & parse_cell(field, column.dataType).isNull()
            )
    text, key = col("lineText"), get("fields", 0)
    return first_matching_label(
        {
            "blank": text.isNull() | (text == ""),
            "field_count": size("fields") != len(dataset.schema),
            "header": key == dataset.schema.names[0],
            "missing_key": is_missing(key),
            "bad_number": has_invalid_number,
            "open_quote": text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    )


def check_files(lines: DataFrame) -> DataFrame:
    """Return each file's table, data line count and status: ``unknown_source``, ``bad_header``, ``empty`` or ``ok``."""
    is_first_line = col("lineNumber") == 1
    expected_header = _lookup_by_source(
        {dataset.source_name: dataset.header for dataset in DATASETS}
    )
    table_name = _lookup_by_source(
        {dataset.source_name: dataset.name for dataset in DATASETS}
    )
    file_stats = lines.groupBy("fileId", "sourceName").agg(
        count_if(~is_first_line).alias("data_lines"),
        count_if(is_first_line & (col("lineText") == expected_header)).alias(
            "sound_headers"
        ),
    )
    status = first_matching_label(
        {
            "unknown_source": table_name.isNull(),
            "bad_header": col("sound_headers") == 0,
            "empty": col("data_lines") == 0,
            "ok": lit(True),
        }
    )
    return normalize_column_names(
        file_stats.select(
            "fileId",
            "sourceName",
            table_name.alias("table_name"),
            "data_lines",
            status.alias("status"),
        )
    )


def parse_verbatim(lines: DataFrame, dataset_name: str) -> DataFrame:
    """Parse a dataset's non-blank data lines into typed columns, splitting on every tab and treating quotes as text."""
    dataset = find_dataset(dataset_name)
    rows = _split_data_lines(lines).filter(
        (col("sourceName") == dataset.source_name) & (col("lineText") != "")
    )
    return normalize_column_names(rows.select("lineId", *_parse_fields(dataset)))


def quarantine(lines: DataFrame, destination: str) -> DataFrame:
    """Write every data line to exactly one folder under ``destination``, and return the invalid lines.

    Invalid lines go to ``quarantine`` with a failure reason. Valid lines are parsed and written to a folder
    named after their dataset. The input is read and validated once, then partitioned by output.
    """
    spark = lines.sparkSession
    defects = {
        dataset.source_name: _detect_line_defect(dataset) for dataset in DATASETS
    }
    reason = when(
        col("sourceName").isin(*defects), _lookup_by_source(defects)
    ).otherwise("unknown_source")
    route = when(col("reason").isNull(), col("sourceName")).otherwise("quarantine")
    validated = (
        _split_data_lines(lines)
        .select(*lines.columns, reason.alias("reason"))
        .withColumn("bound_for", route)
    )
    with scratch_scope():
        staging_dir = create_scratch_folder(spark, "lines")
        validated.write.parquet(staging_dir, mode="append", partitionBy="bound_for")
        validated = spark.read.schema(validated.schema).parquet(staging_dir)
        invalid = validated.filter(col("bound_for") == "quarantine")
        outputs = {
            "quarantine": normalize_column_names(
                invalid.select("lineId", "sourceName", "lineText", "reason")
            )
        }
        for dataset in DATASETS:
            valid = _split_data_lines(
                validated.filter(col("bound_for") == dataset.source_name)
            )
            outputs[dataset.name] = valid.select("lineId", *_parse_fields(dataset))
        write_tasks = [
            partial(overwrite_folder, df, f"{destination}/{name}")
            for name, df in outputs.items()
        ]
        return run_concurrently(spark, write_tasks)[0]


def validate_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source file belongs to a known dataset, has the expected header and contains data."""
    return check_files(Catalogue(spark, data_dir).raw("dump_lines"))


def parse_titles_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw title lines without quote handling, so titles that start with a quote are preserved."""
    return parse_verbatim(Catalogue(spark, data_dir).raw("dump_lines"), "title_basics")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine malformed source lines and write the valid ones as typed rows."""
    lines = Catalogue(spark, data_dir).raw("dump_lines")
    return quarantine(lines, destination or create_scratch_folder(spark, "quarantine"))
