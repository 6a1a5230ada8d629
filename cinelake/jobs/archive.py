"""Archive deliveries as the raw tables that audits, reports and history jobs read."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from cinelake.operators.skew import lookup_join
from cinelake.session import run_concurrently
from cinelake.sources.datasets import DATASETS, RAW_SCHEMAS, find_dataset
from cinelake.sources.dumps import read_full_dump
from cinelake.sources.scratch import materialize
from cinelake.sources.sinks import overwrite_folder, replace_folder


def archive_delivery(
    spark: SparkSession,
    delivery_dir: str,
    data_dir: str,
    previous_delivery_dir: str | None = None,
    *,
    quoted: bool = True,
) -> None:
    """Overwrite the seven raw tables, plus ``title_basics_prior`` if the previous day's delivery is given."""
    source_paths = {
        dataset.name: f"{delivery_dir}/{dataset.file_name}" for dataset in DATASETS
    }
    if previous_delivery_dir:
        source_paths["title_basics_prior"] = (
            f"{previous_delivery_dir}/{find_dataset('title_basics').file_name}"
        )

    def archive_table(table_name: str) -> None:
        df = read_full_dump(
            spark, source_paths[table_name], RAW_SCHEMAS[table_name], quoted=quoted
        )
        replace_folder(df, f"{data_dir}/{table_name}.parquet", files=None)

    run_concurrently(
        spark, [partial(archive_table, table_name) for table_name in source_paths]
    )


def archive_ratings(
    spark: SparkSession,
    delivery_dir: str,
    data_dir: str,
    dump_date: date,
    *,
    quoted: bool = True,
) -> None:
    """Append the ratings dump to ``rating_history``. Reloads of a date are also kept, and readers prefer the latest."""
    dataset = find_dataset("title_ratings")
    now_in_utc = convert_timezone(None, lit("UTC"), localtimestamp())
    ratings = read_full_dump(
        spark, f"{delivery_dir}/{dataset.file_name}", dataset.schema, quoted=quoted
    )
    ratings_with_metadata = ratings.withColumns(
        {"dumpDate": lit(dump_date), "loadedAt": now_in_utc}
    )
    ratings_with_metadata.write.parquet(f"{data_dir}/rating_history.parquet", "append")


def read_lines(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read every file in a delivery as numbered, unparsed lines with the ``dump_lines`` schema.

    The source name is the part of the path segment before ``.tsv``. A file may be split across several tasks,
    so line numbers are derived from a running total of the line counts per block.
    """
    lines = materialize(
        spark.read.text(delivery_dir, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("lineId"),
            col("value").alias("lineText"),
        )
    )
    cumulative_line_count = F.sum(count("*")).over(
        Window.partitionBy("file").orderBy("block")
    )
    block_offsets = lines.groupBy("file", "block").agg(
        (cumulative_line_count - F.max("lineId")).alias("offset")
    )
    return lookup_join(lines, block_offsets, ["file", "block"]).select(
        "lineId",
        xxhash64("file").alias("fileId"),
        regexp_extract("file", r".*/([^/]*)\.tsv", 1).alias("sourceName"),
        (col("lineId") + col("offset")).cast("int").alias("lineNumber"),
        "lineText",
    )


def archive_lines(spark: SparkSession, delivery_dir: str, data_dir: str) -> None:
    """Overwrite ``dump_lines`` with the delivery's unparsed lines."""
    overwrite_folder(read_lines(spark, delivery_dir), f"{data_dir}/dump_lines.parquet")
