"""Ingest a single dump into a cleaned Parquet folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.cleaning import TITLE_LINK_PREFIX, clean
from cinelake.sources.datasets import find_dataset
from cinelake.sources.dumps import read_full_dump
from cinelake.sources.sinks import DEFAULT_NUM_FILES, replace_folder


@dataclass(frozen=True)
class IngestOptions:
    """Options for reading dumps and writing the cleaned output.

    Attributes:
        quoted: Whether fields are enclosed in double quotes. Disable this for sources that write unquoted
            values; otherwise a title that starts with a quote consumes the rest of its line.
        files: Number of files per cleaned folder, or None for one per task, which suits large dumps.
        link_prefix: URL prefix prepended to a title ID to build its link.
    """

    quoted: bool = True
    files: int | None = DEFAULT_NUM_FILES
    link_prefix: str = TITLE_LINK_PREFIX


def ingest(
    spark: SparkSession,
    source: str,
    dataset_name: str,
    destination: str,
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Read a dump with its declared schema, clean it, replace ``destination`` and return the written rows.

    An unknown dataset name is rejected before anything is read. Malformed lines and mismatched headers are
    tolerated. An unreadable dump fails the job and leaves ``destination`` unchanged.
    """
    dataset = find_dataset(dataset_name)
    raw = read_full_dump(spark, source, dataset.schema, quoted=options.quoted)
    return replace_folder(
        clean(dataset.name, raw, options.link_prefix), destination, options.files
    )
