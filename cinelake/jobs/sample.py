"""Create a deterministic sample by title ID, small enough to explore in a notebook."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from cinelake.functions.cells import is_missing
from cinelake.operators.frames import union_by_name
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import filter_by_titles
from cinelake.session import run_concurrently
from cinelake.sources.scratch import create_scratch_folder
from cinelake.sources.sinks import overwrite_folder

_SAMPLE_BUCKETS = 1_000_000

# Maps each sampled table to its row count column in the summary.
_ROW_COUNT_COLUMNS = {
    "title_basics": "title_rows",
    "title_ratings": "rating_rows",
    "title_principals": "credit_rows",
}


def is_sampled(title_id: Column, fraction: float, seed: int) -> Column:
    """Return whether a title is sampled. Hashing the ID keeps the result consistent across tables and runs."""
    bucket = pmod(xxhash64(title_id, lit(seed)), lit(_SAMPLE_BUCKETS))
    return ~is_missing(title_id) & (bucket < fraction * _SAMPLE_BUCKETS)


def write_sample(
    tables: Mapping[str, DataFrame],
    destination: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Write all rows for the sampled titles, one folder per table, and return the written DataFrames.

    ``tables`` must include ``title_basics``; rows with no matching title there are dropped. Each table is
    filtered during the scan, so only sampled rows are shuffled.
    """
    in_sample = is_sampled(col("tconst"), fraction, seed)
    titles = tables["title_basics"].filter(in_sample)

    def write_table(name: str) -> DataFrame:
        sampled = (
            titles
            if name == "title_basics"
            else filter_by_titles(tables[name].filter(in_sample), titles)
        )
        return overwrite_folder(sampled, f"{destination}/{name}")

    return dict(
        zip(
            tables,
            run_concurrently(
                titles.sparkSession, [partial(write_table, name) for name in tables]
            ),
        )
    )


def sample_catalogue(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of titles with their ratings and credits, and return row counts per title."""
    catalogue = Catalogue(spark, data_dir)
    tables = {name: catalogue.raw(name) for name in _ROW_COUNT_COLUMNS}
    samples = write_sample(
        tables, destination or create_scratch_folder(spark, "sample")
    )
    return (
        union_by_name(
            df.select("tconst", lit(name).alias("table"))
            for name, df in samples.items()
        )
        .groupBy("tconst")
        .agg(
            *(
                count_if(col("table") == name).alias(count_col)
                for name, count_col in _ROW_COUNT_COLUMNS.items()
            )
        )
    )
