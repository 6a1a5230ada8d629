"""Streaming versions of the ingest and both marts. Their results match those of the daily batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.history.titles import genre_counts_table, update_genre_counts
from cinelake.operators.frames import empty_dataframe, union_by_name
from cinelake.operators.skew import lookup_join, grid_salted_join
from cinelake.plans.cleaning import clean, clean_titles, tidy
from cinelake.plans.marts import FACT_COLUMNS, drop_null_title_ids, sum_weights_by_genre
from cinelake.sources.datasets import find_dataset
from cinelake.sources.scratch import materialize
from cinelake.streaming.batches import KeyedLog, append_batch, read_appended
from cinelake.streaming.runner import StreamJob


def start_ingest(
    job: StreamJob, dataset_name: str, raw_stream: DataFrame
) -> StreamingQuery:
    """Clean a dataset's raw rows as they arrive and append them to the job's output."""
    return job.append(clean(dataset_name, raw_stream))


def read_ingested(spark: SparkSession, job: StreamJob, dataset_name: str) -> DataFrame:
    """Read the cleaned rows written by :func:`start_ingest`."""
    schema = clean(
        dataset_name, empty_dataframe(spark, find_dataset(dataset_name).schema)
    ).schema
    return read_appended(spark, job.output, schema)


def start_facts(
    job: StreamJob, title_stream: DataFrame, rating_stream: DataFrame
) -> StreamingQuery:
    """Join the title and rating streams, appending each fact as soon as both sides have arrived.

    Matching rows can arrive arbitrarily far apart, so no row can be evicted. Rows are kept in a :class:`KeyedLog`
    instead of a state store, which would send a hot key to a single task. Each batch looks up earlier rows for its
    title IDs, then joins new titles to all ratings and earlier titles to new ratings only.
    """
    sides = {"title": clean_titles(title_stream), "rating": tidy(rating_stream)}
    combined = union_by_name(
        drop_null_title_ids(df).select("tconst", struct("*").alias(side))
        for side, df in sides.items()
    )
    keyed_log = KeyedLog(f"{job.folder}/arrived", "tconst")
    is_new = col("is_new")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows, prior_rows = keyed_log.append(batch_df, batch_id)
        all_rows = union_by_name(
            [
                new_rows.withColumn("is_new", lit(True)),
                materialize(prior_rows).withColumn("is_new", lit(False)),
            ]
        )
        titles, ratings = (
            all_rows.filter(isnotnull(f"{side}.tconst")).select(f"{side}.*", is_new)
            for side in sides
        )
        exploded_titles = titles.withColumn(
            "is_new", explode(when(is_new, lit([True, False])).otherwise(lit([True])))
        )
        append_batch(
            grid_salted_join(exploded_titles, ratings, ["tconst", "is_new"]).select(
                *FACT_COLUMNS
            ),
            job.output,
            batch_id,
        )

    return job.for_each_batch(combined, process_batch)


def read_facts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the facts written by :func:`start_facts`."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items())
    )
    return read_appended(spark, job.output, schema)


def start_genre_counts(
    job: StreamJob, titles: DataFrame, rating_stream: DataFrame
) -> StreamingQuery:
    """Incrementally update the genre counts as ratings arrive for the static, cleaned ``titles``.

    A genre list's weight is its title's row count times the square of the title's rating row count. The rating row
    count is the streaming state. Each batch adds the change in that square for the affected titles, which avoids
    building facts or rereading earlier ratings.
    """
    genre_lists = drop_null_title_ids(titles).select("tconst", "genres")
    rated_ids = drop_null_title_ids(tidy(rating_stream)).select("tconst")
    totals_and_new_rows = union_by_name(
        [rated_ids.groupBy("tconst").count(), rated_ids]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_count = F.max("count")
        old_count = new_count - count_if(col("count").isNull())
        deltas = materialize(
            batch_df.groupBy("tconst").agg(
                (new_count * new_count - old_count * old_count).alias("growth")
            )
        )
        list_counts = (
            lookup_join(genre_lists, deltas, ["tconst"])
            .groupBy("tconst", "genres", "growth")
            .count()
        )
        row_weights = list_counts.groupBy("tconst").agg(
            F.sum(col("count") * col("growth")).alias("per_row")
        )
        weighted = lookup_join(list_counts, row_weights, ["tconst"]).withColumn(
            "weight", col("count") * col("per_row")
        )
        table = genre_counts_table(batch_df.sparkSession, job.output)
        update_genre_counts(table, sum_weights_by_genre(weighted), f"batch-{batch_id}")

    return job.for_each_batch(totals_and_new_rows, process_batch)


def read_genre_counts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the genre counts maintained by :func:`start_genre_counts`."""
    return (
        genre_counts_table(spark, job.output)
        .read()
        .select("genres_name", "num_of_films")
    )
