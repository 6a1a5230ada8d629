"""Streaming jobs over the daily ratings loads, which arrive as raw history rows.

Each is a streaming aggregation, so hot keys are partially aggregated before they reach the state store, and each
batch writes only changed rows. By default, late data is always accepted. The two streams whose state grows with
every dump take a ``keep_days`` watermark: dumps that much older than the latest are evicted from state and ignored.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_add,
    explode,
    lit,
    timestamp_seconds,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.plans.cleaning import tidy
from cinelake.plans.entities import is_valid_rating, reading, get_title_names
from cinelake.plans.marts import drop_null_title_ids
from cinelake.quality.deliveries import is_late
from cinelake.sources.scratch import materialize
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.batches import read_appended
from cinelake.streaming.runner import StreamJob

_SECONDS_PER_DAY = 24 * 60 * 60


def _group_with_watermark(
    df: DataFrame, group_columns: list[str], keep_days: int | None
) -> GroupedData:
    """Group by columns that include ``dump_date``, with an optional watermark to expire the state of old dates."""
    if keep_days is None:
        return df.groupBy(*group_columns)
    event_time = timestamp_seconds(
        unix_date("dump_date").cast("bigint") * _SECONDS_PER_DAY
    )
    return (
        df.withColumn("day", event_time)
        .withWatermark("day", f"{keep_days} days")
        .groupBy(*group_columns, "day")
    )


def read_distinct_ratings(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the deduplicated ratings written by :func:`start_distinct_ratings`."""
    schema = StructType.fromDDL(
        "tconst string, dump_date date, average_rating double, number_of_votes int"
    )
    return read_appended(spark, job.output, schema)


def start_distinct_ratings(
    job: StreamJob, arrivals: DataFrame, keep_days: int | None = None
) -> StreamingQuery:
    """Deduplicate the stream on title, dump date, rating and votes, appending each first occurrence.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Instead, the state holds the timestamps
    of the first and last batch that contained the row; the row is new if they are equal.
    """
    dedup_columns = ["tconst", "dump_date", "average_rating", "number_of_votes"]
    timestamped = drop_null_title_ids(tidy(arrivals)).withColumn(
        "batch_time", current_timestamp()
    )
    new_rows = (
        _group_with_watermark(timestamped, dedup_columns, keep_days)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*dedup_columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{job.output}/batch={batch_id}", mode="overwrite")

    return job.for_each_batch(new_rows, process_batch)


def current_facts_table(spark: SparkSession, job: StreamJob) -> VersionedTable:
    """Return the table maintained by :func:`start_current_facts`."""
    schema = "tconst string, primary_title string, average_rating double, number_of_votes int, dump_date date"
    return VersionedTable(spark, job.output, schema, key=["tconst"])


def start_current_facts(
    job: StreamJob, titles: DataFrame, arrivals: DataFrame
) -> StreamingQuery:
    """Upsert the latest rating for each of the static, cleaned ``titles``. Late rows never overwrite newer dumps."""
    title_names = materialize(get_title_names(titles))
    latest_ratings = (
        tidy(arrivals)
        .filter(is_valid_rating())
        .groupBy("tconst")
        .agg(F.max(reading()).alias("newest"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts = materialize(batch_df).join(title_names, "tconst")
        current_facts_table(batch_df.sparkSession, job).upsert(
            facts, f"batch-{batch_id}"
        )

    return job.for_each_batch(
        latest_ratings.select("tconst", "newest.*"), process_batch
    )


def load_windows_table(spark: SparkSession, job: StreamJob) -> VersionedTable:
    """Return the table maintained by :func:`start_load_windows`."""
    schema = "window_start timestamp_ntz, row_count bigint, late_rows bigint, bad_rows bigint, oldest_dump_date date"
    return VersionedTable(spark, job.output, schema, key=["window_start"])


def start_load_windows(job: StreamJob, arrivals: DataFrame) -> StreamingQuery:
    """Count total, late and invalid rows per hourly tumbling window of load time, including the open window."""
    hourly_stats = (
        tidy(arrivals)
        .groupBy(window("loaded_at", "1 hour").start.alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_late()).alias("late_rows"),
            (count("*") - count_if(is_valid_rating())).alias("bad_rows"),
            F.min("dump_date").alias("oldest_dump_date"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_windows_table(batch_df.sparkSession, job).upsert(
            materialize(batch_df), f"batch-{batch_id}"
        )

    return job.for_each_batch(hourly_stats, process_batch)


def vote_surges_table(spark: SparkSession, job: StreamJob) -> VersionedTable:
    """Return the alerts table maintained by :func:`start_vote_surges`."""
    schema = """
        tconst string, dump_date date, votes_before int, votes_after int, rating_before double, rating_after double
    """
    return VersionedTable(spark, job.output, schema, key=["tconst", "dump_date"])


def start_vote_surges(
    job: StreamJob,
    arrivals: DataFrame,
    keep_days: int | None = None,
    min_votes: int = 10,
    min_percent: int = 20,
) -> StreamingQuery:
    """Maintain an alert for each title and date with a day-over-day surge in votes.

    Each row updates two state entries: it is the current value for its own date and the baseline for the next.
    A late or corrected row therefore inserts, updates or deletes exactly the alerts it affects.
    """
    exploded_ratings = (
        tidy(arrivals)
        .filter(is_valid_rating())
        .select(
            "tconst",
            reading().alias("reading"),
            explode(lit([0, 1])).alias("days_ahead"),
        )
        .withColumn("dump_date", date_add("reading.dump_date", "days_ahead"))
    )
    daily_changes = (
        _group_with_watermark(exploded_ratings, ["tconst", "dump_date"], keep_days)
        .agg(
            F.max(when(col("days_ahead") == 1, col("reading"))).alias("before"),
            F.max(when(col("days_ahead") == 0, col("reading"))).alias("after"),
        )
        .select(
            "tconst",
            "dump_date",
            col("before.number_of_votes").alias("votes_before"),
            col("after.number_of_votes").alias("votes_after"),
            col("before.average_rating").alias("rating_before"),
            col("after.average_rating").alias("rating_after"),
        )
        .dropna()
    )
    votes_before = col("votes_before").cast("bigint")
    vote_delta = col("votes_after") - votes_before
    is_surge = (vote_delta >= min_votes) & (
        vote_delta * 100 >= votes_before * min_percent
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        alerts = vote_surges_table(batch_df.sparkSession, job)
        stale_alerts = updates.filter(~is_surge).join(
            alerts.read(), alerts.key, "left_semi"
        )
        alerts.upsert(
            updates.filter(is_surge), f"batch-{batch_id}", deleted_keys=stale_alerts
        )

    return job.for_each_batch(daily_changes, process_batch)
