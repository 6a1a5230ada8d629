"""Tables and reports built from the retained daily ratings dumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from cinelake.operators.skew import SaltedRows
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import (
    get_daily_ratings,
    is_valid_rating,
    reading,
    get_title_names,
)
from cinelake.plans.marts import drop_null_title_ids
from cinelake.sources.scratch import create_scratch_folder, scratch_scope
from cinelake.sources.sinks import overwrite_folder
from cinelake.sources.versioned import VersionedTable


def latest_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the latest-ratings table maintained by :func:`apply_loads`."""
    schema = """
        tconst string, average_rating double, number_of_votes int, dump_date date, first_dump_date date,
        loaded_at timestamp_ntz
    """
    return VersionedTable(spark, path, schema, key=["tconst"])


def _get_latest_per_title(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Return each title's latest valid rating (``loaded``) and earliest dump date (``loaded_since``)."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*group_cols, "tconst")
        .agg(F.max(reading()).alias("loaded"), F.min("dump_date").alias("loaded_since"))
    )


def _upsert_changed_rows(
    table: VersionedTable, incoming_ratings: DataFrame, label: str
) -> None:
    """Compare the output of :func:`_get_latest_per_title` with the stored rows, and upsert new or changed rows."""
    stored_ratings = table.read(keys=incoming_ratings).select(
        "tconst", reading().alias("stored"), "first_dump_date"
    )
    needs_update = (col("loaded") > col("stored")) | (
        col("loaded_since") < col("first_dump_date")
    )
    merged_cols = {
        "newest": greatest("loaded", "stored"),
        "first_dump_date": least("loaded_since", "first_dump_date"),
    }
    changes = (
        incoming_ratings.join(stored_ratings, "tconst", "left")
        .filter(col("stored").isNull() | needs_update)
        .withColumns(merged_cols)
    )
    table.upsert(changes.select("tconst", "newest.*", "first_dump_date"), label)


def apply_load(table: VersionedTable, ratings: DataFrame, label: str) -> None:
    """Upsert one load of ratings, at most once per ``label``.

    Stored and incoming rows are ranked by the same ordering, so late or duplicate rows never overwrite newer
    ones and the load order does not matter. Only stored rows for the titles in the load are compared, and
    only new or changed rows are written.
    """
    _upsert_changed_rows(table, _get_latest_per_title(ratings), label)


def apply_loads(table: VersionedTable, history: DataFrame) -> None:
    """Upsert the history as one load per load date, oldest first, skipping loads already applied.

    A load's label includes its row count, so a date that has gained rows since it was applied is reprocessed.
    A single shuffle aggregates all pending loads to one row per title each, staged in partitions by load date. This
    avoids rescanning the history for every load and gives Spark each load's size when it plans the join.
    """
    spark = history.sparkSession
    valid_ratings = history.filter(is_valid_rating()).withColumn(
        "load_day", col("loaded_at").cast("date").cast("string")
    )
    # Safe to collect: there is only one row per load date.
    labels_by_day = {
        day: f"{day}-{row_count}"
        for day, row_count in valid_ratings.groupBy("load_day").count().collect()
    }
    pending_days = sorted(
        day for day, label in labels_by_day.items() if not table.has(label)
    )
    pending_loads = _get_latest_per_title(
        valid_ratings.filter(col("load_day").isin(pending_days)), "load_day"
    )
    reader = spark.read.schema(pending_loads.drop("load_day").schema)
    with scratch_scope():
        staging_path = create_scratch_folder(spark, "loads")
        pending_loads.write.parquet(staging_path, mode="append", partitionBy="load_day")
        for day in pending_days:
            _upsert_changed_rows(
                table,
                reader.parquet(f"{staging_path}/load_day={day}"),
                labels_by_day[day],
            )


def _compute_periods(history: DataFrame) -> DataFrame:
    """Compute rows for :func:`build_rating_periods`. All steps key on title; windows see one row per title and day."""
    title_window = Window.partitionBy("tconst").orderBy("dump_date")
    valid_to = lead("dump_date").over(title_window)
    return (
        get_daily_ratings(history)
        .withColumn("rating_before", lag("average_rating").over(title_window))
        .filter(~col("average_rating").eqNullSafe(col("rating_before")))
        .select(
            "tconst",
            col("dump_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            "average_rating",
            col("number_of_votes").alias("first_votes"),
        )
    )


def build_rating_periods(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per title and period of unchanged rating. ``valid_to`` is exclusive.

    Dumps are ordered by dump date, regardless of load time. One shuffle by title covers both the daily deduplication
    and the comparison between days. Only hot keys are pre-aggregated to daily ratings.
    """
    ratings = drop_null_title_ids(history)
    return SaltedRows(ratings, ["tconst"]).summarize(ratings, _compute_periods)


def forward_fill_ratings(history: DataFrame, max_days: int = 7) -> DataFrame:
    """Return each title's daily ratings, with missing days forward-filled up to the latest dump date.

    ``days_stale`` is the age of the rating in each row. A rating is carried forward for at most ``max_days``.
    """
    next_date = lead("dump_date").over(
        Window.partitionBy("tconst").orderBy("dump_date")
    )
    latest_dump_date = history.agg(F.max("dump_date")).scalar()
    gap_days = datediff(coalesce(date_sub(next_date, 1), latest_dump_date), "dump_date")
    return (
        get_daily_ratings(history)
        .withColumn("gap", least(gap_days, lit(max_days)))
        .withColumn("days_stale", explode(sequence(lit(0), "gap")))
        .withColumn("dump_date", date_add("dump_date", "days_stale"))
        .drop("gap")
    )


def find_trending(
    history: DataFrame, all_titles: DataFrame, lookback_days: int = 7, top_n: int = 100
) -> DataFrame:
    """Return the top titles by vote gain between the latest dump and their last one at least ``lookback_days`` older."""
    latest_dump_date = history.agg(F.max("dump_date")).scalar()
    age_days = col("age")
    sort_cols = [desc("vote_gain"), "tconst"]
    top_titles = (
        history.filter(is_valid_rating())
        .withColumn("age", datediff(latest_dump_date, "dump_date"))
        .filter((age_days == 0) | (age_days >= lookback_days))
        .groupBy("tconst")
        .agg(
            F.max(when(age_days >= lookback_days, reading())).number_of_votes.alias(
                "votes_before"
            ),
            F.max(when(age_days == 0, reading())).number_of_votes.alias("votes_now"),
        )
        .withColumn("vote_gain", col("votes_now") - col("votes_before"))
        .filter(col("vote_gain") > 0)
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    # The unpartitioned window and both broadcasts are bounded by ``top_n`` rows.
    title_names = get_title_names(
        all_titles.join(broadcast(top_titles), "tconst", "left_semi")
    )
    return top_titles.join(broadcast(title_names), "tconst", "left").select(
        row_number().over(Window.orderBy(*sort_cols)).alias("trend_rank"),
        "tconst",
        "primary_title",
        "votes_before",
        "votes_now",
        "vote_gain",
    )


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert pending loads into the latest-ratings table and return the latest rating for each title."""
    table = latest_ratings_table(
        spark, destination or create_scratch_folder(spark, "latest-ratings")
    )
    apply_loads(table, Catalogue(spark, data_dir).rating_history())
    return table.read().drop("loaded_at")


def rating_versions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the stored SCD Type 2 history of each title's rating and return it."""
    destination = (
        destination or f"{create_scratch_folder(spark, 'history')}/rating_versions"
    )
    return overwrite_folder(
        build_rating_periods(Catalogue(spark, data_dir).rating_history()), destination
    )


def fill_rating_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each title's daily rating so that truncated dumps leave no gaps in charts."""
    return forward_fill_ratings(Catalogue(spark, data_dir).rating_history())


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles by votes gained over the last week of dumps."""
    catalogue = Catalogue(spark, data_dir)
    return find_trending(catalogue.rating_history(), catalogue.tidy("title_basics"))
