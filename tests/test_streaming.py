"""Test that streaming jobs match batch results on the edge-case catalogue despite out-of-order input and restarts."""

from datetime import date, datetime
from pathlib import Path

import pytest

from cinelake.plans.catalogue import Catalogue
from cinelake.session import overridden
from cinelake.streaming import marts, ratings
from cinelake.streaming.batches import KeyedLog
from cinelake.streaming.runner import StreamJob, read_landing_stream
from tests.awkward import generate_edge_case_tables
from tests.deliveries import write_dump
from tests.support import assert_rows_equal, select, write_raw_tables, write_table


@pytest.fixture
def job(tmp_path) -> StreamJob:
    return StreamJob(str(tmp_path / "job"), state_partitions=2)


@pytest.fixture
def replay(spark, tmp_path, job):
    """Stream tables in three micro-batches, deleting the second batch's commit to simulate a crash and rerun it."""

    def run_batches(start_query, *tables: str) -> None:
        for batch_id in range(3):
            for table in tables:
                write_table(
                    tmp_path / table / f"{batch_id}.parquet",
                    table,
                    generate_edge_case_tables()[table][batch_id::3],
                )
            stream_dfs = [
                read_landing_stream(spark, table, str(tmp_path / table), "parquet")
                for table in tables
            ]
            start_query(*stream_dfs).awaitTermination()
            if batch_id == 1:
                for filename in ("1", ".1.crc"):
                    Path(job.folder, "checkpoint", "commits", filename).unlink()

    return run_batches


def test_ingest(spark, job, replay, awkward_catalogue):
    assert_rows_equal(marts.read_ingested(spark, job, "title_principals"), [])
    replay(
        lambda credits_df: marts.start_ingest(job, "title_principals", credits_df),
        "title_principals",
    )
    assert_rows_equal(
        marts.read_ingested(spark, job, "title_principals"),
        select(awkward_catalogue, "FROM cleaned_credits"),
    )


def test_ingests_dumps_one_file_per_batch(spark, job, tmp_path):
    for folder in ("early", "late"):
        write_dump(tmp_path / "landing" / folder, "title_principals")
    stream_df = read_landing_stream(
        spark, "title_principals", str(tmp_path / "landing"), files_per_batch=1
    )
    query = marts.start_ingest(job, "title_principals", stream_df)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert_rows_equal(
        marts.read_ingested(spark, job, "title_principals").select("nconst"),
        [("nm1",), ("nm2",)] * 2,
    )


def test_facts(spark, job, replay, awkward_catalogue):
    replay(
        lambda titles_df, ratings_df: marts.start_facts(job, titles_df, ratings_df),
        "title_basics",
        "title_ratings",
    )
    assert_rows_equal(
        marts.read_facts(spark, job), select(awkward_catalogue, "FROM facts")
    )


def test_genre_counts(spark, job, replay, awkward_catalogue):
    titles_df = Catalogue(spark, awkward_catalogue).titles()
    replay(
        lambda ratings_df: marts.start_genre_counts(job, titles_df, ratings_df),
        "title_ratings",
    )
    assert_rows_equal(
        marts.read_genre_counts(spark, job),
        select(awkward_catalogue, "FROM genre_counts"),
    )


def test_keyed_log_returns_only_batch_keys_and_compacts_infrequently(
    spark, tmp_path, written
):
    log = KeyedLog(str(tmp_path), "id", fan_in=3)
    log.append(spark.range(1000), 0)
    for batch_id in (1, 2, 2, 3, 4):
        new_df, previous_df = log.append(spark.range(7, 8), batch_id)
        assert_rows_equal(new_df, [(7,)])
        assert_rows_equal(previous_df, [(7,)] * batch_id)
    assert list(written.values()) == [1000, 1, 1, 1002, 1, 1]
    assert log.runs(14) == [range(9), range(9, 12), range(12, 13), range(13, 14)]


def test_small_ratings_batch_writes_only_affected_titles(spark, job, tmp_path, written):
    titles = [
        (f"t{i}", "movie", "A", "A", 0, 2000, None, 90, "Drama") for i in range(300)
    ]
    titles_df = Catalogue(
        spark, write_raw_tables(tmp_path / "raw", title_basics=titles)
    ).titles()
    for batch_id, batch_size in enumerate([300, 2]):
        written.clear()
        rating_rows = [(tconst, 5.0, 9) for tconst, *_ in titles[:batch_size]]
        write_table(
            tmp_path / "landing" / f"{batch_id}.parquet", "title_ratings", rating_rows
        )
        stream_df = read_landing_stream(
            spark, "title_ratings", str(tmp_path / "landing"), "parquet"
        )
        marts.start_genre_counts(job, titles_df, stream_df).awaitTermination()
    assert max(written.values()) == 2
    assert_rows_equal(marts.read_genre_counts(spark, job), [("Drama", 298 + 2 * 4)])


def test_distinct_ratings(spark, job, replay, awkward_catalogue):
    replay(
        lambda history_df: ratings.start_distinct_ratings(job, history_df),
        "rating_history",
    )
    expected_sql = "SELECT DISTINCT tconst, dump_date, average_rating, number_of_votes FROM history WHERE tconst NOTNULL"
    assert_rows_equal(
        ratings.read_distinct_ratings(spark, job),
        select(awkward_catalogue, expected_sql),
    )


def test_current_facts(spark, job, replay, awkward_catalogue):
    titles_df = Catalogue(spark, awkward_catalogue).titles()
    replay(
        lambda history_df: ratings.start_current_facts(job, titles_df, history_df),
        "rating_history",
    )
    expected_sql = """
        SELECT tconst, min(primary_title), arg_max(average_rating, dump_date), arg_max(number_of_votes, dump_date),
               max(dump_date)
        FROM readings JOIN titles USING (tconst) GROUP BY tconst
    """
    assert_rows_equal(
        ratings.current_facts_table(spark, job).read(),
        select(awkward_catalogue, expected_sql),
    )


def test_load_windows(spark, job, replay, awkward_catalogue):
    replay(
        lambda history_df: ratings.start_load_windows(job, history_df), "rating_history"
    )
    expected_sql = """
        SELECT date_trunc('hour', loaded_at), count(*), count(*) FILTER (loaded_at::DATE > dump_date),
               count(*) - count(tconst) FILTER (average_rating BETWEEN 1 AND 10 AND number_of_votes > 0), min(dump_date)
        FROM history GROUP BY 1
    """
    assert_rows_equal(
        ratings.load_windows_table(spark, job).read(),
        select(awkward_catalogue, expected_sql),
    )


def test_late_and_corrected_rows_insert_update_and_delete_alerts(spark, job, tmp_path):
    def run_batch(hour: int, *readings: tuple[str, int, int]):
        rows = [
            (tconst, 5.0, votes, date(2025, 3, day), datetime(2025, 3, 9, hour))
            for tconst, day, votes in readings
        ]
        write_table(tmp_path / "landing" / f"{hour}.parquet", "rating_history", rows)
        stream_df = read_landing_stream(
            spark, "rating_history", str(tmp_path / "landing"), "parquet"
        )
        ratings.start_vote_surges(job, stream_df).awaitTermination()
        return (
            ratings.vote_surges_table(spark, job)
            .read()
            .select("tconst", "votes_before", "votes_after")
        )

    no_alert_rows = [
        ("few", 1, 5),
        ("few", 2, 14),
        ("slow", 1, 100),
        ("slow", 2, 119),
        ("gap", 1, 5),
        ("gap", 3, 500),
    ]
    assert_rows_equal(
        run_batch(1, ("a", 1, 50), ("a", 2, 60), ("b", 2, 2**31 - 1), *no_alert_rows),
        [("a", 50, 60)],
    )
    assert_rows_equal(
        run_batch(2, ("a", 2, 70), ("b", 1, 7)), [("a", 50, 70), ("b", 7, 2**31 - 1)]
    )
    assert_rows_equal(run_batch(3, ("a", 1, 65)), [("b", 7, 2**31 - 1)])


@pytest.mark.parametrize(
    "start", [ratings.start_distinct_ratings, ratings.start_vote_surges]
)
def test_state_for_old_dumps_expires_after_retention_period(
    spark, job, tmp_path, start
):
    rows = [
        ("a", 5.0, 100 * day, date(2025, 3, day), datetime(2025, 3, day, 13))
        for day in range(1, 21)
    ]
    write_table(tmp_path / "landing" / "load.parquet", "rating_history", rows)
    with overridden(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        query = start(
            job,
            read_landing_stream(
                spark, "rating_history", str(tmp_path / "landing"), "parquet"
            ),
            keep_days=3,
        )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert spark.read.parquet(f"{job.output}/*").count() == (
        20 if start is ratings.start_distinct_ratings else 5
    )
