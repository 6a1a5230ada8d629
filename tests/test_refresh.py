from dataclasses import replace
from pathlib import Path

import pytest

from cinelake.jobs.ingest import IngestOptions
from cinelake.jobs.refresh import MART_INPUTS, RefreshJob
from cinelake.session import overridden
from tests.deliveries import write_dump, write_all_dumps
from tests.support import NO_SUCCESS_FILES, assert_rows_equal


class SimulatedCrash(BaseException):
    pass


@pytest.fixture
def refresh(spark, tmp_path) -> RefreshJob:
    delivery_dir = write_all_dumps(tmp_path / "delivery")
    return RefreshJob(
        spark, delivery_dir, str(tmp_path / "lake"), MART_INPUTS, IngestOptions(files=2)
    )


def corrupt_titles_dump(job: RefreshJob) -> None:
    # Simulate a corrupt dump with bytes that are not valid gzip.
    Path(job.delivery, "title.basics.tsv.gz").write_bytes(b"not a dump")


def runs(report) -> dict[str, int | None]:
    return {name: outcome.written_in_run for name, outcome in report.outcomes.items()}


def test_refresh_does_not_require_success_markers(spark, refresh):
    with overridden(spark, NO_SUCCESS_FILES):
        report = refresh.run()
    assert not list(Path(refresh.lake).rglob("_SUCCESS"))
    expected = [
        ("title_basics", 8),
        ("title_ratings", 9),
        ("facts_movies", 6),
        ("dim_genres", 4),
    ]
    assert_rows_equal(
        report.summary().filter("status = 'ok'").select("table_name", "row_count"),
        expected,
    )


def test_full_refresh_writes_nine_tables(spark, refresh):
    report = RefreshJob(spark, refresh.delivery, refresh.lake).run()
    report.raise_for_failures()
    assert_rows_equal(
        report.summary().select("table_name", "status", "row_count", "distinct_keys"),
        [
            ("name_basics", "ok", 2, 2),
            ("title_akas", "ok", 2, 1),
            ("title_basics", "ok", 8, 7),
            ("title_crew", "ok", 1, 1),
            ("title_episode", "ok", 2, 2),
            ("title_principals", "ok", 2, 1),
            ("title_ratings", "ok", 9, 8),
            ("facts_movies", "ok", 6, 6),
            ("dim_genres", "ok", 4, 4),
        ],
    )


def test_marts_fall_back_to_previous_titles_when_dump_is_corrupt(spark, refresh):
    refresh.run()
    corrupt_titles_dump(refresh)
    write_dump(Path(refresh.delivery), "title_ratings", ["tt10|9.0|77"])
    report = refresh.run()
    assert (report.failed, report.outcomes["title_basics"].attempts) == (
        ["title_basics"],
        3,
    )
    assert_rows_equal(
        spark.table("facts_movies").select("primary_title", "number_of_votes"),
        [("Juliet", 77)],
    )
    with pytest.raises(ExceptionGroup, match="title_basics"):
        report.raise_for_failures()


def test_marts_fail_without_any_stored_titles(refresh):
    corrupt_titles_dump(refresh)
    report = replace(refresh, retries=0).run()
    assert report.failed == ["title_basics", "facts_movies", "dim_genres"]
    assert_rows_equal(
        report.summary().select("status", "row_count"),
        [("ok", 9), *[("failed", 0)] * 3],
    )


def test_transient_failure_is_retried(refresh, monkeypatch):
    original_publish = RefreshJob.publish_marts
    errors = [OSError("made up for the test")] * 2

    def flaky_publish(self):
        if errors:
            raise errors.pop()
        original_publish(self)

    monkeypatch.setattr(RefreshJob, "publish_marts", flaky_publish)
    report = refresh.run()
    assert (report.failed, report.outcomes["facts_movies"].attempts) == ([], 3)


def test_refresh_resumes_after_crash(spark, refresh, tmp_path, monkeypatch):
    refresh = replace(refresh, journal=str(tmp_path / "journal"))
    original_ingest = RefreshJob.ingest_dataset

    def crashing_ingest(self, dataset):
        if dataset.name == "title_basics":
            return original_ingest(self, dataset)
        # Simulate a partially written Parquet file.
        Path(self.lake, dataset.name).mkdir(parents=True)
        Path(self.lake, dataset.name, "part-0.parquet").write_bytes(b"PAR1")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(RefreshJob, "ingest_dataset", crashing_ingest)
        refresh.run()
    title_files = set(Path(refresh.lake, "title_basics").iterdir())

    resumed_report = refresh.run()
    assert runs(resumed_report) == {
        "title_basics": 1,
        "title_ratings": 2,
        "facts_movies": 2,
        "dim_genres": 2,
    }
    assert set(Path(refresh.lake, "title_basics").iterdir()) == title_files
    assert spark.table("facts_movies").count() == 6
    assert runs(refresh.run()) == runs(resumed_report)


def test_marts_are_rebuilt_when_failed_input_recovers(refresh, tmp_path):
    refresh.run()
    refresh = replace(refresh, journal=str(tmp_path / "journal"), retries=0)
    corrupt_titles_dump(refresh)
    assert runs(refresh.run()) == {
        "title_basics": None,
        "title_ratings": 1,
        "facts_movies": 1,
        "dim_genres": 1,
    }
    write_dump(Path(refresh.delivery), "title_basics")
    assert runs(refresh.run()) == {
        "title_basics": 2,
        "title_ratings": 1,
        "facts_movies": 2,
        "dim_genres": 2,
    }
