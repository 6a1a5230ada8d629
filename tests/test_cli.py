from pathlib import Path

import pytest

from cinelake.cli import build_parser
from cinelake.queries import discover_queries
from tests.deliveries import write_dump, write_all_dumps
from tests.support import assert_rows_equal, write_lines


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> str:
        args = build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_ingest_marts_and_dashboard(run, spark, tmp_path):
    titles, ratings, facts, genres = (
        tmp_path / name for name in ("titles", "ratings", "facts", "genres")
    )
    run(
        "ingest",
        write_dump(tmp_path, "title_basics"),
        "title_basics",
        titles,
        "--files",
        1,
    )
    run(
        "ingest",
        write_dump(tmp_path, "title_ratings"),
        "title_ratings",
        ratings,
        "--files",
        1,
    )
    run(
        "marts",
        titles,
        ratings,
        facts,
        genres,
        "--genres-table",
        "by_genre",
        "--warehouse-format",
        "orc",
    )
    assert_rows_equal(
        spark.table("by_genre"),
        [("Drama", 3), ("Comedy", 1), ("Crime", 1), (" Crime", 1)],
    )
    assert str(125 / 60) in run("dashboard", facts)


def test_refresh_processes_available_dumps_before_raising_for_missing_ones(
    run, tmp_path
):
    for name in ("title_basics", "title_ratings"):
        write_dump(tmp_path / "delivery", name)
    with pytest.raises(ExceptionGroup, match="title_crew"):
        run("refresh", tmp_path / "delivery", tmp_path / "lake", "--files", 1)
    assert (tmp_path / "lake" / "dim_genres" / "_SUCCESS").exists()


def test_ingest_verbatim_preserves_quotes(run, spark, tmp_path):
    run(
        "ingest",
        write_dump(tmp_path, "title_basics"),
        "title.basics",
        tmp_path / "titles",
        "--verbatim",
        "--files",
        1,
    )
    ingested_df = spark.read.parquet(str(tmp_path / "titles")).filter("tconst = 'tt05'")
    assert_rows_equal(
        ingested_df.select("primary_title", "genres"), [('"Echo', "Comedy")]
    )


def test_explore(run, tmp_path):
    dump_path = write_dump(tmp_path, "name_basics")
    assert "birthYear: string" in run("explore", dump_path)
    assert "The year is 1970" in run("explore", dump_path, "--people")


def test_check_reports_unknown_files_and_malformed_lines(run, tmp_path):
    input_dir = write_all_dumps(tmp_path / "delivery")
    write_lines(tmp_path / "delivery" / "title.prizes.tsv.gz", ["tconst|prize"])
    output = run("check", input_dir, "--quarantine", tmp_path / "sorted")
    assert all(
        expected in output
        for expected in ("title.prizes", "unknown_source", "bad_number", "open_quote")
    )


def test_stream(run, spark, tmp_path):
    write_dump(tmp_path / "landing" / "title_ratings", "title_ratings")
    run("stream", "title_ratings", tmp_path / "landing", tmp_path / "job")
    assert spark.read.parquet(str(tmp_path / "job" / "output")).count() == 9
    with pytest.raises(SystemExit, match="--titles"):
        run("stream", "genre-counts", tmp_path / "landing", tmp_path / "other")


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_queries() if f"| `{name}` |" not in readme] == []
