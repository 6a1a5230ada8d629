from functools import partial
from pathlib import Path

import pytest

from cinelake.jobs.ingest import IngestOptions, ingest
from cinelake.session import overridden
from tests.deliveries import write_dump
from tests.support import assert_rows_equal

TITLE_URL_PREFIX = "https://catalogue.example/title/"
EXPECTED_CLEANED = {
    "name_basics": (
        "nconst primary_name birth_year death_year primary_profession known_for_titles",
        [
            ("nm1", "Ann Example", 1970, None, "actress,writer", "tt01,tt02"),
            ("nm2", None, None, None, None, None),
        ],
    ),
    "title_akas": (
        "tconst ordering title region language types attributes is_original_title",
        [
            ("tt01", 1, "Alfa", "NA", None, "display", None, 0),
            ("tt01", 2, "Alpha", None, None, "original", None, 1),
        ],
    ),
    "title_basics": (
        "tconst title_type primary_title original_title is_adult start_year end_year runtime_minutes genres title_link",
        [
            (
                "tt01",
                "Movie",
                "Alpha",
                "Alpha",
                0,
                1999,
                None,
                125,
                "Drama,Comedy",
                TITLE_URL_PREFIX + "tt01",
            ),
            (
                "tt02",
                "TvSeries",
                "Beta",
                "Beta",
                0,
                2001,
                2004,
                None,
                "Drama",
                TITLE_URL_PREFIX + "tt02",
            ),
            (
                "tt04",
                "Video",
                "Delta",
                None,
                0,
                None,
                None,
                60,
                None,
                TITLE_URL_PREFIX + "tt04",
            ),
            (
                "tt05",
                "TvMovie",
                '"Echo',
                "Echo",
                0,
                2003,
                None,
                95,
                "Comedy",
                TITLE_URL_PREFIX + "tt05",
            ),
            (
                "tt06",
                "TvMiniSeries",
                "Foxtrot",
                "Foxtrot",
                1,
                2005,
                2006,
                240,
                "Drama, Crime",
                TITLE_URL_PREFIX + "tt06",
            ),
            (
                "tt07",
                "Movie",
                "Golf",
                "Golf",
                0,
                1999,
                None,
                None,
                "Crime",
                TITLE_URL_PREFIX + "tt07",
            ),
            (
                None,
                "Movie",
                "India",
                "India",
                0,
                2000,
                None,
                100,
                "Drama",
                TITLE_URL_PREFIX + "\\N",
            ),
            (
                "tt10",
                "Movie",
                "Juliet",
                "Juliet",
                0,
                2010,
                None,
                90,
                "Drama",
                TITLE_URL_PREFIX + "tt10",
            ),
        ],
    ),
    "title_crew": ("tconst directors writers", [("tt01", "nm3,,nm3", None)]),
    "title_episode": (
        "tconst parent_tconst season_number episode_number",
        [("tt20", "tt02", 1, 1), ("tt21", "tt02", None, None)],
    ),
    "title_principals": (
        "tconst ordering nconst category characters",
        [("tt01", 1, "nm1", "actor", '["Self"]'), ("tt01", 2, "nm2", "actress", None)],
    ),
}


def write_large_ratings_dump(directory: Path) -> str:
    return write_dump(
        directory, "title_ratings", [f"tt{i}|5.0|{i}" for i in range(200)]
    )


def count_parquet_files(directory: Path) -> int:
    return len(list(directory.glob("*.parquet")))


@pytest.mark.parametrize("name", EXPECTED_CLEANED)
def test_cleaning_rules(spark, tmp_path, name):
    expected_columns, expected_rows = EXPECTED_CLEANED[name]
    stored_df = ingest(
        spark,
        write_dump(tmp_path, name),
        name,
        str(tmp_path / "out"),
        IngestOptions(quoted=False, files=1),
    )
    assert stored_df.columns == expected_columns.split()
    assert_rows_equal(stored_df, expected_rows)


def test_unclosed_quote_consumes_rest_of_line_by_default(spark, tmp_path):
    options = IngestOptions(link_prefix="to/")
    stored_df = ingest(
        spark,
        write_dump(tmp_path, "title_basics"),
        "title_basics",
        str(tmp_path / "out"),
        options,
    )
    rest_of_line = "Echo\tEcho\t0\t2003\t\\N\t95\tComedy"
    assert_rows_equal(
        stored_df.filter("tconst = 'tt05'"),
        [("tt05", "TvMovie", rest_of_line, *[None] * 6, "to/tt05")],
    )


def test_unknown_dataset_is_rejected_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="title_prizes"):
        ingest(spark, str(tmp_path / "absent"), "title_prizes", str(tmp_path / "out"))


def test_rerun_overwrites_output_with_twenty_files(spark, tmp_path):
    for _ in range(2):
        stored_df = ingest(
            spark,
            write_large_ratings_dump(tmp_path),
            "title.ratings",
            str(tmp_path / "out"),
        )
    assert stored_df.columns == ["tconst", "average_rating", "number_of_votes"]
    assert (stored_df.count(), count_parquet_files(tmp_path / "out")) == (200, 20)


@pytest.mark.parametrize(
    ("options", "files"), [(IngestOptions(), 20), (IngestOptions(files=None), 30)]
)
def test_corrupt_part_file_leaves_existing_table_intact(
    spark, tmp_path, options, files
):
    part_files = [
        Path(write_large_ratings_dump(tmp_path / "dump" / str(i))) for i in range(30)
    ]
    run_ingest = partial(
        ingest,
        spark,
        str(tmp_path / "dump"),
        "title_ratings",
        str(tmp_path / "out"),
        options,
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stored_df = run_ingest()
    assert count_parquet_files(tmp_path / "out") == files
    # Simulate a truncated download.
    part_files[7].write_bytes(part_files[7].read_bytes()[:-40])
    with pytest.raises(Exception, match="FAILED_READ"):
        run_ingest()
    assert stored_df.count() == 30 * 200


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_corrupt_dump_leaves_existing_table_intact(
    spark, tmp_path, either_size, adaptive
):
    source = write_large_ratings_dump(tmp_path)
    destination = str(tmp_path / "out")
    ingest(spark, source, "title_ratings", destination)
    # Simulate a truncated download.
    Path(source).write_bytes(Path(source).read_bytes()[:-40])
    with overridden(spark, {"spark.sql.adaptive.enabled": adaptive}), pytest.raises(
        Exception, match="FAILED_READ"
    ):
        ingest(spark, source, "title_ratings", destination)
    assert spark.read.parquet(destination).count() == 200


def test_zero_byte_dump_is_rejected_but_header_only_dump_yields_empty_table(
    spark, tmp_path
):
    source = write_large_ratings_dump(tmp_path)
    destination = str(tmp_path / "out")
    ingest(spark, source, "title_ratings", destination)
    Path(source).write_bytes(b"")
    with pytest.raises(EOFError):
        ingest(spark, source, "title_ratings", destination)
    assert spark.read.parquet(destination).count() == 200
    assert ingest(
        spark, write_dump(tmp_path, "title_ratings", []), "title_ratings", destination
    ).isEmpty()
