from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when

from cinelake.jobs.ingest import IngestOptions, ingest
from cinelake.jobs.marts import MartTargets, build_marts
from cinelake.plans.marts import FACT_COLUMNS, count_genres, add_unit_counts, join_facts
from cinelake.reports.dashboard import (
    film_totals,
    films_per_year,
    longest_movie,
    share_per_type,
)
from cinelake.sources.sinks import Warehouse
from tests.deliveries import write_dump
from tests.support import assert_rows_equal, create_df

EXPECTED_GENRE_COUNTS = [("Drama", 3), ("Comedy", 2), ("Crime", 1), (" Crime", 1)]


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory) -> list[str]:
    lake_dir = tmp_path_factory.mktemp("lake")
    dataset_names = ["title_basics", "title_ratings"]
    for name in dataset_names:
        ingest(
            spark,
            write_dump(lake_dir, name),
            name,
            f"{lake_dir}/{name}",
            IngestOptions(quoted=False, files=2),
        )
    return [f"{lake_dir}/{name}/*" for name in dataset_names]


def test_files_tables_and_views_are_consistent_after_rerun(spark, cleaned, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS films")
    for _ in range(2):
        marts = build_marts(spark, *cleaned, MartTargets.within(str(tmp_path), "films"))
    assert marts.facts.dtypes == list(FACT_COLUMNS.items())
    assert_rows_equal(
        marts.facts.select("tconst"), [(f"tt0{i}",) for i in (1, 2, 4, 5, 6, 7)]
    )
    assert_rows_equal(marts.genres, EXPECTED_GENRE_COUNTS)
    assert_rows_equal(spark.table("films.facts_movies"), marts.facts)
    assert_rows_equal(spark.table("films.dim_genres"), marts.genres)
    assert len(list((tmp_path / "dim_genres").glob("*.parquet"))) == 1
    assert [
        spark.table(view).count()
        for view in ("cleaned_titles", "cleaned_ratings", "movie_facts")
    ] == [8, 9, 6]


@pytest.mark.parametrize("files", [20, None])
def test_failed_build_leaves_existing_facts_intact(
    spark, cleaned, tmp_path, monkeypatch, files
):
    targets = MartTargets.within(str(tmp_path))
    original_rows = build_marts(spark, *cleaned, targets, files=files).facts.collect()
    failing_columns = {
        "genres": when(col("tconst") == "tt06", raise_error("made up")).otherwise(
            col("genres")
        )
    }
    monkeypatch.setattr(
        "cinelake.jobs.marts.join_facts",
        lambda *dfs: join_facts(*dfs).withColumns(failing_columns),
    )
    with pytest.raises(Exception, match="made up"):
        build_marts(spark, *cleaned, targets, files=files)
    assert_rows_equal(spark.read.parquet(targets.facts_folder), original_rows)


def test_connector_receives_format_options_and_table_name(spark, cleaned, tmp_path):
    targets = MartTargets(
        *(str(tmp_path / name) for name in ("f", "g", "facts_table", "genres_table"))
    )
    build_marts(
        spark,
        *cleaned,
        targets,
        Warehouse("json", {"compression": "gzip"}, table_option="path"),
    )
    assert_rows_equal(
        spark.read.json(f"{targets.genres_table}/*.json.gz"), EXPECTED_GENRE_COUNTS
    )


def test_orphaned_table_from_previous_session_is_replaced(spark):
    spark.range(3).write.parquet(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/left_behind"
    )
    Warehouse().replace(spark.range(1), "left_behind")
    assert_rows_equal(spark.table("left_behind"), [(0,)])


def test_dashboard_metrics_from_published_facts(spark, cleaned, tmp_path):
    facts_df = add_unit_counts(
        build_marts(spark, *cleaned, MartTargets.within(str(tmp_path)), files=1).facts
    )
    assert_rows_equal(longest_movie(facts_df), [(125, 125 / 60)])
    assert_rows_equal(film_totals(facts_df), [(6, 2)])
    assert_rows_equal(
        films_per_year(facts_df),
        [(1999, 2), (2001, 1), (2003, 1), (2005, 1), (None, 1)],
    )
    single_title_shares = [
        (title_type, 1, 100 / 6)
        for title_type in ("TvMiniSeries", "TvMovie", "TvSeries", "Video")
    ]
    assert_rows_equal(
        share_per_type(facts_df), [("Movie", 2, 100 / 3), *single_title_shares]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, *"abc"]), st.none() | st.text("AB ,", max_size=5)
        ),
        min_size=10,
    )
)
def test_genre_counts_match_join_of_facts_with_exploded_genres(spark, facts):
    exploded = [
        (title, genre)
        for title, genres in facts
        if genres is not None
        for genre in genres.split(",")
    ]
    expected = Counter(
        genre
        for title, _ in facts
        for other_title, genre in exploded
        if title and title == other_title
    )
    facts_df = create_df(
        spark, facts, "tconst string, genres string, number_of_votes int"
    )
    assert_rows_equal(count_genres(add_unit_counts(facts_df)), expected.items())
