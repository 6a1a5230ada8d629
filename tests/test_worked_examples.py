"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from cinelake.history.ratings import fill_rating_gaps
from cinelake.jobs.export import export_without_adult_titles
from cinelake.jobs.person_details import person_detail_mart
from cinelake.jobs.search_index import search, title_search_index
from cinelake.quality.deliveries import rating_drift
from cinelake.quality.facts import genre_count_inflation
from cinelake.quality.identities import (
    credit_lifespan_conflicts,
    duplicate_title_candidates,
)
from cinelake.reports.demographics import cast_demographics
from cinelake.reports.series import series_rating_trends
from tests.support import assert_rows_equal, write_raw_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_raw_tables(tmp_path, **tables))


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def movie(
    tconst: str,
    title: str = "Name",
    year: int = 2000,
    genres: str = "Drama",
    adult: int = 0,
) -> tuple:
    return tconst, "movie", title, title, adult, year, None, 90, genres


def loaded(tconst: str | None, rating: float | None, dump_day: int) -> tuple:
    return tconst, rating, 10, day(dump_day), datetime(2025, 3, dump_day, 13)


def test_forward_fills_gaps_through_partial_latest_dump_for_at_most_one_week(run):
    history = [
        loaded("a", 5.0, 9),
        loaded("a", 6.0, 11),
        loaded("b", 7.0, 10),
        loaded("gone", 8.0, 1),
    ]
    result_df = run(fill_rating_gaps, rating_history=history).drop("number_of_votes")
    expected = [("a", day(9), 5.0, 0), ("a", day(10), 5.0, 1), ("a", day(11), 6.0, 0)]
    expected += [("b", day(10), 7.0, 0), ("b", day(11), 7.0, 1)]
    expected += [("gone", day(1 + age_days), 8.0, age_days) for age_days in range(8)]
    assert_rows_equal(result_df, expected)


def test_detects_drift_in_dumps_with_wrong_scale_or_missing_ratings(run):
    rating_by_day = {1: 7.0, 2: 7.0, 3: 70.0}
    history = [
        loaded(f"t{i}", rating, dump_day)
        for i in range(50)
        for dump_day, rating in rating_by_day.items()
    ]
    rows = sorted(
        run(rating_drift, rating_history=[*history, loaded("t0", None, 4)]).collect()
    )
    expected = [
        (day(1), 50, 0, 7.0),
        (day(2), 50, 0, 7.0),
        (day(3), 50, 50, 70.0),
        (day(4), 0, 0, None),
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert [row.stability_index for row in rows[:2]] == [None, 0]
    assert all(row.stability_index > 1 for row in rows[2:])


def test_low_vote_title_is_searchable_by_common_word(run):
    titles = [movie(f"t{i}", "The Night") for i in range(9)] + [
        movie("obscure", "The Night, the Café")
    ]
    ratings = [(f"t{i}", 5.0, 9 - i) for i in range(9)]
    index_df = run(title_search_index, title_basics=titles, title_ratings=ratings)
    assert_rows_equal(
        index_df.filter("word = 'night' AND tconst = 'obscure'"),
        [("night", 10, 10, "obscure", 0)],
    )
    assert_rows_equal(search(index_df, "night", count=2), [("t0", 9), ("t1", 8)])
    assert_rows_equal(search(index_df, "CAFE night"), [("obscure", 0)])


def test_duplicates_inflate_genre_counts(run):
    titles = [movie("a"), movie("b", genres="Drama,War,War")]
    ratings = [("a", 5.0, 1), ("a", 5.0, 1), ("b", 5.0, 1)]
    result_df = run(genre_count_inflation, title_basics=titles, title_ratings=ratings)
    assert_rows_equal(result_df, [("Drama", 5, 2, 150.0), ("War", 2, 1, 100.0)])


def test_duplicate_candidates_match_on_year_and_normalized_title(run):
    titles = [
        movie("b", "Café Noir!"),
        movie("a", "cafe  NOIR"),
        movie("a", "Cafe Noir"),
    ]
    result_df = run(
        duplicate_title_candidates,
        title_basics=[*titles, movie("c", "Café Noir", 2001)],
    )
    assert_rows_equal(
        result_df, [(tconst, "Movie", 2000, "cafe noir", "a", 2) for tconst in "ab"]
    )


def test_flags_credits_before_birth_or_long_after_death(run):
    release_years = {"early": 1949, "born": 1950, "posthumous": 1995, "late": 1996}
    result_df = run(
        credit_lifespan_conflicts,
        title_basics=[
            movie(tconst, year=year) for tconst, year in release_years.items()
        ],
        title_principals=[(tconst, 1, "p", "actor") for tconst in release_years],
        name_basics=[("p", "Name", 1950, 1990)],
    )
    lifespan = 1950, 1990
    assert_rows_equal(
        result_df,
        [
            ("early", "p", 1949, *lifespan, "before_birth"),
            ("late", "p", 1996, *lifespan, "after_death"),
        ],
    )


def test_rating_trend_uses_episode_order_including_unrated_episodes(run):
    episodes = [
        ("d", "s", 2, 1),
        ("a", "s", 1, 1),
        ("unrated", "s", 1, 3),
        ("b", "s", 1, 2),
        ("e", "short", 1, 1),
    ]
    ratings = [("a", 8.0, 1), ("b", 7.5, 1), ("d", 6.5, 1), ("e", 5.0, 1)]
    assert_rows_equal(
        run(series_rating_trends, title_episode=episodes, title_ratings=ratings),
        [("s", 3, 8.0, 6.5, -0.5)],
    )


def test_title_votes_count_once_for_person_with_multiple_roles(run):
    result_df = run(
        person_detail_mart,
        name_basics=[("p", "Busy", 1950), ("q", "Idle")],
        title_principals=[("a", 1, "p", "actor"), ("a", 2, "p", "actor")],
        title_crew=[("a", "p", "\\N"), ("b", "x, p", "p")],
        title_ratings=[("a", 5.0, 10), ("b", 5.0, 30)],
    )
    assert_rows_equal(
        result_df,
        [
            ("p", "Busy", 1950, None, 1, 2, 1, 40, "b"),
            ("q", "Idle", None, None, 0, 0, 0, 0, None),
        ],
    )


def test_cast_demographics_aggregates_roles_leads_and_ages_by_decade(run):
    credits = [
        ("a", 1, "p", "actress"),
        ("a", 3, "p", "actress"),
        ("b", 2, "p", "actress"),
        ("b", 1, "q", "actor"),
    ]
    titles = [movie("a", year=1990), movie("b", year=1995)]
    people = [("p", "Name", 1960), ("q", "Name", 60)]
    result_df = run(
        cast_demographics,
        title_principals=credits,
        title_basics=titles,
        name_basics=people,
    )
    assert_rows_equal(
        result_df,
        [
            (1990, "actress", 2, 1, 2, 2 / 3, 32.5),
            (1990, "actor", 1, 1, 0, 1 / 3, None),
        ],
    )


def test_export_excludes_adult_titles_and_their_episodes_after_rerun(spark, tmp_path):
    known_for_titles = {"p": "kept, episode ,,kept ", "q": "adult,adult", "r": None}
    folder = write_raw_tables(
        tmp_path,
        title_basics=[
            movie("adult", adult=1),
            movie("adult"),
            movie("episode"),
            movie("kept"),
        ],
        title_episode=[("episode", "adult")],
        name_basics=[
            (nconst, "Name", None, None, None, title_ids)
            for nconst, title_ids in known_for_titles.items()
        ],
    )
    for _ in range(2):
        counts_df = export_without_adult_titles(spark, folder, str(tmp_path / "export"))
    expected = [
        ("name_basics", 3, 0, 2),
        ("title_basics", 1, 3, 0),
        ("title_episode", 0, 1, 0),
    ]
    assert_rows_equal(counts_df.filter("kept_rows + removed_rows > 0"), expected)
    people_df = spark.read.parquet(str(tmp_path / "export" / "name_basics")).select(
        "nconst", "knownForTitles"
    )
    assert_rows_equal(people_df, [("p", "kept,,kept "), ("q", "\\N"), ("r", None)])
