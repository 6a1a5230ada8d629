import math
from bisect import bisect_left, bisect_right

from cinelake.jobs.sample import sample_catalogue
from cinelake.reports.estimates import (
    approx_frequent_characters,
    approx_performers_per_genre,
    approx_vote_quantiles,
)
from tests.support import assert_rows_equal, select, write_raw_tables


def test_approx_distinct_performer_counts_are_within_five_percent(
    spark, medium_catalogue
):
    exact_counts = select(
        medium_catalogue,
        """
        SELECT genre, decade, count(DISTINCT nconst)
        FROM (
            SELECT tconst, unnest(string_split(genres, ',')) AS genre, start_year // 10 * 10 AS decade
            FROM all_titles WHERE start_year BETWEEN 1870 AND 2040
        ) JOIN casts USING (tconst)
        WHERE genre <> '' GROUP BY GROUPING SETS ((genre, decade), (genre))
        """,
    )
    estimates = {
        row[:2]: row[2]
        for row in approx_performers_per_genre(spark, medium_catalogue).collect()
    }
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[genre, decade] - count) <= max(2, count / 20)
        for genre, decade, count in exact_counts
    )


def test_approx_vote_quantiles_are_within_rank_error_bound(spark, medium_catalogue):
    statement = (
        "SELECT dump_date, list_sort(list(number_of_votes)) FROM readings GROUP BY 1"
    )
    votes_by_day = dict(select(medium_catalogue, statement))
    rows = approx_vote_quantiles(spark, medium_catalogue).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [
            (day, percentile)
            for day in votes_by_day
            for percentile in (25, 50, 75, 90, 99)
        ],
    )
    for day, percentile, count, estimate in rows:
        assert count == len(votes_by_day[day]) and estimate in votes_by_day[day]
        assert (
            bisect_left(votes_by_day[day], estimate)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(votes_by_day[day], estimate)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_finds_frequent_characters_in_high_cardinality_data(spark, tmp_path):
    exact_counts = {f"stock {i}": 10 * i for i in range(1, 30)} | {
        f"own {i}": 1 for i in range(80_000)
    }
    credits = [
        ("tt1", 1, "nm1", "actor", None, name)
        for name, count in exact_counts.items()
        for _ in range(count)
    ]
    incomplete_credits = [
        ("tt1", 1, "nm1", "actor", None, "\\N"),
        ("tt1", 1, "", "actor", None, "unattributed"),
    ] * 500
    data_dir = write_raw_tables(tmp_path, title_principals=credits + incomplete_credits)
    estimates = dict(approx_frequent_characters(spark, data_dir).collect())
    error_bound = len(credits) / 2000
    assert {
        name for name, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    assert all(
        exact_counts[name] >= error_bound >= abs(estimate - exact_counts[name])
        for name, estimate in estimates.items()
    )


def test_samples_ten_percent_of_titles_with_all_related_rows(
    spark, medium_catalogue, tmp_path
):
    counts_per_title = select(
        medium_catalogue,
        """
        SELECT tconst, count(*), (SELECT count(*) FROM ratings WHERE tconst = t.tconst),
               (SELECT count(*) FROM all_credits WHERE tconst = t.tconst)
        FROM all_titles t WHERE tconst IS NOT NULL GROUP BY tconst
        """,
    )
    rows = sample_catalogue(spark, medium_catalogue, str(tmp_path / "sample")).collect()
    assert set(rows) <= set(counts_per_title)
    assert abs(len(rows) - len(counts_per_title) / 10) <= 1 + 1.5 * math.sqrt(
        len(counts_per_title)
    )
    sampled_credits = spark.read.parquet(str(tmp_path / "sample" / "title_principals"))
    assert sampled_credits.count() == sum(row.credit_rows for row in rows)

    title_subset = [row[:1] for row in counts_per_title[::2]]
    resampled_df = sample_catalogue(
        spark,
        write_raw_tables(
            tmp_path / "fewer", title_basics=title_subset[::-1] + title_subset
        ),
    )
    assert {row[:1] for row in resampled_df.collect()} == {
        row[:1] for row in rows
    } & set(title_subset)
