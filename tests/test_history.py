from datetime import date, datetime
from pathlib import Path

import pytest

from cinelake.history.daily_facts import DailyFacts
from cinelake.history.ratings import (
    apply_load,
    apply_loads,
    latest_ratings_table,
    build_rating_periods,
)
from cinelake.history.warehouse import (
    apply_fact_changes,
    count_distinct_facts,
    read_synced_facts,
    sync_facts,
    synced_facts_table,
)
from cinelake.plans.cleaning import clean_titles, tidy
from cinelake.plans.marts import join_facts
from cinelake.sources.datasets import RAW_SCHEMAS
from tests.support import assert_rows_equal, create_df


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def titles(spark, **genres_by_title):
    rows = [
        (key, "movie", key, key, 0, 2000, None, 90, genres)
        for key, genres in genres_by_title.items()
    ]
    return clean_titles(create_df(spark, rows, RAW_SCHEMAS["title_basics"].toDDL()))


def history(spark, rows):
    """Build a rating history DataFrame from (tconst, rating, votes, dump day, load day) tuples."""
    dated_rows = [
        (*row[:3], day(row[3]), datetime(2025, 3, row[4], 13)) for row in rows
    ]
    return tidy(create_df(spark, dated_rows, RAW_SCHEMAS["rating_history"].toDDL()))


def test_fact_sync_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    def create_ratings_df(keys: str):
        return tidy(
            create_df(
                spark,
                [(key, None, 5) for key in keys],
                RAW_SCHEMAS["title_ratings"].toDDL(),
            )
        )

    table = synced_facts_table(spark, str(tmp_path / "facts"))
    snapshots = {
        "1": (titles(spark, a="War", b=None, c="Drama"), create_ratings_df("abbc")),
        "2": (titles(spark, a="Crime", b=None, c="Drama"), create_ratings_df("abbbc")),
    }
    for label in "122":
        changes_df = sync_facts(
            table,
            count_distinct_facts(*snapshots[label]),
            str(tmp_path / "changes"),
            label,
        )
    expected = [("War", 1, 0), ("Crime", 0, 1), (None, 2, 3)]
    assert_rows_equal(
        changes_df.select("genres", "copies_before", "copies_after"), expected
    )
    apply_fact_changes(table, changes_df, "again")
    assert_rows_equal(read_synced_facts(table), join_facts(*snapshots["2"]))


HISTORY_ROWS = [
    ("a", 5.0, 10, 2, 2),
    ("a", 6.0, 20, 3, 3),
    ("a", 4.0, 99, 1, 4),
    ("b", 7.0, 5, 2, 2),
    ("b", 7.0, 4, 2, 4),
]
EXPECTED_LATEST = [("a", 6.0, 20, day(3), day(1)), ("b", 7.0, 4, day(2), day(2))]


def test_apply_loads_resumes_and_reprocesses_day_with_new_rows(spark, tmp_path):
    table = latest_ratings_table(spark, str(tmp_path))
    apply_loads(table, history(spark, HISTORY_ROWS[:4]))
    for _ in range(2):
        apply_loads(table, history(spark, HISTORY_ROWS))
    assert_rows_equal(table.read().drop("loaded_at"), EXPECTED_LATEST)
    assert len(list(tmp_path.iterdir())) == 4


def test_latest_ratings_are_independent_of_load_order(spark, tmp_path):
    table = latest_ratings_table(spark, str(tmp_path))
    for label, row in enumerate([*reversed(HISTORY_ROWS), HISTORY_ROWS[2]]):
        apply_load(table, history(spark, [row]), str(label))
    assert_rows_equal(table.read().drop("loaded_at"), EXPECTED_LATEST)


def test_incremental_load_writes_only_changed_titles(spark, tmp_path, written):
    table = latest_ratings_table(spark, str(tmp_path))
    apply_load(
        table, history(spark, [(f"t{i}", 5.0, 10, 2, 2) for i in range(500)]), "full"
    )
    apply_load(
        table,
        history(
            spark, [("t1", 6.0, 20, 3, 3), ("t2", 5.0, 10, 2, 2), ("t3", 4.0, 9, 1, 3)]
        ),
        "small",
    )
    assert list(written.values()) == [500, 2]
    assert table.read().count() == 500


def test_late_arriving_dump_is_ordered_by_dump_date(spark):
    rows = [
        ("a", 5.0, 1, 1, 1),
        ("a", 5.0, 4, 4, 4),
        ("a", 5.0, 6, 6, 6),
        ("a", 6.0, 2, 2, 9),
    ]
    assert_rows_equal(
        build_rating_periods(history(spark, rows)),
        [
            ("a", day(1), day(2), False, 5.0, 1),
            ("a", day(2), day(4), False, 6.0, 2),
            ("a", day(4), None, True, 5.0, 4),
        ],
    )


def test_daily_facts_enforce_retention_and_rebuild_single_partitions(spark, tmp_path):
    def create_daily_facts(days: range, votes: int) -> DailyFacts:
        history_df = history(
            spark,
            [("a", 5.0, votes, day_of_month, day_of_month) for day_of_month in days],
        )
        return DailyFacts(
            str(tmp_path / "facts"),
            titles(spark, a="Drama"),
            history_df,
            retained_days=3,
        )

    create_daily_facts(range(1, 4), 10).backfill()
    create_daily_facts(range(1, 6), 10).backfill()
    corrected_facts = create_daily_facts(range(1, 6), 77)
    assert len(list(Path(corrected_facts.path).glob("dump_date=*"))) == 3
    corrected_facts.rebuild(day(4))
    stored_df = spark.read.parquet(corrected_facts.path).select(
        "dump_date", "number_of_votes", "genres"
    )
    assert_rows_equal(
        stored_df, [(day(3), 10, "Drama"), (day(4), 77, "Drama"), (day(5), 10, "Drama")]
    )
    with pytest.raises(ValueError, match="retained"):
        corrected_facts.rebuild(day(2))

    create_daily_facts(range(1, 7), 99).rebuild(day(6))
    assert len(list(Path(corrected_facts.path).glob("dump_date=*"))) == 3
    stored_df = spark.read.parquet(corrected_facts.path).select(
        "dump_date", "number_of_votes"
    )
    assert_rows_equal(stored_df, [(day(4), 77), (day(5), 10), (day(6), 99)])
