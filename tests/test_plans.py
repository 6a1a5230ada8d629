"""Test physical plan properties that affect query scalability."""

import re

import pytest

from cinelake.jobs import person_details
from cinelake.plans.catalogue import Catalogue
from cinelake.queries import discover_queries
from cinelake.reports.acting import performer_careers
from cinelake.reports.dashboard import films_per_release_year
from cinelake.session import overridden
from tests.support import write_raw_tables

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.startswith(("cinelake.reports", "cinelake.quality"))
    and name != "quarantine_bad_lines"
}


@pytest.fixture
def plan_of(spark, small_catalogue, capsys):
    def explain(query) -> str:
        query(spark, small_catalogue).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow",
        plan_of(READ_ONLY_QUERIES[name]),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(films_per_release_year)
    assert "In(titleType, [movie,tvMiniSeries,tvMovie,tvSeries,video])" in plan
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "tconst:string,titleType:string,startYear:int",
        "tconst:string",
    ]


def test_credit_deduplication_reuses_join_shuffle(spark, plan_of, monkeypatch):
    monkeypatch.setattr("cinelake.operators.skew.hot_keys", lambda df, on: [])
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(performer_careers)
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "tconst",
        "tconst",
        "nconst",
    ]


@pytest.mark.parametrize("listings", [5_000, 10_000])
def test_person_details_partition_count_scales_with_input_size(
    spark, plan_of, tmp_path, monkeypatch, listings
):
    monkeypatch.setattr(person_details, "LISTINGS_PER_TASK", 10)
    data_dir = write_raw_tables(
        tmp_path,
        title_principals=[(f"tt{i}", 1, "nm1", "actor") for i in range(listings)],
    )
    plan = plan_of(
        lambda *_: person_details.person_details(
            Catalogue(spark, data_dir).cleaned_tables()
        )
    )
    assert re.search(
        rf"hashpartitioning\(tconst#\d+, {listings // 10}\), REPARTITION_BY_NUM", plan
    )
