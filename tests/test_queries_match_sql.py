"""Compare each query that has a reference SQL file with the result of running that SQL in DuckDB."""

import inspect
from pathlib import Path

import pytest

from cinelake.queries import discover_queries
from tests.support import assert_matches_sql

QUERIES = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
]


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_sample_catalogue(spark, small_catalogue, query):
    assert_matches_sql(spark, query, small_catalogue)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_hot_keys_and_edge_cases(
    spark, awkward_catalogue, as_if_large, query
):
    assert_matches_sql(spark, query, awkward_catalogue)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_catalogue, query):
    assert_matches_sql(spark, query, empty_catalogue)
