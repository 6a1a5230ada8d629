import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from cinelake.operators.ordering import (
    top_per_group,
    with_neighbours,
    with_running_total,
)
from cinelake.operators.percentiles import exact_percentiles
from tests.support import assert_rows_equal, create_df

SCHEMA = "team string, step int, amount bigint"


@pytest.fixture
def teams() -> list[list[tuple]]:
    """Return sorted rows grouped by team, including a skewed team that spans several buckets and a null team."""
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 5 + [None, "a", "z"]), step, rng.randint(1, 4))
        for step in range(300)
    ]
    rows.append(("alone", 1, 1))
    return [
        list(team)
        for _, team in groupby(
            sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
        )
    ]


def test_running_totals(spark, teams, either_size):
    df = create_df(spark, sum(teams, []), SCHEMA)
    expected = [
        (*row, total - row[2])
        for team in teams
        for row, total in zip(team, accumulate(row[2] for row in team))
    ]
    assert_rows_equal(
        with_running_total(df, ["team"], ["step"], col("amount"), "before"), expected
    )


def test_running_total_without_partition_columns(spark, either_size):
    ranked_df = with_running_total(spark.range(100), [], [desc("id")], lit(1), "ahead")
    assert_rows_equal(ranked_df, [(i, 99 - i) for i in range(100)])


def test_with_neighbours_adds_row_number_lag_and_lead(spark, teams, either_size):
    expected = []
    for team in teams:
        steps = [None, *((step,) for _, step, _ in team), None]
        expected += [
            (*row, i, steps[i - 1], steps[i + 1]) for i, row in enumerate(team, start=1)
        ]
    assert_rows_equal(
        with_neighbours(create_df(spark, sum(teams, []), SCHEMA), ["team"], ["step"]),
        expected,
    )


def test_weighted_percentiles_match_numpy_on_expanded_values(spark, teams, either_size):
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "most": 1.0}
    expected = []
    for team in teams:
        values = [step for _, step, amount in team for _ in range(amount)]
        expected.append(
            (
                team[0][0],
                len(values),
                *np.quantile(values, list(quantiles.values())).tolist(),
            )
        )
    assert_rows_equal(
        exact_percentiles(
            create_df(spark, sum(teams, []), SCHEMA),
            ["team"],
            "step",
            "amount",
            quantiles,
        ),
        expected,
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    top_df.explain()
    assert ", Partial" in capsys.readouterr().out
    assert_rows_equal(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
