from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    rand,
    sha1,
    spark_partition_id,
    when,
)

from cinelake.operators import skew
from cinelake.operators.frequent import find_frequent_values
from cinelake.operators.skew import (
    hot_keys,
    lookup_join,
    salted_join,
    grid_salted_join,
    with_group_aggregates,
)
from cinelake.session import overridden
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")

STATIC_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark, num_rows: int, hot_key: int | None, value_col: str):
    """Build a DataFrame where a third of the rows are duplicates with the hot key and the rest have distinct keys."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, lit(hot_key)).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), when(~is_hot, col("id")).alias(value_col)
    )


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [4, None])
def test_salted_join_matches_plain_join(spark, how, hot_key):
    df = make_skewed_df(spark, 300, hot_key, "a")
    lookup_df = spark.range(100).selectExpr("id % 50 AS key", "id AS b")
    assert len(hot_keys(df, ["key"])) == 1
    assert_rows_equal(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salt_bucket_count_scales_with_key_frequency(spark):
    key = when(col("id") < 500, -1).when(col("id") < 540, -2).otherwise(col("id"))
    df = spark.range(1000).withColumn("key", key)
    lookup_df = spark.range(-2, 600).toDF("key")
    assert_rows_equal(hot_keys(df, ["key"]).lanes.select("_lanes"), [(3,), (32,)])
    assert_rows_equal(salted_join(df, lookup_df, ["key"]), df.join(lookup_df, "key"))


def test_hot_key_in_small_compressed_file_is_salted(spark, tmp_path, monkeypatch):
    monkeypatch.undo()
    spark.range(2_000_000, numPartitions=1).select(lit(1).alias("key")).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    lookup_df = spark.range(1).select(lit(1).alias("key"))
    assert sum(file.stat().st_size for file in tmp_path.glob("rows/*.parquet")) < 20_000
    with overridden(spark, STATIC_SHUFFLE_SETTINGS):
        assert get_max_partition_share(salted_join(df, lookup_df, ["key"])) < 0.3
        assert get_max_partition_share(grid_salted_join(df, lookup_df, ["key"])) < 0.2


def test_hot_key_count_can_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 100)
    df = spark.range(200_000).selectExpr("id % 5000 AS key")
    lookup_df = spark.range(6000).toDF("key")
    assert len(hot_keys(df, ["key"])) == 5000
    assert salted_join(df, lookup_df, ["key"]).count() == 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 300, None, "a")
    lookup_df = spark.range(100).selectExpr("int(id % 50) AS key", "id AS b")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_aqe_splits_skewed_partition_in_lookup_join_but_not_plain_join(spark):
    df = make_skewed_df(spark, 60_000, 4, "a").withColumn(
        "noise", sha1(rand(1).cast("string"))
    )
    lookup_df = df.groupBy("key").count()
    scaled_down_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }

    def get_max_task_share(joined_df) -> float:
        return (
            max(
                Counter(
                    task
                    for task, *_ in joined_df.select(
                        spark_partition_id(), "*"
                    ).collect()
                ).values()
            )
            / 60_000
        )

    with overridden(spark, scaled_down_settings):
        assert get_max_task_share(df.join(lookup_df, "key")) > 1 / 3
        assert get_max_task_share(lookup_join(df, lookup_df, ["key"])) < 0.1


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("right_hot_key", [4, 5])
def test_grid_salted_join_matches_plain_join(spark, right_hot_key):
    left_df = make_skewed_df(spark, 200, 4, "a")
    right_df = make_skewed_df(spark, 150, right_hot_key, "b")
    assert_rows_equal(
        grid_salted_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_group_aggregates_match_window_aggregates_for_hot_key(spark):
    df = make_skewed_df(spark, 300, 4, "a")
    expected_df = df.withColumn("total", F.sum("a").over(Window.partitionBy("key")))
    assert_rows_equal(with_group_aggregates(df, ["key"], total=F.sum("a")), expected_df)


def test_hot_key_is_distributed_across_partitions(spark):
    df = make_skewed_df(spark, 30_000, 4, "a")
    lookup_df = spark.range(30_000).toDF("key").groupBy("key").count()
    with overridden(spark, STATIC_SHUFFLE_SETTINGS):
        assert get_max_partition_share(df.join(lookup_df, "key")) > 1 / 3
        assert get_max_partition_share(salted_join(df, lookup_df, ["key"])) < 0.2
        assert (
            get_max_partition_share(
                with_group_aggregates(df, ["key"], size=F.count("*")).filter("size > 0")
            )
            < 0.2
        )
        assert (
            get_max_partition_share(
                grid_salted_join(df, make_skewed_df(spark, 600, 4, "b"), ["key"])
            )
            < 0.35
        )


def test_salted_join_distributes_duplicates_from_single_input_partition(spark):
    df = make_skewed_df(spark, 30_000, 4, "a").coalesce(1)
    lookup_df = spark.range(30_000).toDF("key")
    with overridden(spark, STATIC_SHUFFLE_SETTINGS):
        assert get_max_partition_share(salted_join(df, lookup_df, ["key"])) < 0.15


def test_partition_assignment_is_independent_of_input_order(spark):
    """A task retried after executor loss can receive its shuffled input in a different order."""
    df = spark.range(600, numPartitions=2).selectExpr("id % 2 AS key", "id")
    lookup_df = spark.range(2).toDF("key")

    def get_partition_assignments(seed: int):
        reordered_df = df.sortWithinPartitions(F.hash("id", lit(seed))).filter(
            monotonically_increasing_id() >= 0
        )
        return salted_join(reordered_df, lookup_df, ["key"]).select(
            "id", spark_partition_id()
        )

    with overridden(spark, STATIC_SHUFFLE_SETTINGS):
        assert_rows_equal(get_partition_assignments(1), get_partition_assignments(2))


def test_frequency_estimates_stay_within_error_bounds_on_sketch_overflow(spark):
    value = when(col("id") % 4 == 0, -floor(log2(col("id") + 1))).otherwise(col("id"))
    df = spark.range(100_000, numPartitions=7).select(value.alias("value"))
    exact_counts = dict(df.groupBy("value").count().filter("count > 1").collect())
    estimated_counts = dict(
        find_frequent_values(df, col("value"), one_in=100).drop("share").collect()
    )
    assert {value for value, count in exact_counts.items() if count >= 1000} <= set(
        estimated_counts
    )
    assert all(
        0 <= estimate - exact_counts[value] < 500
        for value, estimate in estimated_counts.items()
    )
