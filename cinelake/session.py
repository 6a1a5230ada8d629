"""Helpers for configuring a SparkSession and running independent actions concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    # Above 2,000 partitions, Spark would otherwise average shuffle block sizes and fail to detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cinelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and storage credentials come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return the task count needed to use every core, with at most about ``rows_per_task`` rows in each task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent actions concurrently, so that one with few tasks does not leave the cluster idle.

    Results are returned in the order of ``actions``. Each action inherits the caller's scratch scope and
    job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
