"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

They cut lineage and outlive any executor. Unlike checkpoints they are columnar and have a true
size, which Spark uses when it plans the next join.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cinelake.sources.storage import ManagedFolder, is_local

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders and tables created within the block when it exits.

    Outside a scope they persist until the application ends, which is too long for a stream or a notebook.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a warehouse subfolder if all executors can access it."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if sc.master.split("[")[0] != "local" and is_local(warehouse_dir):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/scratch.cinelake"


def _create_managed_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    if exit_stack := _scope.get():
        exit_stack.callback(folder.discard)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage and return its path."""
    return _create_managed_folder(spark, prefix).path


class ScratchTable:
    """A DataFrame materialized as temporary Parquet files. ``rows`` reads it back.

    Keyword arguments define aggregate metrics to observe during the write; their values are stored in ``totals``.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        spark = df.sparkSession
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        self._folder = _create_managed_folder(spark, "table")
        df.write.mode("append").parquet(self._folder.path)
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)
        self.totals = observation.get if metrics else {}

    def discard(self) -> None:
        """Delete the table's files. ``rows`` and DataFrames derived from it cannot be read afterwards."""
        self._folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    return ScratchTable(df).rows
