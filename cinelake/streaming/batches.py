"""Append-only tables for streams that write from ``for_each_batch``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from cinelake.operators.frames import empty_dataframe
from cinelake.operators.skew import lookup_join
from cinelake.sources.sinks import overwrite_folder
from cinelake.sources.storage import is_complete, list_names

_NUM_BUCKETS = 4096


def _write_once(df: DataFrame, folder: str) -> None:
    if not is_complete(df.sparkSession, folder):
        overwrite_folder(df, folder)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to partition ``batch=N`` of a Parquet table. Replaying a committed batch is a no-op."""
    _write_once(df, f"{path}/batch={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stream's append-only Parquet table. Return an empty DataFrame before the first batch."""
    if all(name.startswith(("_", ".")) for name in list_names(spark, path)):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


@dataclass(frozen=True)
class KeyedLog:
    """An append-only log of all rows in a stream, in which a batch can look up earlier rows by key.

    Each batch is stored as a *run* of files sorted by the key's hash bucket, so Parquet can skip the other buckets.
    Every ``fan_in`` runs of equal length are compacted into one, so both the runs opened per lookup and the rewrites
    per row grow logarithmically with the number of batches.
    """

    path: str
    key: str
    fan_in: int = 8

    def append(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch idempotently. Return its rows and all rows from earlier batches with a matching key."""
        bucketed = df.withColumn("_bucket", pmod(F.hash(self.key), lit(_NUM_BUCKETS)))

        def read_runs(runs: list[range]) -> DataFrame:
            reader = df.sparkSession.read.schema(bucketed.schema)
            return (
                reader.parquet(*map(self._folder, runs))
                if runs
                else empty_dataframe(df.sparkSession, bucketed.schema)
            )

        current_run = range(batch_id, batch_id + 1)
        prior_runs = self.runs(batch_id)
        _write_once(bucketed.sortWithinPartitions("_bucket"), self._folder(current_run))
        if (compacted_run := self.runs(batch_id + 1)[-1]) != current_run:
            compaction_input = read_runs(
                [
                    current_run,
                    *(run for run in prior_runs if run.start in compacted_run),
                ]
            )
            range_partitioned = compaction_input.repartitionByRange(
                "_bucket", F.hash(*df.columns)
            )
            _write_once(
                range_partitioned.sortWithinPartitions("_bucket"),
                self._folder(compacted_run),
            )

        new_rows = read_runs([current_run])
        prior_rows = read_runs(prior_runs)
        if prior_runs:
            buckets = [
                row[0] for row in new_rows.select("_bucket").distinct().collect()
            ]
            # A filter matching over a tenth of the buckets would skip almost no Parquet pages.
            if len(buckets) < _NUM_BUCKETS // 10:
                prior_rows = prior_rows.filter(col("_bucket").isin(buckets))
        return new_rows.drop("_bucket"), lookup_join(
            prior_rows, new_rows, [self.key], "left_semi"
        ).select(*df.columns)

    def runs(self, num_batches: int) -> list[range]:
        """Return the fewest runs covering the first ``num_batches`` batches, oldest first. Others can be deleted."""
        if not num_batches:
            return []
        run_length = 1
        while num_batches % (run_length * self.fan_in) == 0:
            run_length *= self.fan_in
        return [
            *self.runs(num_batches - run_length),
            range(num_batches - run_length, num_batches),
        ]

    def _folder(self, run: range) -> str:
        return f"{self.path}/batches-{run.start}-to-{run.stop - 1}"
