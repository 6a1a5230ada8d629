"""Helpers for streaming from a landing folder and starting checkpointed, resumable queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinelake.session import overridden
from cinelake.sources.datasets import RAW_SCHEMAS
from cinelake.sources.dumps import load_dump
from cinelake.sources.scratch import scratch_scope

# Applied unless the session overrides them. State has at least one row per title, so keep it on disk in RocksDB,
# checkpoint only the changelog, and disable row count tracking, which would add a read to every write.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    file_format: str = "dump",
    files_per_batch: int | None = None,
    *,
    quoted: bool = True,
) -> DataFrame:
    """Read a raw table as a stream from the files in a landing folder.

    ``file_format`` is ``dump`` for TSV dumps, or the name of a Spark file format.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "dump":
        return load_dump(reader, landing_dir, RAW_SCHEMAS[table_name], quoted)
    return reader.load(
        landing_dir, file_format, RAW_SCHEMAS[table_name], recursiveFileLookup=True
    )


@dataclass(frozen=True)
class StreamJob:
    """The output location, checkpoint location and trigger of a streaming query.

    The output and checkpoint share a parent folder because neither is valid without the other. Restarting a
    stream with the same folder resumes it from the checkpoint.

    Attributes:
        trigger: Arguments for ``DataStreamWriter.trigger``. By default the stream processes available data and stops.
        state_partitions: Number of state store partitions, fixed by the first run. Defaults to the
            session's number of shuffle partitions.
    """

    folder: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    state_partitions: int | None = None

    @property
    def output(self) -> str:
        """The path of the stream's output table."""
        return f"{self.folder}/output"

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append the stream to the output as Parquet, with exactly-once semantics."""
        return self._start(
            df.sparkSession,
            df.writeStream.format("parquet").option("path", self.output),
        )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

        A batch may be replayed after a failure. For a stateful stream, the callback must consume each batch once
        and in full, because that is what updates the state; ``materialize`` guarantees this. Scratch tables
        created by the callback are deleted after each batch.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        return self._start(
            df.sparkSession,
            df.writeStream.outputMode("update").foreachBatch(process_in_scratch_scope),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with overridden(spark, settings):
            return writer.trigger(**self.trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )
