"""Persistent checkpoint log of completed refresh steps."""

from pyspark.sql import SparkSession

from cinelake.sources.storage import list_names, touch

_STARTED = "started"


class CheckpointLog:
    """Tracks the completed steps of one delivery as empty marker files named ``RUN.STEP``.

    Creating an empty file is atomic, so a crash cannot leave a partial entry. Opening the log
    starts a new run. Without a folder, checkpoints are kept in memory only.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark, self._folder = spark, folder
        self._runs: dict[str, int] = {}
        for marker in list_names(spark, folder) if folder else []:
            run, _, step = marker.partition(".")
            if run.isdigit():
                self._runs[step] = max(int(run), self.finished_in(step))
        self.run = self.finished_in(_STARTED) + 1
        self.record(_STARTED)

    def finished_in(self, step: str) -> int:
        """Return the number of the latest run that completed the step, or 0 if none has."""
        return self._runs.get(step, 0)

    def record(self, step: str) -> None:
        """Mark the step as completed in the current run."""
        if self._folder:
            touch(self._spark, f"{self._folder}/{self.run}.{step}")
        self._runs[step] = self.run
