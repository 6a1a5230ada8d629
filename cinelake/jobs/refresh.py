"""Daily refresh job: ingest every dump in a delivery, then rebuild the marts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from cinelake.jobs.ingest import IngestOptions, ingest
from cinelake.jobs.journal import CheckpointLog
from cinelake.jobs.marts import FACTS, GENRES, MartTargets, build_marts
from cinelake.operators.frames import union_by_name
from cinelake.session import run_concurrently
from cinelake.sources.datasets import DATASET_NAMES, Dataset, find_dataset
from cinelake.sources.sinks import Warehouse
from cinelake.sources.storage import is_complete

log = logging.getLogger(__name__)

MART_INPUTS = ("title_basics", "title_ratings")


@dataclass(frozen=True)
class StepResult:
    """Result of refreshing one output.

    Attributes:
        attempts: Number of write attempts in this run; 0 if an earlier run completed the step.
        written_in_run: Number of the run that completed the step, or None.
        error: Exception raised by the last attempt, or None.
    """

    attempts: int
    written_in_run: int | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        """The step status, either ``ok`` or ``failed``."""
        return "ok" if self.error is None else "failed"


@dataclass(frozen=True)
class RefreshReport:
    """Results of a refresh, keyed by output table name."""

    spark: SparkSession
    lake: str
    outcomes: dict[str, StepResult]

    @property
    def failed(self) -> list[str]:
        """Names of the outputs that failed to refresh."""
        return [
            name for name, outcome in self.outcomes.items() if outcome.error is not None
        ]

    def raise_for_failures(self) -> None:
        """Raise an ``ExceptionGroup`` if any output failed to refresh."""
        if self.failed:
            errors = [self.outcomes[name].error for name in self.failed]
            raise ExceptionGroup(f"Could not refresh {', '.join(self.failed)}", errors)

    def summary(self) -> DataFrame:
        """Return one row per output with its outcome, current row count and distinct count of its first column."""
        return union_by_name(
            run_concurrently(
                self.spark, [partial(self._describe, name) for name in self.outcomes]
            )
        )

    def _describe(self, name: str) -> DataFrame:
        folder = f"{self.lake}/{name}"
        outcome = self.outcomes[name]
        df = (
            self.spark.read.parquet(folder)
            if is_complete(self.spark, folder)
            else self.spark.range(0)
        )
        return df.agg(
            lit(name).alias("table_name"),
            lit(outcome.status).alias("status"),
            lit(outcome.attempts).alias("attempts"),
            lit(outcome.written_in_run).cast("int").alias("written_in_run"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
        )


@dataclass(frozen=True)
class RefreshJob:
    """Refreshes ``lake`` and the warehouse from the dumps in ``delivery``.

    A failed ingest does not block the other ingests or the marts, which fall back to the data from an
    earlier refresh. Failures are listed in the report.

    Attributes:
        delivery: Input folder with one dump per dataset, e.g. ``title.akas.tsv.gz``.
        lake: Root output folder, with one subfolder named after each table.
        database: Database for the warehouse tables. Defaults to the session's current database.
        journal: Checkpoint folder that lets an interrupted refresh resume. Each delivery needs
            its own. If None, every run executes all steps.
        retries: Maximum number of retries for a failed step.
        at_once: Maximum number of concurrent ingests.
    """

    spark: SparkSession
    delivery: str
    lake: str
    datasets: Sequence[str] = DATASET_NAMES
    options: IngestOptions = IngestOptions()
    warehouse: Warehouse = Warehouse()
    database: str | None = None
    journal: str | None = None
    retries: int = 2
    at_once: int = len(DATASET_NAMES)

    def run(self) -> RefreshReport:
        """Run the refresh, skipping steps that have an up-to-date checkpoint."""
        datasets = {
            dataset.name: dataset for dataset in map(find_dataset, self.datasets)
        }
        checkpoints = CheckpointLog(self.spark, self.journal)
        ingest_tasks = [
            partial(
                self._attempt, checkpoints, name, partial(self.ingest_dataset, dataset)
            )
            for name, dataset in datasets.items()
        ]
        outcomes = dict(
            zip(datasets, run_concurrently(self.spark, ingest_tasks, self.at_once))
        )
        outcomes[FACTS] = outcomes[GENRES] = self._attempt(
            checkpoints, "marts", self.publish_marts, MART_INPUTS
        )
        return RefreshReport(self.spark, self.lake, outcomes)

    def ingest_dataset(self, dataset: Dataset) -> None:
        """Ingest one dataset, replacing its cleaned folder."""
        source = f"{self.delivery}/{dataset.file_name}"
        destination = f"{self.lake}/{dataset.name}"
        ingest(self.spark, source, dataset.name, destination, self.options)

    def publish_marts(self) -> None:
        """Rebuild both marts, or raise ``FileNotFoundError`` if an input is missing or partially written."""
        titles_path, ratings_path = (f"{self.lake}/{name}" for name in MART_INPUTS)
        for folder in (titles_path, ratings_path):
            if not is_complete(self.spark, folder):
                raise FileNotFoundError(f"No completely written table at {folder}")
        targets = MartTargets.within(self.lake, self.database)
        build_marts(
            self.spark,
            titles_path,
            ratings_path,
            targets,
            self.warehouse,
            self.options.files,
        )

    def _attempt(
        self,
        checkpoints: CheckpointLog,
        step: str,
        action: Callable[[], None],
        upstream_steps: Sequence[str] = (),
    ) -> StepResult:
        completed_run = checkpoints.finished_in(step)
        if completed_run and all(
            checkpoints.finished_in(name) <= completed_run for name in upstream_steps
        ):
            log.info("%s was finished by run %d", step, completed_run)
            return StepResult(attempts=0, written_in_run=completed_run)
        for attempt in range(1, self.retries + 2):
            try:
                action()
            except Exception as error:
                log.warning("%s failed in attempt %d: %.300s", step, attempt, error)
                outcome = StepResult(attempt, error=error)
            else:
                checkpoints.record(step)
                return StepResult(attempt, written_in_run=checkpoints.run)
        return outcome
