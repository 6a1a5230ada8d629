"""Daily snapshots of the fact table, used to reproduce the dashboard as of a past date."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub

from cinelake.operators.skew import SaltedRows, lookup_join
from cinelake.plans.catalogue import Catalogue
from cinelake.plans.entities import get_daily_ratings, get_title_ids
from cinelake.plans.marts import FACT_COLUMNS, drop_null_title_ids
from cinelake.session import overridden
from cinelake.sources.scratch import materialize, create_scratch_folder, scratch_scope
from cinelake.sources.sinks import replace_folder
from cinelake.sources.storage import list_names

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _halve_advisory_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Halve the AQE advisory shuffle partition size for the duration of a ``with`` block."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return overridden(
        spark,
        {
            _ADVISORY_PARTITION_SIZE_KEY: str(
                max(1, parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)) // 2)
            )
        },
    )


@dataclass(frozen=True)
class DailyFacts:
    """Fact table snapshots, stored as one ``dump_date=DAY`` partition per retained day.

    The retention window covers ``retained_days`` days, ending on the latest dump date in ``history``.
    """

    path: str
    titles: DataFrame
    history: DataFrame
    retained_days: int = 10

    def backfill(self) -> DataFrame:
        """Rebuild all retained days in a single join, overwrite the table, and return the stored facts."""
        # Spark sizes partitions by compressed bytes. Ratings reach the join clustered by title, so they compress to
        # about half the size, but the facts need just as much memory when sorted by date for the partitioned write.
        with scratch_scope(), _halve_advisory_partition_size(self.history.sparkSession):
            return self._replace_all(self._facts(self._retained_history()))

    @scratch_scope()
    def rebuild(self, dump_date: date) -> None:
        """Overwrite one day's partition, preserve the other retained partitions, and drop expired ones.

        Spark can drop a partition only by overwriting the whole folder, so retained ones are copied when one expires.
        """
        dump = self._retained_history().filter(col("dump_date") == dump_date)
        if dump.isEmpty():
            raise ValueError(
                f"No ratings dump of {dump_date} is within the {self.retained_days} retained days"
            )
        spark = dump.sparkSession
        facts = self._facts(dump)
        [cutoff_date] = self._last_expired().first()
        if not any(
            "dump_date=" <= name <= f"dump_date={cutoff_date}"
            for name in list_names(spark, self.path)
        ):
            replace_folder(
                facts.drop("dump_date"),
                f"{self.path}/dump_date={dump_date}",
                files=None,
            )
            return
        stored_facts = spark.read.schema(facts.schema).parquet(self.path)
        retained_facts = stored_facts.filter(
            (col("dump_date") > cutoff_date) & (col("dump_date") != dump_date)
        )
        self._replace_all(materialize(retained_facts.unionByName(facts)))

    def _replace_all(self, facts: DataFrame) -> DataFrame:
        facts.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", "dump_date"
        )
        return facts.sparkSession.read.schema(facts.schema).parquet(self.path)

    def _last_expired(self) -> DataFrame:
        return self.history.agg(date_sub(F.max("dump_date"), self.retained_days))

    def _retained_history(self) -> DataFrame:
        # Materialize the cutoff date, or every pass over these rows would rescan the full history to recompute it.
        return self.history.filter(
            col("dump_date") > materialize(self._last_expired()).scalar()
        )

    def _facts(self, dumps: DataFrame) -> DataFrame:
        """Build the facts. Before the join, one shuffle by title deduplicates ratings and drops unknown titles."""

        def get_known_title_ratings(df: DataFrame) -> DataFrame:
            return get_daily_ratings(df).join(
                get_title_ids(self.titles), "tconst", "left_semi"
            )

        daily_ratings = SaltedRows(drop_null_title_ids(dumps), ["tconst"]).summarize(
            dumps, get_known_title_ratings
        )
        facts = lookup_join(drop_null_title_ids(self.titles), daily_ratings, ["tconst"])
        return facts.select(*FACT_COLUMNS, "dump_date")


def backfill_daily_facts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Backfill ten days of fact snapshots for reproducing past dashboards, and aggregate by date and title type."""
    catalogue = Catalogue(spark, data_dir)
    path = destination or f"{create_scratch_folder(spark, 'history')}/daily_facts"
    stored_facts = DailyFacts(
        path, catalogue.titles(), catalogue.rating_history()
    ).backfill()
    return stored_facts.groupBy("dump_date", "title_type").agg(
        count("*").alias("num_of_films"),
        F.sum("number_of_votes").alias("total_votes"),
        avg("average_rating").alias("mean_rating"),
    )
