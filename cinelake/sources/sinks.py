"""Writers that fully overwrite a data lake folder or a warehouse table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.scratch import materialize, scratch_scope
from cinelake.sources.storage import mark_complete

DEFAULT_NUM_FILES = 20


def _shuffles_before_clearing(spark: SparkSession) -> bool:
    """Return whether Spark completes a write's shuffle stages before it clears the destination."""
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.optimizer.plannedWrite.enabled",
    )
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)


def overwrite_folder(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with one file per task and return the written rows."""
    rows.write.parquet(path, mode="overwrite")
    mark_complete(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_folder(
    rows: DataFrame, path: str, files: int | None = DEFAULT_NUM_FILES
) -> DataFrame:
    """Replace a Parquet folder with ``files`` evenly sized files and return the written rows.

    ``files=None`` writes one file per task without a shuffle, which suits large tables. In both cases all rows are
    computed before the folder is cleared, so a failure while computing them leaves the existing data intact.
    """
    with scratch_scope():
        if not (files and _shuffles_before_clearing(rows.sparkSession)):
            rows = materialize(rows)
        return overwrite_folder(rows.repartition(files) if files else rows, path)


def _get_in_memory_catalog_folder(spark: SparkSession, table_name: str) -> str | None:
    """Return the warehouse folder if the table belongs to the in-memory catalog, otherwise ``None``.

    A later session would find the files but no table metadata, and can only overwrite them given an explicit path.
    """
    is_session_catalog = (
        table_name.count(".") < 2 and spark.catalog.currentCatalog() == "spark_catalog"
    )
    if (
        is_session_catalog
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        return spark.conf.get("spark.sql.warehouse.dir")
    return None


@dataclass(frozen=True)
class Warehouse:
    """A sink that publishes named tables to the session catalog or through a connector.

    Attributes:
        format: Name of the data source that writes the tables.
        options: Writer options, such as a connector's staging bucket.
        location: Base path for the files of catalog tables. Defaults to the catalog's own location.
        table_option: For connectors outside the catalog, the writer option that specifies the table name.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None
    table_option: str | None = None

    def replace(self, df: DataFrame, table_name: str) -> None:
        """Overwrite the table with ``df``."""
        writer = df.write.format(self.format).options(**self.options).mode("overwrite")
        if self.table_option:
            writer.option(self.table_option, table_name).save()
        elif location := self.location or _get_in_memory_catalog_folder(
            df.sparkSession, table_name
        ):
            writer.saveAsTable(table_name, path=f"{location}/{table_name}")
        else:
            writer.saveAsTable(table_name)
