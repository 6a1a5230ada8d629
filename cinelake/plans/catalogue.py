"""Access to a directory of raw tables, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinelake.plans.cleaning import clean, clean_credits, clean_titles, tidy
from cinelake.sources.datasets import DATASET_NAMES, RAW_SCHEMAS


@dataclass(frozen=True)
class Catalogue:
    """Lazy views of the tables in ``folder``, either raw or with the ingestion cleaning rules applied."""

    spark: SparkSession
    folder: str

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def delivery(self) -> dict[str, DataFrame]:
        """Return all seven raw datasets, keyed by table name."""
        return {name: self.raw(name) for name in DATASET_NAMES}

    def cleaned_tables(self) -> dict[str, DataFrame]:
        """Return all seven datasets with the ingestion cleaning rules applied, keyed by table name."""
        return {name: clean(name, raw_df) for name, raw_df in self.delivery().items()}

    def tidy(self, table_name: str) -> DataFrame:
        """Read all rows of a table, normalizing column names and converting missing strings to null."""
        return tidy(self.raw(table_name))

    def titles(self) -> DataFrame:
        """Return today's cleaned titles, limited to the five supported title types."""
        return clean_titles(self.raw("title_basics"))

    def prior_titles(self) -> DataFrame:
        """Return yesterday's cleaned titles."""
        return clean_titles(self.raw("title_basics_prior"))

    def ratings(self) -> DataFrame:
        """Return today's cleaned ratings."""
        return self.tidy("title_ratings")

    def prior_ratings(self) -> DataFrame:
        """Return yesterday's cleaned ratings: all rows of the latest dump in the rating history."""
        history = self.rating_history()
        latest_date = history.agg(F.max("dump_date")).scalar()
        return history.filter(col("dump_date") == latest_date).drop(
            "dump_date", "loaded_at"
        )

    def rating_history(self) -> DataFrame:
        """Return the retained daily ratings dumps, with each row's load timestamp."""
        return self.tidy("rating_history")

    def acting_credits(self) -> DataFrame:
        """Return the cleaned acting credits."""
        return clean_credits(self.raw("title_principals"))

    def crew(self) -> DataFrame:
        """Return the cleaned director and writer lists."""
        return self.tidy("title_crew")
