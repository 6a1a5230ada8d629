"""Cleaning rules for raw dumps. They support both batch and streaming DataFrames."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from cinelake.functions.cells import null_if_missing, add_prefix, map_values
from cinelake.sources.datasets import find_dataset

# Supported title types, mapped to their warehouse labels.
TITLE_TYPE_LABELS = {
    "movie": "Movie",
    "tvSeries": "TvSeries",
    "tvMiniSeries": "TvMiniSeries",
    "tvMovie": "TvMovie",
    "video": "Video",
}
TITLE_LINK_PREFIX = "https://catalogue.example/title/"
ACTING_PREFIX = "act"

# Exceptions to the default snake_case conversion of raw column names.
COLUMN_NAME_OVERRIDES = {"titleId": "tconst", "numVotes": "number_of_votes"}


def cleaned_name(raw_name: str) -> str:
    """Return the normalized name of a raw column."""
    return (
        COLUMN_NAME_OVERRIDES.get(raw_name)
        or re.sub(r"(?<=[a-z])(?=[A-Z])", "_", raw_name).lower()
    )


def normalize_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename all columns to their normalized names."""
    return raw_df.toDF(*map(cleaned_name, raw_df.columns))


def tidy(raw_df: DataFrame) -> DataFrame:
    """Normalize column names and convert missing strings to null, without dropping any rows."""
    columns = []
    for field in raw_df.schema:
        column = col(field.name)
        if isinstance(field.dataType, StringType):
            column = null_if_missing(column)
        columns.append(column.alias(cleaned_name(field.name)))
    return raw_df.select(*columns)


def clean_titles(raw_df: DataFrame, link_prefix: str = TITLE_LINK_PREFIX) -> DataFrame:
    """Filter to supported title types, map them to warehouse labels and add a link to each title's page.

    The link is built from the raw id, so an id that is a null token appears at the end of the link.
    """
    title_type = col("titleType")
    title_id = col("tconst")
    return tidy(
        raw_df.filter(title_type.isin(*TITLE_TYPE_LABELS)).withColumns(
            {
                "titleType": map_values(title_type, TITLE_TYPE_LABELS),
                "titleLink": when(title_id != "", add_prefix(link_prefix, title_id)),
            }
        )
    )


def clean_credits(raw_df: DataFrame) -> DataFrame:
    """Filter to acting credits and drop the ``job`` column."""
    return tidy(raw_df.filter(col("category").startswith(ACTING_PREFIX)).drop("job"))


def clean(
    dataset_name: str, raw_df: DataFrame, link_prefix: str = TITLE_LINK_PREFIX
) -> DataFrame:
    """Apply a dataset's cleaning rules. Duplicates and rows without an id are preserved."""
    match find_dataset(dataset_name).name:
        case "title_basics":
            return clean_titles(raw_df, link_prefix)
        case "title_principals":
            return clean_credits(raw_df)
        case _:
            return tidy(raw_df)
