"""Column expressions for scalar fields: missing values, strict numeric parsing, labels and years."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, pmod, try_subtract, when
from pyspark.sql.types import DataType, DoubleType, IntegerType

# The marker for null values in dump files.
NULL_TOKEN = "\\N"

# Accepted numeric formats: no whitespace, exponents or non-ASCII digits.
NUMBER_PATTERNS = {
    IntegerType(): r"\A[+-]?[0-9]+\z",
    DoubleType(): r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
}


def is_missing(text: Column) -> Column:
    """Return whether the text is null, empty or the null token. The result is never null."""
    return text.isNull() | text.isin("", NULL_TOKEN)


def null_if_missing(text: Column) -> Column:
    """Convert empty strings and the null token to null."""
    return when(~text.isin("", NULL_TOKEN), text)


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a field as its declared type. Missing, malformed and overflowing values become null."""
    if data_type in NUMBER_PATTERNS:
        return when(
            (text != NULL_TOKEN) & text.rlike(NUMBER_PATTERNS[data_type]),
            text.try_cast(data_type),
        )
    return null_if_missing(text)


def map_values(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``, leaving unmapped values unchanged."""
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), value)


def add_prefix(prefix: str, value: Column) -> Column:
    """Prepend ``prefix`` to the value. Null values stay null."""
    return concat(lit(prefix), value.cast("string"))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return try_subtract(year, pmod(year, lit(10)))
