"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of a string or binary value. A 64-bit hash would collide among a trillion values."""
    return unhex(substring(sha2(value, 256), 1, 32))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add the given helper columns, avoiding column name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the rows nested by :func:`pack_rows` and add the given columns, replacing any with the same name."""
    new_columns, row_columns = dict(columns), []
    for name in df.schema["row"].dataType.names:
        is_replaced = name.lower() in new_columns
        row_columns.append(
            new_columns.pop(name.lower()).alias(name.lower())
            if is_replaced
            else col("row")[name].alias(name)
        )
    return df.select(
        *row_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ID string modulo ``folds`` equals ``fold``. Null IDs belong to no fold."""
    checksum = crc32(col(id_col).cast("string").cast("binary"))
    return coalesce(checksum % folds == fold, lit(False))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1), _UPPER, _LOWER
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)
