"""Readers for plain or compressed TSV dumps with a header line.

Fields are read as strings and cast afterwards. Spark's CSV parser would raise and catch an exception for every
null token in a numeric column, which takes longer than the rest of the ingest combined.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cinelake.functions.cells import parse_cell
from cinelake.session import get_shuffle_partitions

# Spark always has a quote character. A newline cannot occur within a line, so using it disables quoting;
# the usual empty string would make NUL the quote character instead.
NO_QUOTE = "\n"
# Spark's CSV reader skips lines that have no match for this pattern.
NON_BLANK_PATTERN = r"[^\x00-\x20]"
# A decimal or date must contain a digit or be one of these literals. A cast alone would match them case-insensitively.
_VALUE_CANDIDATE_PATTERN = r"[0-9]|NaN|Infinity|\A-?Inf\z"


def get_dump_options(quoted: bool) -> dict[str, str]:
    """Return the CSV options for dumps.

    With ``quoted``, enclosing double quotes are stripped, and an unclosed quote consumes the rest of the
    line. Otherwise double quotes are literal characters. Backslashes are always literal.
    """
    quote = '"' if quoted else NO_QUOTE
    return {"sep": "\t", "header": "true", "quote": quote, "escape": quote}


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _parse_column(column: StructField) -> Column:
    raw_value = col(column.name)
    match column.dataType:
        case StringType():
            return raw_value
        case IntegerType():
            return parse_cell(raw_value, column.dataType).alias(column.name)
        case data_type:
            return when(
                raw_value.rlike(_VALUE_CANDIDATE_PATTERN), raw_value.try_cast(data_type)
            ).alias(column.name)


def load_dump(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    quoted: bool,
) -> DataFrame:
    """Load dumps with an explicit schema, using a batch or streaming reader.

    Fields map to columns by position, regardless of the header. Extra fields are dropped, and missing fields
    and malformed numbers become null.
    """
    raw_df = reader.options(**get_dump_options(quoted)).csv(
        path, schema=_to_string_schema(schema), recursiveFileLookup=True
    )
    return raw_df.select(*map(_parse_column, schema))


def read_dump(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    quoted: bool = True,
) -> DataFrame:
    """Read a dump from a file, a folder of part files or a glob pattern.

    Without a schema, column names come from the header and all values are strings.
    """
    if schema is None:
        return spark.read.options(**get_dump_options(quoted)).csv(
            path, recursiveFileLookup=True
        )
    return load_dump(spark.read, path, schema, quoted)


def _repartition_lines(spark: SparkSession, path: str) -> DataFrame:
    """Evenly repartition the data lines of one gzip file. Partitioning is deterministic across task retries."""
    num_partitions = get_shuffle_partitions(spark)
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(col("value").rlike(NON_BLANK_PATTERN))
        .withColumn("number", monotonically_increasing_id())
        .filter(col("number") > 0)
        .repartitionById(num_partitions, (col("number") % num_partitions).cast("int"))
    )


def read_full_dump(
    spark: SparkSession, path: str, schema: StructType, *, quoted: bool = True
) -> DataFrame:
    """Read a dump for a full table refresh, returning the same rows as :func:`read_dump`.

    Gzip is not splittable, so the largest dumps should be delivered as part files. Given a single gzip
    file, one task only decompresses and repartitions the lines, which are then parsed in parallel.

    Raises:
        EOFError: The dump is zero bytes, without even a header. This indicates a failed download, not an empty table.
    """
    df = read_dump(spark, path, schema, quoted=quoted)
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    non_empty_files = listing.filter(col("length") > 0).select("path").take(2)
    if not non_empty_files and df.inputFiles():
        raise EOFError(f"The dump at {path} is empty")
    if len(non_empty_files) != 1 or not non_empty_files[0].path.endswith(".gz"):
        return df
    fields = from_csv(
        "value", _to_string_schema(schema).toDDL(), get_dump_options(quoted)
    )
    # Unlike a projection, ``inline`` parses each line only once, regardless of downstream filters.
    return (
        _repartition_lines(spark, path)
        .select(inline(array(fields)))
        .select(*map(_parse_column, schema))
    )
