"""Joins and per-key aggregations that distribute hot keys across many tasks.

:func:`lookup_join` relies on adaptive query execution (AQE) to split skewed partitions and needs no extra scan. AQE
cannot split the output of a single map task, anticipate join fan-out, or split a window partition. For those cases the
other operators count a sample of the keys and *salt* the rows of hot keys. The count runs eagerly, once, when the
operator is declared, so the input should be cheap to compute. It affects only the partitioning, never the result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from cinelake.operators.frames import union_by_name
from cinelake.session import get_shuffle_partitions
from cinelake.sources.scratch import ScratchTable

# A key is hot if it has more than LANE_ROWS rows, or more than TILE_ROWS on either side of a many-to-many join.
LANE_ROWS, TILE_ROWS = 65_536, 2_048
# Broadcast up to this many hot keys (about 30 MB). Above that, use a regular join.
MAX_BROADCAST_KEYS = 1_000_000

_SAMPLES_PER_SALT = 32
# Salts are hash-partitioned, so it takes this many per task to balance load. More would only replicate the other side.
_SALTS_PER_TASK = 32
_FILTERING_JOINS = ("left_semi", "left_anti")


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``df.join(table, on, how)``, planned so that AQE can always split its skewed partitions.

    Spark skips skew join optimization if a side is already partitioned by the join key, as an aggregate is, or if the
    next step relies on that partitioning. Also joining on the key's hash prevents both, without an extra scan.
    For an inner or left join, ``table`` must have few rows per key. Semi and anti joins accept any table.
    """
    if how in _FILTERING_JOINS:
        table = table.select(*on).distinct()
    df_types = dict(df.dtypes)
    table_types = dict(table.dtypes)
    key_hash = F.hash(
        *(
            (
                name
                if df_types[name] == table_types[name]
                else col(name).try_cast(df_types[name])
            )
            for name in on
        )
    )
    return (
        df.withColumn("_route", key_hash)
        .join(table.withColumn("_route", key_hash), [*on, "_route"], how)
        .drop("_route")
    )


class HotKeys:
    """A materialized table of the keys that need salting on any of the join ``sides``. Falsy if there are none.

    Attributes:
        lanes: The hash of each hot key, ``_key``, and its salt count for each side, in a column named after that side.
    """

    def __init__(self, on: Sequence[str], rows_per_salt: int, **sides: DataFrame):
        self._key = xxhash64(lit(0), *on)
        self._sides = list(sides)
        fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
        keys_df = union_by_name(
            df.select(self._key.alias("_key"), lit(side).alias("side"))
            for side, df in sides.items()
        )
        max_salts = lit(_SALTS_PER_TASK * get_shuffle_partitions(keys_df.sparkSession))
        salt_counts = (
            least(
                ceil(count_if(col("side") == side) / (fraction * rows_per_salt)),
                max_salts,
            )
            for side in sides
        )
        salt_counts_df = (
            keys_df.sample(fraction, seed=0)
            .groupBy("_key")
            .agg(*salt_counts)
            .toDF("_key", *sides)
        )
        scratch_table = ScratchTable(
            salt_counts_df.filter(greatest(lit(1), *sides) > 1), count=count("*")
        )
        self.lanes = scratch_table.rows
        self._count = scratch_table.totals["count"]
        if not self._count:
            scratch_table.discard()

    def __len__(self) -> int:
        return self._count

    def with_lane_counts(self, df: DataFrame) -> DataFrame:
        """Add a salt count column for each side. The count is 1 unless the row's key is hot on that side."""
        keyed_df = df.withColumn("_key", self._key)
        if self._count <= MAX_BROADCAST_KEYS:
            joined_df = keyed_df.join(broadcast(self.lanes), "_key", "left")
        else:
            joined_df = lookup_join(keyed_df, self.lanes, ["_key"], "left")
        return joined_df.withColumns(
            {side: greatest(side, lit(1)).cast("int") for side in self._sides}
        ).drop("_key")


def hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Find the keys that have too many rows for a single salt, with their salt counts in ``_lanes``."""
    return HotKeys(on, LANE_ROWS, _lanes=df)


def _assign_salts(df: DataFrame, salt_col: str) -> DataFrame:
    """Replace the salt count in ``salt_col`` with a round-robin salt, which also distributes duplicate rows.

    Rows with hot keys are first sorted by a hash of their content, so that a retried task
    assigns the same salts.
    """
    sorted_df = df.sortWithinPartitions(
        when(col(salt_col) > 1, xxhash64(*df.columns)).asc_nulls_last()
    )
    return sorted_df.withColumn(
        salt_col, (monotonically_increasing_id() % col(salt_col)).cast("int")
    )


def _replicate_across_salts(df: DataFrame, salt_col: str) -> DataFrame:
    """Explode the salt count in ``salt_col`` into one row per salt."""
    return df.withColumn(salt_col, explode(sequence(lit(0), col(salt_col) - 1)))


class SaltedRows:
    """A DataFrame with its hot keys salted, reusable across joins on the same key columns."""

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self._rows = df
        self._key = list(on)
        self._hot = hot_keys(df, on)
        if self._hot:
            self._rows = _assign_salts(self._hot.with_lane_counts(df), "_lanes")

    @property
    def is_skewed(self) -> bool:
        """Whether any key is hot."""
        return bool(self._hot)

    @property
    def _on(self) -> list[str]:
        return [*self._key, "_lanes"] if self.is_skewed else self._key

    def join(
        self, table: DataFrame, how: str = "inner", num_partitions: int | None = None
    ) -> DataFrame:
        """Join to ``table``, replicating its rows for hot keys across all salts.

        For an inner or left join, ``table`` must have few rows per key. Semi and anti joins accept any table.
        ``num_partitions`` sets the parallelism of the join and later steps, which Spark otherwise bases on shuffle size.
        """
        if how not in ("inner", "left", *_FILTERING_JOINS):
            raise ValueError(
                f"A {how} join would repeat the unmatched rows of the table"
            )
        if how in _FILTERING_JOINS:
            table = table.select(*self._key).distinct()
        if self.is_skewed:
            table = _replicate_across_salts(self._hot.with_lane_counts(table), "_lanes")
        df = (
            self._rows.repartition(num_partitions, *self._on)
            if num_partitions
            else self._rows
        )
        return df.join(table, self._on, how).drop("_lanes")

    def summarize(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate``, a chain of aggregations that all group by the key, to a DataFrame with the same hot keys.

        Non-hot keys are shuffled once for the whole chain. Hot keys are partially aggregated and shuffled at each step.
        """
        if not self.is_skewed:
            return aggregate(df.repartition(*self._key))
        annotated_df = self._hot.with_lane_counts(df)
        is_hot = col("_lanes") > 1
        return aggregate(annotated_df.filter(~is_hot).repartition(*self._key)).union(
            aggregate(annotated_df.filter(is_hot))
        )

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache the rows partitioned and sorted by join key, so that repeated joins shuffle only the other side."""
        original_df = self._rows
        partitioned_df = original_df.repartition(
            get_shuffle_partitions(original_df.sparkSession), *self._on
        )
        self._rows = partitioned_df.sortWithinPartitions(*self._on).persist()
        try:
            yield
        finally:
            self._rows.unpersist()
            self._rows = original_df


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``df.join(table, on, how)``, salting any hot keys in ``df``. See :meth:`SaltedRows.join`.

    Without hot keys this is a regular join, whose shuffle can be reused by a downstream step on the same key.
    """
    return SaltedRows(df, on).join(table, how)


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named per-group aggregates to each row. The grouping key must not be null.

    Uses a window, with a single shuffle, unless a key is hot. In that case it aggregates and joins the result back.
    """
    salted = SaltedRows(df, group_cols)
    if not salted.is_skewed:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*group_cols))
                for name, expr in aggregates.items()
            }
        )
    aggregated_df = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted.join(aggregated_df).select(*df.columns, *aggregates)


def grid_salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, either or both of which may have hot keys.

    Hot keys are salted in two dimensions: each row is assigned one salt on its own side and replicated across
    all salts of the other, so that each pair of rows matches in exactly one grid cell.
    """
    skewed_keys = HotKeys(on, TILE_ROWS, _row=left, _column=right)
    if not skewed_keys:
        return left.join(right, list(on))
    left = _replicate_across_salts(
        _assign_salts(skewed_keys.with_lane_counts(left), "_row"), "_column"
    )
    right = _replicate_across_salts(
        _assign_salts(skewed_keys.with_lane_counts(right), "_column"), "_row"
    )
    return left.join(right, [*on, "_row", "_column"]).drop("_row", "_column")
