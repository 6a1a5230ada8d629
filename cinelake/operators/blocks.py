"""Block-partitioned sparse matrix-vector multiplication for iterative graph algorithms.

A join would shuffle the target id with every value. Instead, nodes are numbered and partitioned into blocks, and each
block caches a routing table. Each iteration then shuffles only arrays of values.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrays_zip, col, collect_list, expr, posexplode

from cinelake.session import estimate_num_tasks

# Each task holds one block's edges (about 100 MB) and a few per-node arrays.
BLOCK_EDGES, BLOCK_NODES = 12_000_000, 1_000_000


class Blocks:
    """Round-robin partitioning of zero-based node ids into blocks, sized by the node and edge counts.

    A *vector* is an RDD of ``(block id, array of node values)``, with all arrays padded to the same length.
    Vectors are co-partitioned, so joining them does not shuffle.
    """

    def __init__(self, spark: SparkSession, nodes: int, edges: int):
        self._spark = spark
        self.count = max(
            estimate_num_tasks(spark, nodes, BLOCK_NODES),
            estimate_num_tasks(spark, edges, BLOCK_EDGES),
        )
        self._length = nodes // self.count + 1

    def ones(self) -> RDD:
        """Return a vector of ones."""
        lengths = [(block, self._length) for block in range(self.count)]
        return (
            self._spark.sparkContext.parallelize(lengths, 1)
            .partitionBy(self.count)
            .mapValues(np.ones)
        )

    def rows(self, vectors: RDD, *columns: str) -> DataFrame:
        """Convert blocks holding one array per column into a DataFrame with one row per ``node``."""
        block_rows = vectors.map(
            lambda pair: (pair[0], *(values.tolist() for values in pair[1]))
        )
        schema = ", ".join(
            ["block bigint", *(f"{name} array<double>" for name in columns)]
        )
        return (
            self._spark.createDataFrame(block_rows, schema, verifySchema=False)
            .select("block", posexplode(arrays_zip(*columns)).alias("slot", "values"))
            .select(
                (col("slot").cast("bigint") * self.count + col("block")).alias("node"),
                "values.*",
            )
        )

    @contextmanager
    def sums_along(self, edges: DataFrame) -> Iterator[Callable[[RDD], RDD]]:
        """Cache the edges from ``source`` to ``target`` and yield a matrix-vector multiplication function.

        For each target, the function sums the values of its sources, weighted by the edge's ``sign``.
        """
        num_blocks, block_size = self.count, self._length

        def decode_tile(tile: Row) -> tuple:
            targets, sources = np.array(
                np.divmod(np.sort(tile.cells), block_size), np.int32
            )
            targets, offsets = np.unique(targets, return_index=True)
            return tile.source, (
                tile.target,
                tile.sign,
                sources,
                offsets.astype(np.int32),
                targets,
            )

        def build_route(pair: tuple) -> tuple:
            source_block, (target_block, sign, _, _, targets) = pair
            return target_block, ((source_block, sign), targets)

        def compute_partial_sums(pair: tuple) -> tuple:
            source_block, ((target_block, sign, sources, offsets, _), values) = pair
            return target_block, (
                (source_block, sign),
                sign * np.add.reduceat(values[sources], offsets),
            )

        def merge_partial_sums(cogrouped: tuple) -> np.ndarray:
            targets, partial_sums = map(dict, cogrouped)
            sums = np.zeros(block_size)
            for tile_key in sorted(partial_sums):
                sums[targets[tile_key]] += partial_sums[tile_key]
            return sums

        # A tile holds the edges from one block to another. A cell encodes an edge's two array indices as one integer.
        cell = expr(
            f"(target div {num_blocks}) * {block_size} + (source div {num_blocks})"
        )
        block_ids = (
            (col(endpoint) % num_blocks).alias(endpoint)
            for endpoint in ("source", "target")
        )
        tiles_df = edges.groupBy(*block_ids, "sign").agg(
            collect_list(cell).alias("cells")
        )
        tiles = (
            tiles_df.rdd.map(decode_tile)
            .partitionBy(num_blocks)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Pad with an empty route per block so that blocks without incoming edges stay in the vector.
        padding = self._spark.sparkContext.parallelize(
            [(block, (None, None)) for block in range(num_blocks)], 1
        )
        routes = (
            tiles.map(build_route)
            .union(padding)
            .partitionBy(num_blocks)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

        def multiply(vector: RDD) -> RDD:
            partial_sums = (
                tiles.join(vector, num_blocks)
                .map(compute_partial_sums)
                .partitionBy(num_blocks)
            )
            return routes.cogroup(partial_sums, num_blocks).mapValues(
                merge_partial_sums
            )

        try:
            yield multiply
        finally:
            tiles.unpersist()
            routes.unpersist()
