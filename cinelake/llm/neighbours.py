"""Approximate nearest neighbour search by inner product, using one random projection forest per shard.

Vectors are hash-partitioned into shards and queries into blocks, so clusters and duplicates cannot cause skew. Each
task searches one (shard, block) pair, and Spark merges the per-shard top-k results. A task first runs a sample of its
queries against a brute-force baseline to calibrate how many leaves it must visit to reach the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cinelake.llm.forest import RandomProjectionForest
from cinelake.operators.ordering import top_per_group


@dataclass(frozen=True)
class ForestSearchConfig:
    """Index and search parameters for the random projection forests.

    Attributes:
        trees, leaf_size: Number of trees and leaf size of each shard's forest.
        recall: Target recall within each shard.
        probes: Number of queries each task samples to estimate recall.
        shard_size, block_size: Approximate number of vectors and queries per task, respectively.
    """

    trees: int = 48
    leaf_size: int = 64
    recall: float = 0.97
    probes: int = 48
    shard_size: int = 16_384
    block_size: int = 4_096
    seed: int = 0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )


def _sort_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors in a deterministic order, independent of input row order."""
    table = table.sort_by([("id", "ascending"), ("draw", "ascending")])
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _search_tile(
    shard: pa.Table, block: pa.Table, count: int, config: ForestSearchConfig
) -> pa.Table:
    """Return a shard's top matches per query. Duplicate vectors are indexed once, keeping their smallest ids."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        (ids, vectors), (query_ids, queries) = _sort_by_id(shard), _sort_by_id(block)
        rows_by_vector = {}
        for row, vector in enumerate(vectors):
            rows = rows_by_vector.setdefault(vector.tobytes(), [])
            if len(rows) <= count and not (rows and ids[rows[-1]] == ids[row]):
                rows.append(row)
        point_rows = list(rows_by_vector.values())
        forest = RandomProjectionForest(
            vectors[[rows[0] for rows in point_rows]],
            config.trees,
            config.leaf_size,
            config.seed,
        )
        unique_queries = np.unique(queries, axis=0)
        probes = unique_queries[:: math.ceil(len(unique_queries) / config.probes)]
        num_leaves = max(
            forest.leaves_for_recall(probes, count + 1, config.recall), config.trees
        )
        for query_id, query in zip(query_ids, queries):
            rows = np.array(
                [
                    row
                    for point in forest.search(query, count + 1, num_leaves)
                    for row in point_rows[point]
                ]
            )
            rows = rows[ids[rows] != query_id]
            # Sum left to right so identical vectors get identical floating-point scores in every shard.
            scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[rows], -scores))[:count]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Find each query's top ``count`` neighbours, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact inner product in
    double precision, with ties broken by the smaller id. A query never matches its own id or a vector of a different
    dimension. Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or
    non-finite value. Duplicate ids appear once, with their highest score. If either input is empty, so is the result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(1, math.ceil(vectors.count() / config.shard_size))
    num_blocks = max(1, math.ceil(queries.count() / config.block_size))

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        """Hash-partition distinct rows into ``partition_col`` and replicate them across ``replica_col``."""
        return (
            df.distinct()
            .withColumn("draw", xxhash64("id", "vector"))
            .withColumn(partition_col, pmod("draw", lit(num_partitions)).cast("int"))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .withColumn("dimensions", size("vector"))
            .groupBy("shard", "block", "dimensions")
        )

    tiles = group_by_tile(vectors, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, count, config),
        "query_id bigint, vec_id bigint, score double",
    )
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked_df = top_per_group(
        best_scores, ["query_id"], [desc("score"), "vec_id"], count
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
