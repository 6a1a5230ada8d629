import math

import numpy as np
import pytest

from cinelake.llm import queries
from cinelake.llm.forest import RandomProjectionForest
from cinelake.llm.neighbours import ForestSearchConfig, nearest_neighbours
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def assert_recall(neighbours_df, vectors: np.ndarray, k: int):
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    query_ids = range(0, len(vectors), 20)
    true_neighbours = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-scores[query_id])[:k]
    }
    rows = sorted(neighbours_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in rows
    )
    assert len(
        true_neighbours & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(true_neighbours)


def test_query_recall(spark, medium_catalogue):
    rows = sorted(
        read_table_rows(medium_catalogue, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert_recall(queries.embedding_neighbours(spark, medium_catalogue), vectors, 20)


def test_recall_across_shards_with_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 12)) * rng.lognormal(size=(3000, 1))).astype(
        np.float32
    )
    vectors_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    config = ForestSearchConfig(trees=8, leaf_size=16, shard_size=1000, block_size=80)
    assert_recall(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, config
        ),
        vectors,
        10,
    )


def test_clustered_vectors_need_few_leaves():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(400, 32)), 20, axis=0) + 0.1 * rng.normal(
        size=(8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        32
        * RandomProjectionForest(
            vectors, trees=16, leaf_size=32, seed=0
        ).leaves_for_recall(vectors[::200], 10, 0.95)
        < 400
    )


def test_handles_ties_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (8, [1.0, 1.0, 1.0]),
        (9, [2.0, 0.0]),
        (9, [2.0, 0.0]),
    ]
    rows += [(9, [3.0, 0.0]), *((vec_id, [1.0, 0.0]) for vec_id in range(10, 900))]
    vectors_df = with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 9 OR vec_id = 11"),
        3,
        ForestSearchConfig(shard_size=300),
    )
    assert_rows_equal(
        neighbours_df, [(11, 1, 9, 3.0), (11, 2, 10, 1.0), (11, 3, 12, 1.0)]
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_df(spark, [(1, [1.0]), (2, [-2.0])], EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df, 5),
        [(1, 1, 2, -2.0), (2, 1, 1, -2.0)],
    )
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 5).isEmpty()
