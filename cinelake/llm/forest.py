"""Random projection forest for approximate maximum inner product search (MIPS) over one shard of vectors."""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


class RandomProjectionForest:
    """Balanced trees that split the vectors at the median along one random direction per level.

    Vectors are augmented with a coordinate that equalizes their norms, which reduces MIPS to a cosine search.
    Nodes use heap indexing: the root is 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        self.vectors, num_vectors = vectors, len(vectors)
        self._depth = max(0, math.ceil(math.log2(num_vectors / max(leaf_size, 2))))
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled * scaled).sum(axis=1)
        points = _l2_normalize(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )

        # Directions between sampled points adapt to the data distribution. Jitter avoids a zero vector for equal points.
        rng = np.random.default_rng(seed)
        endpoints = points[rng.integers(num_vectors, size=(2, trees, self._depth))]
        self._directions = _l2_normalize(
            endpoints[0] - endpoints[1] + 1e-6 * rng.normal(size=endpoints[0].shape)
        )
        self._thresholds, orders = zip(
            *(self._grow(directions @ points.T) for directions in self._directions)
        )
        bounds = np.arange((1 << self._depth) + 1) * num_vectors >> self._depth
        positions = np.minimum(
            bounds[:-1, None] + np.arange(np.diff(bounds).max()), bounds[1:, None] - 1
        )
        self._leaves = np.concatenate([order[positions] for order in orders])

    @staticmethod
    def _grow(projections: np.ndarray) -> tuple[list[float], np.ndarray]:
        """Build one tree and return each node's split threshold and the point indices in leaf order."""
        num_points = projections.shape[1]
        thresholds, order = [0.0], np.arange(num_points)
        for level, projection in enumerate(projections):
            bounds = np.arange((2 << level) + 1) * num_points >> (level + 1)
            # Projections are in [-1, 1], so a per-node offset lets one sort order the points within every node.
            order = order[
                np.argsort(
                    projection[order]
                    + 4 * np.repeat(np.arange(1 << level), np.diff(bounds[::2]))
                )
            ]
            thresholds += (
                (projection[order[bounds[1::2] - 1]] + projection[order[bounds[1::2]]])
                / 2
            ).tolist()
        return thresholds, order

    def _nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, ordered by the query's total margin to the splits crossed."""
        projections = (self._directions[:, :, :-1] @ _l2_normalize(query)).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        first_leaf = 1 << self._depth
        while queue:
            distance, tree, node = heapq.heappop(queue)
            thresholds = self._thresholds[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + abs(margin), tree, node ^ 1))
            yield (tree - 1) * first_leaf + node

    def search(self, query: np.ndarray, count: int, num_leaves: int) -> np.ndarray:
        """Return the row indices of the top ``count`` inner products in the nearest leaves, including ties."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[
            self._leaves[list(islice(self._nearest_leaves(query), num_leaves))]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        if len(candidates) < min(count, len(self.vectors)):
            return self.search(query, count, 2 * num_leaves)
        return candidates[
            _top_k_mask(self.vectors.take(candidates, axis=0) @ query, count)
        ]

    def leaves_for_recall(
        self, queries: np.ndarray, count: int, target_recall: float
    ) -> int:
        """Return how many leaves to visit to reach ``target_recall`` on ``queries``, using brute force as ground truth."""
        leaf_ranks = []
        for query in queries:
            is_missing = _top_k_mask(self.vectors @ query, count)
            num_missing = int(is_missing.sum())
            for rank, leaf in enumerate(self._nearest_leaves(query), 1):
                if is_missing[self._leaves[leaf]].any():
                    is_missing[self._leaves[leaf]] = False
                    leaf_ranks += [rank] * (
                        num_missing - (num_missing := int(is_missing.sum()))
                    )
                    if not num_missing:
                        break
        return int(np.quantile(leaf_ranks, target_recall, method="higher"))


def _top_k_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a boolean mask of the top ``count`` scores, including ties within floating-point tolerance."""
    cutoff_index = max(len(scores) - count, 0)
    return (
        scores
        >= np.partition(scores, cutoff_index)[cutoff_index]
        - 1e-12 * np.abs(scores).max()
    )
