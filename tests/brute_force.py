"""Brute-force reference implementations of the graph algorithms, using casts stored as a dict of sets."""

import random
from collections import Counter, defaultdict

import numpy as np

from tests.support import create_df, run_sql


def load_casts(data_dir: str) -> dict[str, set[str]]:
    _, rows = run_sql(
        data_dir,
        r"""
        SELECT tconst, list(nconst) FROM title_principals
        WHERE category LIKE 'act%' AND tconst NOT IN ('', '\N') AND nconst NOT IN ('', '\N') GROUP BY tconst
        """,
    )
    return {title_id: set(cast) for title_id, cast in rows}


def generate_random_casts(seed: int, num_people: int = 90) -> dict[str, set[str]]:
    """Generate many small casts and several large overlapping or duplicate ones, with two high-degree members."""
    rng = random.Random(seed)
    person_ids = [f"nm{i}" for i in range(num_people)]
    casts = [set(rng.sample(person_ids, rng.randint(1, 3))) for _ in range(70)]
    for cast in casts:
        cast.update(hub_id for hub_id in person_ids[:2] if rng.random() < 1 / 3)
    casts += [
        set(rng.sample(person_ids[: num_people // 2], size))
        for size in (30, 14, 9, 7, 7)
    ]
    casts += [casts[-2]] * 8 + [{"alone"}, {"pair-a", "pair-b"}]
    return {f"tt{i}": cast for i, cast in enumerate(casts)}


def generate_clustered_casts(num_titles: int) -> dict[str, set[str]]:
    """Generate casts of five, each sampled from one of 40 disjoint clusters of 50 people."""
    rng = random.Random(num_titles)
    return {
        f"tt{i}": {f"nm{i % 40}-{person}" for person in rng.sample(range(50), 5)}
        for i in range(num_titles)
    }


def create_memberships_df(spark, casts: dict[str, set[str]]):
    return create_df(
        spark,
        [(group, member) for group in casts for member in casts[group]],
        "group string, member string",
    )


def build_adjacency(casts: dict[str, set[str]]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for cast in casts.values():
        for member in cast:
            adjacency[member] |= cast - {member}
    return dict(adjacency)


def distances(graph: dict[str, set[str]], source: str) -> dict[str, int]:
    distance_by_node, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node] - distance_by_node.keys():
            distance_by_node[neighbour] = distance_by_node[node] + 1
            queue.append(neighbour)
    return distance_by_node


def components(graph: dict[str, set[str]]) -> list[tuple]:
    rows = {}
    for root in sorted(graph):
        if root not in rows:
            reachable = distances(graph, root)
            rows |= {node: (node, root, len(reachable)) for node in reachable}
    return list(rows.values())


def compute_k_core(graph: dict[str, set[str]], min_degree: int) -> list[tuple]:
    core_nodes = set(graph)
    while low_degree_nodes := {
        node for node in core_nodes if len(graph[node] & core_nodes) < min_degree
    }:
        core_nodes -= low_degree_nodes
    return [
        (node, len(graph[node] & core_nodes), len(graph[node])) for node in core_nodes
    ]


def compute_page_rank(graph: dict[str, set[str]]) -> dict[str, float]:
    node_index = {
        node: i for i, node in enumerate(node for node in graph if graph[node])
    }
    coefficients = np.eye(len(node_index))
    for node in node_index:
        coefficients[
            [node_index[neighbour] for neighbour in graph[node]], node_index[node]
        ] -= 0.85 / len(graph[node])
    return dict(
        zip(node_index, np.linalg.solve(coefficients, np.full(len(node_index), 0.15)))
    )


def compute_modularity(graph: dict[str, set[str]], labels: dict[str, str]) -> float:
    volumes = Counter(labels[node] for node in graph for _ in graph[node])
    internal_degree = sum(
        labels[node] == labels[neighbour] for node in graph for neighbour in graph[node]
    )
    total_degree = volumes.total()
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )
