import random
from collections import Counter

import pytest

from cinelake.network import costars
from cinelake.operators import blocks, overlap, skew
from cinelake.operators import graph as graph_module
from cinelake.operators.connectivity import find_connected_components, distances
from cinelake.operators.graph import MemberGraph, k_core, page_rank
from tests import brute_force
from tests.brute_force import (
    create_memberships_df,
    load_casts,
    build_adjacency,
    generate_random_casts,
    generate_clustered_casts,
)
from tests.support import assert_rows_equal


def assert_ranks(ranks_df, adjacency):
    expected = brute_force.compute_page_rank(adjacency)
    rows = ranks_df.collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(member, len(adjacency[member])) for member in expected],
    )
    assert {member: rank for member, _, rank in rows} == pytest.approx(
        expected, rel=0.01
    )


def make_chain_casts(length: int) -> dict[str, set[str]]:
    return {f"tt{i}": {f"nm{i:04}", f"nm{i + 1:04}"} for i in range(length)}


def test_connected_components_match_brute_force(spark, small_catalogue):
    expected = brute_force.components(build_adjacency(load_casts(small_catalogue)))
    assert_rows_equal(costars.costar_components(spark, small_catalogue), expected)


def test_connected_components_of_long_chain(spark):
    casts = make_chain_casts(1500) | {"solo": {"alone"}}
    assert_rows_equal(
        find_connected_components(create_memberships_df(spark, casts)),
        brute_force.components(build_adjacency(casts)),
    )


def test_degrees_of_separation_from_most_credited_performer(spark, small_catalogue):
    casts = load_casts(small_catalogue)
    [(source, _)] = Counter(
        member for cast in casts.values() for member in cast
    ).most_common(1)
    expected_distances = brute_force.distances(build_adjacency(casts), source)
    expected = [
        (member, source, expected_distances.get(member))
        for member in build_adjacency(casts)
    ]
    assert_rows_equal(costars.degrees_of_separation(spark, small_catalogue), expected)


def test_performer_influence_matches_brute_force(spark, small_catalogue):
    assert_ranks(
        costars.performer_influence(spark, small_catalogue),
        build_adjacency(load_casts(small_catalogue)),
    )


def test_page_rank_of_regular_graph_needs_no_iterations(spark):
    casts = {"tt1": {"a", "b", "c"}}
    assert_ranks(
        page_rank(MemberGraph(create_memberships_df(spark, casts))),
        build_adjacency(casts),
    )


def test_page_rank_of_large_group_without_materialized_edges(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_PAIRS_PER_GROUP", 10)
    casts = {"crowd": {f"nm{i}" for i in range(5)}, "pair": {"one", "other"}}
    assert_ranks(
        page_rank(MemberGraph(create_memberships_df(spark, casts))),
        build_adjacency(casts),
    )


def test_page_rank_writes_once_regardless_of_iteration_count(spark, written):
    casts = make_chain_casts(30)
    graph = MemberGraph(create_memberships_df(spark, casts))
    written.clear()
    assert_ranks(page_rank(graph), build_adjacency(casts))
    assert sum(written.values()) == len(build_adjacency(casts))


def test_page_rank_with_small_blocks_recovers_from_executor_loss(spark, monkeypatch):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_progress = graph_module._progress
    iterations = []

    def progress_with_executor_loss(state, largest_residual):
        iterations.append(state)
        if len(iterations) == 4:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_progress(state, largest_residual)

    monkeypatch.setattr(graph_module, "_progress", progress_with_executor_loss)
    monkeypatch.setattr(blocks, "BLOCK_NODES", 8)
    casts = generate_random_casts(7)
    assert_ranks(
        page_rank(MemberGraph(create_memberships_df(spark, casts))),
        build_adjacency(casts),
    )
    assert len(iterations) >= 4


def test_k_core_matches_brute_force(spark, small_catalogue):
    expected = brute_force.compute_k_core(
        build_adjacency(load_casts(small_catalogue)), 10
    )
    assert_rows_equal(costars.costar_core(spark, small_catalogue), expected)


def test_page_rank_and_k_core_with_overlapping_large_groups(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_PAIRS_PER_GROUP", 10)
    casts = generate_random_casts(5)
    graph = MemberGraph(create_memberships_df(spark, casts))
    assert_ranks(page_rank(graph), build_adjacency(casts))
    assert_rows_equal(
        k_core(graph, 5), brute_force.compute_k_core(build_adjacency(casts), 5)
    )


def test_handles_hot_keys_and_edge_case_rows(spark, awkward_catalogue, as_if_large):
    casts = load_casts(awkward_catalogue)
    adjacency = build_adjacency(casts)
    expected_distances = brute_force.distances(adjacency, "nm2")
    assert_rows_equal(
        costars.costar_components(spark, awkward_catalogue),
        brute_force.components(adjacency),
    )
    assert_rows_equal(
        distances(create_memberships_df(spark, casts), "nm2"),
        [(member, expected_distances.get(member)) for member in adjacency],
    )
    assert_rows_equal(
        costars.costar_core(spark, awkward_catalogue),
        brute_force.compute_k_core(adjacency, 10),
    )


def test_k_core_recovers_from_executor_loss(spark, monkeypatch):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_send = MemberGraph.send

    def send_with_executor_loss(graph, values):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_send(graph, values)

    monkeypatch.setattr(MemberGraph, "send", send_with_executor_loss)
    monkeypatch.setattr(skew, "LANE_ROWS", 16)
    casts = generate_random_casts(7)
    core_df = costars.find_k_core(
        create_memberships_df(spark, casts).toDF("tconst", "nconst"), min_costars=4
    )
    assert_rows_equal(core_df, brute_force.compute_k_core(build_adjacency(casts), 4))


def test_detects_planted_communities_despite_shared_hub(spark):
    rng = random.Random(6)
    casts = {}
    for i in range(600):
        community = [f"{i % 5}-{person}" for person in range(25)]
        casts[f"tt{i}"] = set(rng.sample(community, 4)) | (
            {"voice"} if i % 3 == 0 else set()
        )
    rows = costars.find_communities(
        create_memberships_df(spark, casts).toDF("tconst", "nconst")
    ).collect()
    assignments = {
        (row.nconst[0], row.community_id) for row in rows if row.nconst != "voice"
    }
    assert assignments == {(str(label), f"{label}-0") for label in range(5)}


def test_large_isolated_clique_forms_one_community(spark):
    casts = {f"tt{i}": {f"nm{person:03}" for person in range(600)} for i in range(5)}
    communities = costars.find_communities(
        create_memberships_df(spark, casts).toDF("tconst", "nconst")
    )
    assert_rows_equal(
        communities.groupBy("community_id", "community_size").count(),
        [("nm000", 600, 600)],
    )


def test_bfs_along_chain_writes_only_the_frontier(spark, written):
    casts = make_chain_casts(8) | {
        f"big{i}": {"nm0008", f"other{i}"} for i in range(1000)
    }
    expected_distances = brute_force.distances(build_adjacency(casts), "nm0000")
    assert_rows_equal(
        distances(create_memberships_df(spark, casts), "nm0000"),
        expected_distances.items(),
    )
    assert sum(written.values()) == len(expected_distances) + len(casts)
    assert sum(
        row_count for path, row_count in written.items() if path.exists()
    ) == len(expected_distances)


def test_k_core_peeling_of_chain_writes_only_affected_nodes(spark, written):
    casts = make_chain_casts(20) | {
        f"big{i}": {"nm0020", f"one{i}", f"other{i}"} for i in range(500)
    }
    graph = MemberGraph(create_memberships_df(spark, casts))
    written.clear()
    assert_rows_equal(
        k_core(graph, 2), brute_force.compute_k_core(build_adjacency(casts), 2)
    )
    assert sum(written.values()) < len(build_adjacency(casts)) + 3 * 20


def test_k_core_iterations_do_not_reshuffle_edges(spark, shuffled_by):
    def measure_shuffle_bytes(chain_length: int) -> int:
        graph = MemberGraph(
            create_memberships_df(
                spark, generate_clustered_casts(4000) | make_chain_casts(chain_length)
            )
        )
        return shuffled_by(lambda: k_core(graph, 2).count())

    assert measure_shuffle_bytes(16) < 1.3 * measure_shuffle_bytes(1)


def test_community_detection_limits_shuffle_bytes_per_credit(spark, shuffled_by):
    credits = create_memberships_df(spark, generate_clustered_casts(4000)).toDF(
        "tconst", "nconst"
    )
    assert (
        shuffled_by(lambda: costars.find_communities(credits).collect())
        / credits.count()
        < 300
    )


def test_communities_have_high_modularity_and_do_not_split_troupes(
    spark, medium_catalogue
):
    adjacency = build_adjacency(load_casts(medium_catalogue))
    rows = costars.costar_communities(spark, medium_catalogue).collect()
    assert sorted(row.nconst for row in rows) == sorted(adjacency)
    assert (
        brute_force.compute_modularity(
            adjacency, {row.nconst: row.community_id for row in rows}
        )
        > 0.68
    )
    assert len({(row.troupe_id, row.community_id) for row in rows}) == len(
        {row.troupe_id for row in rows}
    )
    assert {row.community_id: row.community_size for row in rows} == Counter(
        row.community_id for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        costars.costar_components,
        costars.degrees_of_separation,
        costars.performer_influence,
        costars.costar_core,
        costars.costar_communities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_catalogue, query):
    assert_rows_equal(query(spark, empty_catalogue), [])
