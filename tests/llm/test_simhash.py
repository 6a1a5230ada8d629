import random

import pytest
import xxhash

from cinelake.llm import characters, queries, simhash
from cinelake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from cinelake.session import overridden
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \n",
        "One",
        "ÉA\x0bb",
        "a b c",
        "a b c d",
        "a\xa0b c",
        generate_text(1, 300),
    ],
)
def test_fingerprint_is_independent_of_block_size(text, monkeypatch):
    assert fingerprint(text, 3) & UINT64_MASK == reference_fingerprint(text)
    monkeypatch.setattr(characters, "BLOCK_CHARS", 1)
    assert fingerprint(text, 3) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(3, 1024), (3, 24), (1, 1024), (5, 1024)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, monkeypatch, distance, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng, fingerprints = random.Random(2), set()
    for num_variants, bits in [
        (60, range(0, 64, 2)),
        (40, range(64)),
        *[(3, range(64))] * 60,
    ]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(num_variants)
        }
    fingerprints = [value - (1 << 63) for value in fingerprints]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = find_near_duplicate_edges(
            create_df(spark, zip(fingerprints), "fingerprint bigint"), distance
        ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_simhash_components_match_brute_force(spark, small_catalogue):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_table_rows(small_catalogue, "documents")
    }
    expected = []
    for component in find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values(), 3)
    ):
        doc_ids = [
            doc_id for doc_id in fingerprints if fingerprints[doc_id] in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert_rows_equal(queries.simhash_components(spark, small_catalogue), expected)


def test_drops_exact_and_near_duplicates(spark):
    text = generate_text(1, 5000)
    docs = documents(
        spark, [generate_text(2, 500), f"{text} more", text.upper(), *[text] * 50]
    )
    assert_rows_equal(drop_near_duplicates(docs).select("doc_id"), [(0,), (1,)])


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 7),
        (7, 7),
        (None, None),
        (None, None),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(docs).select("doc_id", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([1, 4, 5, 6, 7, 7, None, None])
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
