import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm import queries, repeats
from cinelake.llm.repeats import remove_repeats
from cinelake.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal


def reference_repeat_removal(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[offset : offset + min_length]
        for data in encoded_texts
        for offset in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_length + 1):
            if ngram_counts[data[offset : offset + min_length]] > 1:
                repeat_mask[offset : offset + min_length] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                list(map(tuple, spans)),
                np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


def run_repeat_removal(docs_df, min_length: int) -> list[tuple]:
    rows = (
        remove_repeats(docs_df, min_length)
        .select("doc_id", "repeats", "kept")
        .collect()
    )
    return [
        (doc_id, (list(map(tuple, spans)), bytes(retained_bytes)))
        for doc_id, spans, retained_bytes in rows
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_match_brute_force(strings):
    suffixes = [
        string[offset:] for string in strings for offset in range(len(string) + 1)
    ]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex(strings).matching_statistics().max(axis=0).tolist() == expected
    )


def test_bwt_is_correct_and_duplicates_add_few_runs():
    index = RunLengthIndex([b"banana"])
    assert np.repeat(index.run_symbols - 1, index.run_lengths).tolist() == [
        *b"bnn",
        256,
        *b"aaa",
    ]
    text = generate_text(1, 500).encode()
    assert (
        len(RunLengthIndex([text] * 20).run_lengths)
        <= len(RunLengthIndex([text]).run_lengths) + 20
    )


@pytest.mark.parametrize(
    ("size", "max_segments"), [(40, 256), (40, 8), (400, 8), (1, 256)]
)
def test_repeat_removal_matches_brute_force(spark, monkeypatch, size, max_segments):
    monkeypatch.setattr(repeats, "MAX_SEGMENTS", max_segments)
    rng = random.Random(size)
    passages = [
        generate_text(seed, size, "fr")[: rng.randint(size // 2, 3 * size)]
        for seed in range(6)
    ]
    texts = [
        "".join(
            rng.choice(passages) + generate_text(rng.randrange(9999), 3)
            for _ in range(3)
        )
        for _ in range(40)
    ]
    unique_text = generate_text(-1, 3 * size)
    texts += [
        "a" * size,
        "b" * (size + 1),
        "cd" * 3000,
        f"<{unique_text[:size]}>",
        f"({unique_text[:size]})",
        texts[0],
    ]
    texts += [
        f"<{unique_text[size : 2 * size - 1]}>",
        f"({unique_text[size : 2 * size - 1]})",
        unique_text[-size // 2 :] * 3 + "!",
    ]
    assert_rows_equal(
        run_repeat_removal(documents(spark, texts), size),
        enumerate(reference_repeat_removal(texts, size)),
    )


def test_query_matches_brute_force(spark, small_catalogue):
    docs = read_table_rows(small_catalogue, "documents")
    expected = [
        (
            doc["doc_id"],
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (spans, retained_bytes) in zip(
            docs, reference_repeat_removal([doc["text"] for doc in docs], 400)
        )
        for num_bytes in [len(doc["text"].encode())]
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_catalogue), expected)


def test_splits_long_periodic_texts_into_small_shards(spark):
    line = generate_text(1, 200)
    run_length = 3_000_000
    actual = run_repeat_removal(
        documents(spark, [f"<{'a' * run_length}>", f"({line * 2000})"]), 400
    )
    assert_rows_equal(
        actual,
        [
            (0, ([(1, run_length + 1)], b"<>")),
            (1, ([(1, 2000 * len(line) + 1)], b"()")),
        ],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    assert_rows_equal(
        run_repeat_removal(make_edge_case_documents(spark), 400),
        zip(doc_ids, reference_repeat_removal(texts, 400)),
    )
    assert run_repeat_removal(documents(spark, []), 400) == []
