import random
from collections.abc import Container

import numpy as np

from cinelake.llm import decontamination, queries
from cinelake.llm.alignment import align
from cinelake.llm.decontamination import drop_leaks, find_leaks
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

BENCHMARK_TEXT = generate_text(100, 40)


def plain_alignment(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_token in item:
        row = [0]
        for i, passage_token in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_token == passage_token else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def within(text: str, seed: int = 0) -> str:
    return f"{generate_text(seed, 400)}\n{text}\n{generate_text(seed + 1000, 400)}"


def test_alignment_scores_match_reference_smith_waterman():
    rng = np.random.default_rng(1)
    items, passages = (
        [rng.integers(4, size=rng.integers(size)) for _ in range(200)]
        for size in (15, 40)
    )
    assert align(items, passages)[0].tolist() == list(
        map(plain_alignment, items, passages)
    )


def test_detects_edited_copies_and_ignores_incidental_overlaps(spark):
    words = BENCHMARK_TEXT.split()
    texts = [
        within(", ".join(words).upper()),
        within(
            " ".join("other" if i % 5 == 2 else word for i, word in enumerate(words))
        ),
        within(
            " ".join(
                f"{word} added" if i % 4 == 0 else word
                for i, word in enumerate(words)
                if i % 9
            )
        ),
        " ".join(words[25:]),
        within(" ".join(words[3:9])),
        within(" ".join(random.Random(1).sample(words, len(words)))),
    ]
    benchmark_df = create_df(
        spark, [(7, BENCHMARK_TEXT), (8, generate_text(101, 30))], BENCHMARK_SCHEMA
    )
    leaks_by_doc = dict(find_leaks(documents(spark, texts), benchmark_df).collect())
    assert [[leak.item_id for leak in leaks_by_doc[doc_id]] for doc_id in range(6)] == [
        [7],
        [7],
        [7],
        [7],
        [],
        [],
    ]
    assert tuple(leaks_by_doc[0][0]) == (7, 80, 1.0, 440)
    assert leaks_by_doc[1][0].score == plain_alignment(words, texts[1].split())


def test_drops_widespread_leak_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 2)
    docs_df = documents(
        spark,
        [
            generate_text(2000, 50),
            *(within(BENCHMARK_TEXT, seed) for seed in range(60)),
        ],
    )
    clean_df = drop_leaks(
        docs_df, create_df(spark, [(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(clean_df.select("doc_id"), [(0,)])


def test_detects_all_edited_variants_even_with_single_seed_match(spark):
    # The edits are synthetic. The second pattern leaves only one word trigram intact.
    def make_edited_copy(copy_id: int, positions: Container[int]) -> str:
        return " ".join(
            f"edit{copy_id}x{i}" if i in positions else word
            for i, word in enumerate(BENCHMARK_TEXT.split())
        )

    texts = [
        make_edited_copy(copy_id, positions)
        for positions in (range(2, 40, 5), range(3, 40, 3))
        for copy_id in range(60)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, [(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA),
    )
    scores = dict(leaks_df.select("doc_id", "leaks.score").collect())
    assert sum(map(len, scores.values())) == len(texts)
    assert scores == {
        doc_id: [plain_alignment(BENCHMARK_TEXT.split(), text.split())]
        for doc_id, text in enumerate(texts)
    }


def test_detects_excerpts_of_long_benchmark_item(spark):
    words = generate_text(102, 20_000).split()
    docs_df = documents(
        spark,
        [
            " ".join(words),
            within(" ".join(words[-20:])),
            within(" ".join(words[250:270])),
            BENCHMARK_TEXT,
        ],
    )
    leaks_df = find_leaks(
        docs_df, create_df(spark, [(1, " ".join(words))], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "leaks.item_id"),
        [(0, [1]), (1, [1]), (2, [1]), (3, [])],
    )


def test_query_flags_exactly_the_contaminated_documents(spark, medium_catalogue):
    def normalize_text(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    items = [
        normalize_text(item["text"])
        for item in read_table_rows(medium_catalogue, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in read_table_rows(medium_catalogue, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.benchmark_leaks(spark, medium_catalogue).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(generate_text(5, 60_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "th"),
        (None, suffix),
        (5, generate_text(8, 30, "ru")),
        (4, generate_text(8, 30, "ru")),
    ]
    benchmark_df = with_conflicting_columns(
        create_df(
            spark,
            [*items, (6, generate_text(9, 30)), (7, generate_text(6, 30, "fr"))],
            BENCHMARK_SCHEMA,
        )
    )
    leaks_df = find_leaks(make_edge_case_documents(spark), benchmark_df).select(
        "doc_id", "leaks.item_id"
    )
    expected_leaks = [(5, [None]), (6, [7]), (6, [7]), (7, [4]), (None, [6])]
    assert_rows_equal(
        leaks_df, [*expected_leaks, *((doc_id, []) for doc_id in (1, 2, 3, 4, 7, None))]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = documents(spark, [BENCHMARK_TEXT, None])
    assert_rows_equal(
        drop_leaks(docs_df, create_df(spark, [], BENCHMARK_SCHEMA)), docs_df
    )
