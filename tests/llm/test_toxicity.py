import zlib
from itertools import product

import pytest

from cinelake.llm import queries
from cinelake.llm.lexicon import Lexicon
from cinelake.llm.toxicity import fit_lexicon, score_toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The insults in this file are synthetic test data and are not directed at anyone.
LEXICON = Lexicon(
    {"idiot": 40, "trash": 40, "stupid*": 40, "shut up": 20, "sot": 40},
    ["trash can", "stupidity"],
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, $tup1dest tr@sh$$$", ["idiot", "stupid*", "trash"]),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
            ["idiot"],
        ),
        ("ｉｄ\N{ZERO WIDTH SPACE}ｉｏｔ", ["idiot"]),
        ("shut,\n up", ["shut up"]),
        ("an idiotic trashy story of 507 pages", []),
        ("stupidity belongs in the trash can", []),
        ("a trash can full of trash", ["trash"]),
        (None, []),
    ],
)
def test_matching_handles_obfuscation_word_boundaries_and_exceptions(text, terms):
    assert LEXICON.judge(text)[1] == terms


def test_score_increases_with_matches_and_decreases_with_length():
    scores = [
        LEXICON.judge(text)[0]
        for text in (
            "",
            generate_text(1, 50_000) + " idiot",
            generate_text(1, 99) + " idiot",
            "idiot",
        )
    ]
    assert (
        0
        < scores[0]
        < scores[1]
        < scores[2]
        < scores[3]
        < LEXICON.judge("idiot idiot")[0]
        <= 1
    )


def test_each_word_matches_only_the_longest_term():
    lexicon = Lexicon({"zon*": 1, "zonk*": 1, "zonked": 1})
    assert [term for _, term in lexicon.matches(" zone zonks zonked ")] == [
        "zon*",
        "zonk*",
        "zonked",
    ]


def test_held_out_accuracy(spark, medium_catalogue):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_table_rows(medium_catalogue, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_catalogue).collect()
    assert len(rows) == len(read_table_rows(medium_catalogue, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((0, 1)) <= 1
    assert outcomes.count((1, 1)) >= 5 * outcomes.count((1, 0))


def test_learns_stems_and_exception_phrases(spark):
    toxic = [
        f"{generate_text(seed, 50)} zonk{generate_text(seed, 1)} {generate_text(seed + 900, 9)} blarg"
        for seed in range(30)
    ]
    toxic += [
        f"{generate_text(seed, 50)} blarg {generate_text(seed + 900, 9)}"
        for seed in range(30, 60)
    ]
    toxic += [
        f"{generate_text(seed, 50)} zonk{generate_text(seed, 1)}"
        for seed in range(60, 90)
    ]
    clean = [
        generate_text(seed, 60) + " blarg fish" * (seed % 40 == 0)
        for seed in range(100, 300)
    ]
    labels = create_df(
        spark, [(doc_id, int(doc_id < 90)) for doc_id in range(290)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(documents(spark, toxic + clean), labels)
    assert (
        min(
            lexicon.judge(f"{generate_text(500, 50)} {word}")[0]
            for word in ("z0nkish", "blarg")
        )
        > 0.7
    )
    assert lexicon.judge(f"{generate_text(500, 50)} blarg fish")[0] < 0.1


def test_term_that_only_cooccurs_in_training_scores_high_alone(spark):
    toxic = [
        f"{generate_text(seed, 50)} zonk" + " blarg" * (seed < 12) for seed in range(60)
    ]
    labels = create_df(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(300)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(
        documents(spark, toxic + [generate_text(seed, 50) for seed in range(60, 300)]),
        labels,
    )
    assert lexicon.judge(f"{generate_text(500, 50)} blarg")[0] > 0.7


def test_learns_large_vocabulary_and_all_exceptions(spark):
    words = ["zq" + "".join(letters) for letters in product("bcdfghjklmn", repeat=3)]
    groups = [words[start::20] for start in range(20)]
    toxic = [f"{' '.join(group)} {i}" for i, group in enumerate(groups * 20)]
    clean = [f"{' fish '.join(group)} fish {i}" for i, group in enumerate(groups * 2)]
    texts = toxic + clean + [generate_text(seed, 200) for seed in range(400)]
    labels = create_df(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    lexicon = fit_lexicon(documents(spark, texts), labels)
    assert sum(lexicon.judge(word)[1] == [word] for word in words) == len(words)
    assert not any(
        lexicon.judge(f"{word} fish")[1] or f"{word}*" in lexicon.weights
        for word in words
    )


@pytest.mark.parametrize("per_class", [10, 50, 1000])
def test_per_class_sample_limit_preserves_base_rate(spark, per_class):
    labels = create_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(200)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(
        documents(spark, [generate_text(seed, 20) for seed in range(200)]),
        labels,
        per_class,
    )
    assert lexicon.judge("")[0] == pytest.approx(0.1, abs=0.01)


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (2, 0), (5, 0), (6, 1), (6, 0), (7, 0), (None, 1), (4, None)]],
)
def test_handles_edge_case_documents_and_labels(spark, labels):
    docs = make_edge_case_documents(spark)
    lexicon = fit_lexicon(
        docs,
        with_conflicting_columns(
            create_df(spark, labels, LABELS_SCHEMA), ["text", "folded"]
        ),
    )
    scored_df = score_toxicity(docs, lexicon)
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "toxicity BETWEEN 0 AND 1"),
        [(row[0], True) for row in make_edge_case_rows()],
    )
    assert lexicon.judge(None) == lexicon.judge("") <= (0.5, [])
    assert score_toxicity(documents(spark, []), lexicon).isEmpty()
