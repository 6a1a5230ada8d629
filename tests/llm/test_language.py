import zlib

import pytest

from cinelake.llm import language, queries
from cinelake.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang, "a", 0)
        for lang in SYLLABLES
        for seed in range(100, 110)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled)


def test_held_out_accuracy(spark, medium_catalogue):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_table_rows(medium_catalogue, "documents")
    }
    rows = queries.document_languages(spark, medium_catalogue).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_infers_languages_and_proportions_of_mixed_text(model):
    primary_lang, score, mixture = model.infer(
        f"{generate_text(1, 300, 'fr')} {generate_text(2, 700, 'ru')}"
    )
    assert (primary_lang, score) == ("ru", pytest.approx(0.7, abs=0.02))
    assert dict(mixture) == pytest.approx({"ru": 0.7, "fr": 0.3}, abs=0.02)


def test_ignores_single_foreign_word(model):
    assert model.infer(f"{generate_text(1, 300)} ou")[2] == [("en", 1.0)]


def test_inference_includes_end_of_long_text(model):
    assert (
        model.infer(f"{generate_text(1, 30_000)} {generate_text(2, 40_000, 'fr')}")[0]
        == "fr"
    )


def test_reduces_hash_buckets_to_fit_model_size_limit(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1 << 14)
    small_model = fit_languages(labelled)
    assert small_model.log_probabilities.size <= 1 << 14
    assert [
        small_model.infer(generate_text(1, 50, lang))[0] for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs_df = documents(
        spark, [generate_text(1, 20), None, "1 2 3", "これは日本語の文です"]
    )
    assert_rows_equal(filter_by_language_score(docs_df, model).select("doc_id"), [(0,)])


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    predictions_df = identify_languages(docs_df, fit_languages(docs_df))
    assert predictions_df.columns == [*docs_df.columns, "lang_pred", "mixture"]
    expected = [
        (5, "en"),
        (6, "fr"),
        (6, "fr"),
        (7, "en"),
        (7, "ru"),
        (None, "en"),
        (None, "en"),
    ]
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        [*((doc_id, "und") for doc_id in range(1, 5)), *expected],
    )


def test_empty_training_set_yields_undetermined_language(spark):
    empty_model = fit_languages(documents(spark, []))
    assert empty_model.infer("words") == ("und", 0.0, [])
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    assert_rows_equal(
        filter_by_language_score(documents(spark, ["words", "1"]), empty_model).select(
            "doc_id"
        ),
        [(0,)],
    )
