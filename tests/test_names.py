"""Test name-matching queries against pure Python reference implementations."""

import re
import unicodedata
from collections import defaultdict

import pytest

from cinelake.jobs.search_index import title_search_index
from cinelake.quality.identities import duplicate_title_candidates
from tests.support import assert_rows_equal, select


def tokenize(text: str | None) -> list[str]:
    unaccented = re.sub(
        "[\u0300-\u036f]", "", unicodedata.normalize("NFD", (text or "").lower())
    )
    normalized = unicodedata.normalize("NFC", unaccented).replace("ς", "σ")
    tokens = [""]
    for char in normalized:
        category = unicodedata.category(char)[0]
        if category in "LN" or (category == "M" and tokens[-1]):
            tokens[-1] += char
        else:
            tokens.append("")
    return [token for token in tokens if token]


@pytest.fixture(params=["medium_catalogue", "awkward_catalogue"])
def catalogue(request) -> str:
    if request.param == "awkward_catalogue":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_duplicate_title_candidates(spark, catalogue):
    ids_by_match_key = defaultdict(set)
    titles = select(
        catalogue, "SELECT tconst, title_type, start_year, primary_title FROM titles"
    )
    for tconst, title_type, year, name in titles:
        if tconst and year is not None and tokenize(name):
            ids_by_match_key[title_type, year, " ".join(tokenize(name))].add(tconst)
    duplicates = {
        match_key: ids for match_key, ids in ids_by_match_key.items() if len(ids) > 1
    }
    expected = [
        (tconst, *match_key, min(ids), len(ids))
        for match_key, ids in duplicates.items()
        for tconst in ids
    ]
    assert expected
    assert_rows_equal(duplicate_title_candidates(spark, catalogue), expected)


def test_search_index(spark, catalogue):
    names = select(
        catalogue,
        """
        SELECT tconst, coalesce(number_of_votes, 0), unnest([primary_title, original_title, title])
        FROM titles LEFT JOIN akas USING (tconst) LEFT JOIN best_ratings USING (tconst) WHERE tconst NOTNULL
        """,
    )
    inverted_index = defaultdict(set)
    for tconst, votes, name in set(names):
        for token in tokenize(name):
            inverted_index[token].add((-votes, tconst))
    expected = [
        (token, len(postings), rank, tconst, -negated_votes)
        for token, postings in inverted_index.items()
        for rank, (negated_votes, tconst) in enumerate(sorted(postings), start=1)
    ]
    assert_rows_equal(title_search_index(spark, catalogue), expected)
