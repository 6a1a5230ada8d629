import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from cinelake.functions.cells import (
    decade,
    null_if_missing,
    parse_cell,
    add_prefix,
    map_values,
)
from cinelake.functions.lists import (
    all_items,
    filled_items,
    json_strings,
    trimmed_items,
)
from cinelake.functions.words import words
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_cases(column_func, cases: dict, data_type: str = "string"):
        df = create_df(spark, [(value,) for value in cases], f"cell {data_type}")
        assert dict(df.select("cell", column_func(F.col("cell"))).collect()) == cases

    return assert_cases


def test_null_if_missing_matches_only_exact_null_token_and_empty_string(check):
    check(
        null_if_missing,
        {
            "\\N": None,
            "": None,
            None: None,
            "\\Null": "\\Null",
            " \\N": " \\N",
            "NA": "NA",
        },
    )


def test_integer_parsing_accepts_only_32_bit_ascii_integers(check):
    valid_cases = {"007": 7, "+7": 7, "-2147483648": -(2**31)}
    invalid_cases = dict.fromkeys(
        ["2147483648", "12.5", " 7", "7 ", "7 ", "٧", "-", "", None]
    )
    check(lambda col: parse_cell(col, IntegerType()), valid_cases | invalid_cases)


def test_double_parsing_requires_digits_on_both_sides_of_decimal_point(check):
    invalid_cases = dict.fromkeys([".5", "5.", "1e3", "NaN", "7d"])
    check(
        lambda col: parse_cell(col, DoubleType()),
        {"7": 7.0, "-7.25": -7.25} | invalid_cases,
    )


def test_map_values_preserves_unmapped_values(check):
    check(
        lambda col: map_values(col, {"movie": "Movie"}),
        {"movie": "Movie", "movie ": "movie ", None: None},
    )


def test_add_prefix_propagates_null(check):
    check(
        lambda col: add_prefix("In ", col),
        {1999: "In 1999", -5: "In -5", None: None},
        "int",
    )


def test_decade_rounds_down(check):
    check(decade, {1999: 1990, 2000: 2000, -5: -10, None: None}, "int")


def test_list_splitting_handles_empty_items_and_whitespace(check):
    check(all_items, {"A,, B,A,": ["A", "", " B", "A", ""], None: None})
    check(filled_items, {"A,, B,A,": ["A", " B", "A"], None: None})
    check(trimmed_items, {" A, , B C ,A,": ["A", "B C", "A"], " A": [" A"], None: None})


def test_json_arrays_are_parsed_strictly(check):
    # The malformed values are synthetic test data.
    malformed_cases = dict.fromkeys(
        ['["Cut', "Self", '"Self"', "['A']", '["A"] junk', '["A",]', '["\\x"]', None]
    )
    check(
        json_strings,
        {'["A, B", "\\"C\\"", "", "\\u00e9"]': ["A, B", '"C"', "é"]} | malformed_cases,
    )


def test_large_json_arrays_are_not_truncated(check):
    names = [f'"{i}"' * 20 for i in range(20_000)]
    check(json_strings, {json.dumps(names): names})


def test_tokenization_ignores_case_accents_and_punctuation(check):
    equivalent_cases = dict.fromkeys(
        ["Café 2", " CAFE\N{COMBINING ACUTE ACCENT}-2!", '"cafe" \N{CLAPPER BOARD} 2'],
        ["cafe", "2"],
    )
    multilingual_cases = {
        "ΟΔΌΣ": ["οδοσ"],
        "Ёлка": ["елка"],
        "İz": ["iz"],
        "映画が 영화": ["映画が", "영화"],
        "हिंदी": ["हिंदी"],
    }
    check(words, equivalent_cases | multilingual_cases | {"?!": [], None: None})
