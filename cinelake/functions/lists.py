"""Column expressions for parsing comma-separated lists and JSON arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    from_json,
    length,
    split,
    substring,
    transform,
    trim,
    when,
)

# Regex for a JSON array of strings. Possessive quantifiers keep matching time linear in the input length.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRING_ARRAY = rf"\A{_SPACE}\[{_SPACE}{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+\]{_SPACE}\z"
_SINGLE_UNESCAPED_STRING_ARRAY = r'\A\["[^"\\\x00-\x1f]++"\]\z'


def all_items(text: Column) -> Column:
    """Split on commas, keeping empty and duplicate items."""
    return split(text, ",")


def filled_items(text: Column) -> Column:
    """Split on commas and drop empty items, without trimming."""
    return array_remove(all_items(text), "")


def trimmed_items(text: Column) -> Column:
    """Split on commas, trim each item, then drop empty items."""
    return array_remove(transform(all_items(text), lambda item: trim(item)), "")


def json_strings(text: Column) -> Column:
    """Parse a JSON array of one or more strings, dropping empty strings. Return null for any other input.

    The input is validated by regex first because ``from_json`` accepts single quotes and trailing characters.
    Most values contain a single unescaped string and take a fast path that skips the parser.
    """
    single_item_array = array(substring(text, 3, length(text) - 4))
    parsed_array = array_remove(from_json(text, "array<string>"), "")
    return when(text.rlike(_SINGLE_UNESCAPED_STRING_ARRAY), single_item_array).when(
        text.rlike(_STRING_ARRAY), parsed_array
    )
