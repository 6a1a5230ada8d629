"""Column expressions that tokenize names for matching, ignoring case, accents and punctuation."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

_ACCENT = "[\u0300-\u036f]"
_WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"
_NOT_ASCII = r"[^\x00-\x7f]"


def _build_accent_folding_map() -> dict[str, str]:
    """Map accented lowercase Latin, Greek and Cyrillic letters, and the final sigma, to their base letters."""
    letters = (
        letter
        for letter in map(chr, range(0xC0, 0x2000))
        if unicodedata.category(letter) == "Ll"
    )
    base_by_letter = {
        letter: re.sub(_ACCENT, "", unicodedata.normalize("NFD", letter))
        for letter in letters
    }
    return {
        letter: base for letter, base in base_by_letter.items() if base != letter
    } | {"ς": "σ"}


_ACCENT_FOLDING_MAP = _build_accent_folding_map()


def words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric tokens with accents removed."""
    lowercased = lower(text)
    translated = translate(
        lowercased, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    normalized = when(
        text.rlike(_NOT_ASCII), regexp_replace(translated, _ACCENT, "")
    ).otherwise(lowercased)
    return regexp_extract_all(normalized, lit(_WORD), 0)
