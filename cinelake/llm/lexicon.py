"""A weighted lexicon of abusive terms, with matching that handles homoglyphs, leetspeak and invisible characters."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np

from cinelake.llm.characters import (
    blocks,
    normalize_code_points,
    build_translation_table,
)

STEM_WILDCARD = "*"

# Cyrillic and Greek letters whose uppercase or lowercase form resembles each Latin letter.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak substitutions: digits and symbols used in place of letters.
_LEET_DIGITS = str.maketrans("01345789", "oieastbg")
_LEET_DIGITS_AND_SYMBOLS = _LEET_DIGITS | str.maketrans("@$", "as")
_LEET_PATTERN = re.compile(r"[0-9@$]+")
# Soft hyphens, combining marks left over after composition, and zero-width characters.
_INVISIBLE = re.compile(r"[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")

# Added to the word count to limit the impact of a single match in a very short text.
_LENGTH_OFFSET = 20


def _build_folding_table() -> np.ndarray:
    table = build_translation_table("LMN")
    for latin, homoglyphs in _HOMOGLYPHS.items():
        table[np.isin(table, list(map(ord, homoglyphs)))] = ord(latin)
    return table


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits only next to a letter, and symbols only before one, to preserve numbers and prices."""
    if run.string[run.end() : run.end() + 1].isalpha():
        return run[0].translate(_LEET_DIGITS_AND_SYMBOLS)
    return (
        run[0].translate(_LEET_DIGITS)
        if run.string[run.start() - 1 : run.start()].isalpha()
        else run[0]
    )


class TextNormalizer:
    """Normalizes text to lowercase words surrounded by single spaces, mapping homoglyphs and leetspeak to Latin."""

    def __init__(self):
        self._table = _build_folding_table()

    def __call__(self, text: str | None) -> str:
        parts = [" "]
        for block in blocks(text):
            if not block.isascii():
                block = _INVISIBLE.sub("", unicodedata.normalize("NFKC", block))
            code_points = normalize_code_points(
                _LEET_PATTERN.sub(_decode_leetspeak, block), self._table
            )
            parts.append(code_points[1:].tobytes().decode("utf-32-le"))
        return "".join(parts)


class Lexicon:
    """Matches terms and allowlisted phrases in a single pass over a text, using one Aho-Corasick automaton.

    Args:
        weights: Weight per term. A term is a word, a phrase, or a stem ending in ``*`` that matches as a prefix.
        exceptions: Allowlist of harmless words and phrases. Matches contained in one are ignored.
        bias: Log-odds of a text with no matches.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = (),
        bias: float = -4.0,
    ):
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self.bias = bias
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for entry, term in [
            *zip(self.weights, self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            pattern = (
                self.fold(entry).rstrip()
                if entry.endswith(STEM_WILDCARD)
                else self.fold(entry)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def matches(self, normalized_text: str) -> list[tuple[int, str]]:
        """Return the start offset and term of each match that is not contained in an allowlisted phrase.

        If several terms start at the same word, such as a stem and a longer term, only the longest is returned.
        """
        hits = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        terms_by_start, exception_end = {}, -1
        for start, is_term, end, term in sorted(
            (pos + 1 - length, bool(term), pos, term) for pos, (length, term) in hits
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                terms_by_start[start] = term
        return list(terms_by_start.items())

    def densities(self, normalized_text: str) -> dict[str, float]:
        """Return each matched term's count divided by the square root of the smoothed word count.

        Noise from chance matches scales with the square root, and dividing by the word count itself would let padding
        hide any abuse.
        """
        scale = math.sqrt(normalized_text.count(" ") - 1 + _LENGTH_OFFSET)
        return {
            term: count / scale
            for term, count in Counter(
                term for _, term in self.matches(normalized_text)
            ).items()
        }

    def judge(self, text: str | None) -> tuple[float, list[str]]:
        """Return the probability that a text is toxic, and the matched terms."""
        densities = self.densities(self.fold(text))
        log_odds = self.bias + sum(
            self.weights[term] * density for term, density in densities.items()
        )
        return (1 + math.tanh(log_odds / 2)) / 2, sorted(densities)
