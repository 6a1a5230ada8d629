"""Text normalization and rolling hashes over arrays of Unicode code points."""

import re
import unicodedata
from collections.abc import Iterator

import numpy as np

SPACE = ord(" ")
BLOCK_CHARS = 1 << 17

# Covers the first two Unicode planes. Higher planes hold ideographs and have no case, spaces or punctuation.
TABLE_SIZE = 0x20000

_WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]")
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def build_translation_table(categories: str) -> np.ndarray:
    """Map each code point to lowercase if its major Unicode category is in ``categories``, otherwise to a space."""
    characters = map(chr, range(TABLE_SIZE))
    mapped = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(mapped, np.uint32, TABLE_SIZE)


def normalize_code_points(text: str, table: np.ndarray) -> np.ndarray:
    """Translate the text's code points using ``table``, leaving one space before, between and after the words."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    code_points = np.where(
        code_points < TABLE_SIZE, table.take(code_points, mode="clip"), code_points
    )
    is_space = code_points == SPACE
    return np.concatenate(
        [code_points[:1], code_points[1:][~(is_space[1:] & is_space[:-1])]]
    )


def blocks(text: str | None, whole_words: bool = False) -> Iterator[str]:
    """Split text into blocks at whitespace, to limit the size of the arrays built from long texts.

    If a full block contains no whitespace, it is split mid-word unless ``whole_words`` is set.
    """
    start = 0
    while text and start < len(text):
        max_end = len(text) if whole_words else start + 2 * BLOCK_CHARS
        separator = _WHITE_SPACE.search(text, start + BLOCK_CHARS, max_end)
        end = separator.end() if separator else max_end
        yield text[start:end]
        start = end


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(32))


class RollingHasher:
    """Hashes any number of slices of a sequence from one prefix sum array. Equal slices get equal hashes."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) > len(self._powers):
            self._powers = np.full(2 * len(values), _HASH_BASE, np.uint64).cumprod()
            self._inverses = np.full(
                2 * len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return prefix_sums

    def between(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each (start, end) pair."""
        prefix_sums = self._sums(values)
        return mix_bits(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
        )

    def sliding(self, values: np.ndarray, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` values."""
        prefix_sums = self._sums(values)
        num_windows = max(len(values) - window_size + 1, 0)
        return mix_bits(
            (prefix_sums[window_size:] - prefix_sums[:num_windows])
            * self._inverses[:num_windows]
        )
