"""Run-length encoded Burrows-Wheeler transform (BWT) index and matching statistics for one shard of text.

The BWT of repetitive text has few runs of equal symbols. The index samples the suffix array only at run boundaries.
This is sufficient because, within a run, the match length is that of the previous text position minus one (Gagie,
Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs bounded space").
"""

from collections.abc import Sequence

import numpy as np

_WORD_BYTES = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Symbols must be positive.

    Each pass builds its sort key from as many ranks of the previous pass as fit in 64 bits alongside the position.
    """
    length = len(symbols)
    positions = np.arange(length, dtype=np.uint64)
    position_bits = length.bit_length()
    ranks = symbols.astype(np.uint64)
    max_rank = int(symbols.max())
    prefix_length = 1
    while True:
        rank_bits = max_rank.bit_length()
        ranks_per_key = max(2, (64 - position_bits) // rank_bits)
        keys = ranks.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(length - shift, 0)] |= ranks[shift:]
        if ranks_per_key * rank_bits + position_bits <= 64:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_ranks = np.cumsum(
            np.append(True, keys[1:] != keys[:-1]), dtype=np.uint64
        )
        max_rank = int(sorted_ranks[-1])
        prefix_length = prefix_length * ranks_per_key
        if max_rank == length:
            return order
        ranks[order] = sorted_ranks


class RunLengthIndex:
    """Run-length BWT index over byte strings. Each gets a unique terminator so matches cannot cross string boundaries.

    Attributes:
        starts: Start offset of each string in the indexed text.
        run_symbols, run_lengths: The run-length encoded BWT. Bytes map to their value plus 1; terminators start at 257.
        first_samples, last_samples: Suffix array samples at the first and last position of each run.
    """

    def __init__(self, strings: Sequence[bytes]):
        self._text = b"\0".join(strings) + bytes(1 + _WORD_BYTES)
        self._terminators = np.cumsum([len(string) + 1 for string in strings]) - 1
        self.starts = np.append(0, self._terminators[:-1] + 1)

        symbols = (
            np.frombuffer(self._text, np.uint8)[:-_WORD_BYTES].astype(np.int32) + 1
        )
        symbols[self._terminators] = 257 + np.arange(len(strings))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        run_starts = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        self.run_symbols = bwt[run_starts]
        self.run_lengths = np.diff(run_starts, append=len(bwt))
        self.first_samples, self.last_samples = (
            suffixes[run_starts],
            suffixes[run_starts + self.run_lengths - 1],
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of offsets, comparing eight bytes at a time."""
        words = np.ndarray(
            len(self._text) - _WORD_BYTES, "<u8", self._text, strides=1
        ).copy()
        ends = np.repeat(self._terminators, self._terminators - self.starts + 1)
        max_lengths = np.minimum(ends[left] - left, ends[right] - right)
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            offset += _WORD_BYTES
            active = active[diff_bits == 0]
            active = active[max_lengths[active] > offset]
        return np.minimum(lengths, max_lengths)

    def matching_statistics(self) -> np.ndarray:
        """Return each position's LCP lengths with the lexicographically previous and next suffixes.

        The larger of the two is the length of the longest substring at that position that also occurs elsewhere.
        """
        predecessors = self.last_samples[:-1]
        successors = self.first_samples[1:]
        lengths = self._common_lengths(predecessors, successors)
        positions = np.arange(self.run_lengths.sum())
        match_ends = np.tile(positions, (2, 1))
        match_ends[0, successors] += lengths
        match_ends[1, predecessors] += lengths
        return np.maximum.accumulate(match_ends, axis=1) - positions
