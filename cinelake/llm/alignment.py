"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from collections.abc import Iterator, Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, 1

_CELLS_PER_ROW = 1 << 16


def _pad_sequences(sequences: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    matrix = np.full(
        (len(sequences), max(1, *map(len, sequences))), pad_value, np.int64
    )
    for row, sequence in zip(matrix, sequences):
        row[: len(sequence)] = sequence
    return matrix


def _align_batch(
    items: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Fill all scoring matrices row by row. Horizontal gaps use a running maximum to avoid a per-cell Python loop."""
    padded_items = _pad_sequences(items, -1)
    padded_passages = _pad_sequences(passages, -2)
    gap_penalties = GAP * np.arange(padded_passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(gap_penalties)), np.int32)
    best_scores = row.copy()
    for words in padded_items.T:
        diagonal = row[:, :-1] + np.where(
            padded_passages == words[:, None], np.int32(MATCH), np.int32(MISMATCH)
        )
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] - GAP), 0)
        row = np.maximum.accumulate(row + gap_penalties, axis=1) - gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return best_scores.max(axis=1), best_scores.argmax(axis=1)


def _batch_by_length(lengths: np.ndarray) -> Iterator[list[int]]:
    batch = []
    for pair_index in np.argsort(lengths).tolist():
        if batch and (len(batch) + 1) * lengths[pair_index] > _CELLS_PER_ROW:
            yield batch
            batch = []
        batch.append(pair_index)
    if batch:
        yield batch


def align(
    items: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score and its end offset in the passage for each pair of word hash arrays."""
    scores, ends = np.zeros((2, len(items)), np.int32)
    for batch in _batch_by_length(np.array([len(passage) for passage in passages])):
        scores[batch], ends[batch] = _align_batch(
            [items[i] for i in batch], [passages[i] for i in batch]
        )
    return scores, ends
