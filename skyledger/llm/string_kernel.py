"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Word similarity is based on shared three-byte subsequences, which need not be contiguous. Every byte skipped
inside a subsequence multiplies its weight by ``DECAY``. As in lambda pruning (Seewald and Kleedorfer, 2007),
subsequences that skip more than ``MAX_GAP`` bytes are dropped, which makes the cost linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import combinations

import numpy as np

from skyledger.llm.texts import TextBatch

DECAY = 0.9
MAX_GAP = 3
# Exponent applied to the cosine similarity, so that only close variants of a word score highly.
SHARPNESS = 6
_SUBSEQUENCES_PER_BATCH = 1 << 16
_ROWS_PER_BATCH = 512


class LandmarkKernel:
    """String kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: TextBatch):
        self.landmarks = landmarks

    def __reduce__(self) -> tuple:
        """Pickle only the landmarks; each task rebuilds its own lookup tables."""
        return LandmarkKernel, (self.landmarks,)

    @cached_property
    def _features(self) -> tuple[np.ndarray, np.ndarray]:
        """A subsequence-to-row lookup, and a weight table with one L2-normalised column per landmark."""
        batches = list(_iter_subsequences(self.landmarks))
        unique_codes = np.unique(
            np.concatenate([[0], *(codes.ravel() for _, codes, _ in batches)])
        )
        code_to_row = np.zeros(1 << 24, np.int32)
        code_to_row[unique_codes] = np.arange(1, len(unique_codes) + 1)
        table = np.zeros((len(unique_codes) + 1, len(self.landmarks)), np.float32)
        for word_ids, codes, weights in batches:
            np.add.at(
                table,
                (code_to_row[codes], word_ids[:, None]),
                weights / _compute_norms(codes, weights)[:, None],
            )
        return code_to_row, table

    def blocks(self, words: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices and their kernel values against each landmark. Empty words are skipped."""
        code_to_row, table = self._features
        for word_ids, codes, weights in _iter_subsequences(words):
            rows, step = code_to_row[codes], _ROWS_PER_BATCH // len(weights) + 1
            products = [
                weights @ table.take(rows[start : start + step], axis=0)
                for start in range(0, len(rows), step)
            ]
            cosines = np.vstack(products) / _compute_norms(codes, weights)[:, None]
            yield word_ids, reduce(np.multiply, [cosines] * SHARPNESS)

    def matrix(self, words: TextBatch) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for word_ids, block in self.blocks(words):
            values[word_ids] = block
        return values


def _iter_subsequences(
    words: TextBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence codes (one row per word) and column weights for batches of equal-length words.

    Each word is padded with a space on both sides, so that word boundaries contribute to the kernel.
    """
    lengths = words.lengths
    for length in np.unique(lengths[lengths > 0]):
        deltas = list(combinations(range(1, MAX_GAP + 3), 2))
        positions = np.array(
            [
                (i, i + a, i + b)
                for i in range(length)
                for a, b in deltas
                if i + b < length + 2
            ]
        ).T
        weights = (DECAY ** (positions[2] - positions[0] - 2)).astype(np.float32)
        word_ids = np.flatnonzero(lengths == length)
        batch_size = _SUBSEQUENCES_PER_BATCH // len(weights) + 1
        for batch_ids in np.split(
            word_ids, range(batch_size, len(word_ids), batch_size)
        ):
            padded = np.full((len(batch_ids), length + 2), ord(" "), np.int32)
            padded[:, 1:-1] = words.data[
                words.offsets[batch_ids, None] + np.arange(length)
            ]
            first, second, third = (
                padded.take(position, axis=1) for position in positions
            )
            yield batch_ids, first << 16 | second << 8 | third, weights


def _compute_norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing the weights of repeated subsequences first."""
    unique_weights, weight_ids = np.unique(weights, return_inverse=True)
    sorted_keys = np.sort(codes << 4 | weight_ids.astype(np.int32), axis=1)
    is_run_start = np.ones(sorted_keys.shape, bool)
    is_run_start[:, 1:] = sorted_keys[:, 1:] >> 4 != sorted_keys[:, :-1] >> 4
    starts = np.flatnonzero(is_run_start)
    sums = np.add.reduceat(unique_weights[sorted_keys.ravel() & 15], starts)
    return np.sqrt(np.bincount(starts // len(weights), sums**2), dtype=np.float32)
