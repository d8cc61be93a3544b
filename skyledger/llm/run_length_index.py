"""Run-length index (r-index) that a task builds over one shard of passages (Gagie, Navarro and Prezza, 2018).

The index stores the runs of the Burrows-Wheeler transform (BWT) and suffix array samples at both ends of each run.
The full suffix array is discarded after sampling.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from skyledger.llm.texts import TextBatch

# End-of-text sentinels for indexed and streamed texts. They differ so that no match extends past the end of a text.
_INDEXED_END, _STREAMED_END = 256, 257
_SYMBOL_BITS = 9
# Positions per lane. Streamed texts are split into lanes that are processed together with vectorised operations.
_LANE_LENGTH = 512
# Number of symbols compared first, since most comparisons find a mismatch within this prefix.
_PREFIX_CHECK_LENGTH = 16
_COMPARISONS_PER_BATCH = 16384


class RunLengthIndex:
    """Index over a batch of texts that computes match lengths up to ``depth`` bytes. Matches never cross texts.

    Runs are sorted by symbol, then by row. In that order, the LF mapping (one step back in the text) maps their rows
    to consecutive rows, and ``lands[run]`` is the LF mapping of the run's first row.
    """

    def __init__(self, texts: TextBatch, depth: int):
        self.texts, self.depth = texts, depth
        symbols = _to_symbols(texts, _INDEXED_END)
        self.n_rows = len(symbols)
        self.ahead = _sliding_windows(symbols, depth, _INDEXED_END)

        suffix_array = build_suffix_array(symbols)
        prev_positions = (suffix_array - 1) % max(self.n_rows, 1)
        bwt = symbols[prev_positions]
        starts = np.flatnonzero(flag_run_starts(bwt) | (bwt == _INDEXED_END))
        symbol_order = np.argsort(bwt[starts], kind="stable")
        lengths = np.diff(starts, append=self.n_rows)[symbol_order]
        starts = starts[symbol_order]
        self.keys = bwt[starts].astype(np.int64) * self.n_rows + starts
        self.lands = lengths_to_offsets(lengths)
        self.first = prev_positions[starts]
        self.last = prev_positions[starts + lengths - 1]
        # Each sentinel forms its own run. No suffix follows the last one, so take their order from the suffix array.
        self.first[-len(texts) :] = self.last[-len(texts) :] = suffix_array[
            -len(texts) :
        ]

    def matching_statistics(self, texts: TextBatch) -> np.ndarray:
        """Return the length of the longest indexed match starting at each byte of ``texts``, capped at ``depth``.

        Texts are streamed from right to left. If the next symbol equals that of the current run, an LF step extends the
        match by one. Otherwise, the match restarts from the better of the two nearest runs of that symbol, compared at
        their sampled text positions (Boucher et al., "PHONI", 2021).
        """
        if not self.n_rows:
            return np.zeros(len(texts.data), np.int64)
        symbols = _to_symbols(texts, _STREAMED_END)
        windows = _sliding_windows(symbols, self.depth, _STREAMED_END)
        lane_ends, lane_lengths = _split_into_lanes(texts, self.depth)
        row, current_length = np.zeros((2, len(lane_ends)), np.int64)
        match_lengths = np.zeros(len(symbols), np.int64)

        for step in range(lane_lengths.max(initial=0)):
            n_lanes = np.count_nonzero(lane_lengths > step)
            positions = lane_ends[:n_lanes] - 1 - step
            key = symbols[positions] * np.int64(self.n_rows) + row[:n_lanes]
            run = np.maximum(np.searchsorted(self.keys, key, side="right") - 1, 0)
            run_offset = key - self.keys[run]
            row = self.lands[run] + run_offset
            current_length = np.minimum(current_length[:n_lanes] + 1, self.depth)

            mismatched = np.flatnonzero((run_offset < 0) | (row >= self.lands[run + 1]))
            prev_run = run[mismatched]
            next_run = np.minimum(
                prev_run + (run_offset[mismatched] >= 0), len(self.keys) - 1
            )
            prev_lcp = self._common_prefix(
                self.last[prev_run], windows, positions[mismatched]
            )
            next_lcp = self._common_prefix(
                self.first[next_run], windows, positions[mismatched]
            )
            row[mismatched] = np.where(
                prev_lcp >= next_lcp, self.lands[prev_run + 1] - 1, self.lands[next_run]
            )
            current_length[mismatched] = np.maximum(prev_lcp, next_lcp)
            np.maximum.at(match_lengths, positions, current_length)
        return match_lengths[symbols != _STREAMED_END]

    def repeats(self) -> np.ndarray:
        """Flag each indexed byte that starts a ``depth``-byte substring with an earlier occurrence.

        In suffix order, the predecessor of a run's first sample is the previous run's last sample. Unsampled positions
        to its left use that predecessor shifted by the same distance, with a correspondingly longer common prefix.
        This links identical substrings into chains, whose roots are found by pointer jumping.
        """
        run_by_position = np.full(self.n_rows, -1, np.int32)
        run_by_position[self.first] = np.arange(len(self.first))
        samples = np.flatnonzero(run_by_position >= 0)
        symbols = _to_symbols(self.texts, _STREAMED_END)
        predecessors = self.last[run_by_position[samples] - 1]
        windows = _sliding_windows(symbols, self.depth, _STREAMED_END)
        batches = (
            slice(i, i + _COMPARISONS_PER_BATCH)
            for i in range(0, len(samples) + 1, _COMPARISONS_PER_BATCH)
        )
        lcp = np.concatenate(
            [
                self._common_prefix(predecessors[batch], windows, samples[batch])
                for batch in batches
            ]
        )
        sample_gaps = np.diff(samples, prepend=-1)
        n_linked = np.maximum(sample_gaps + lcp - self.depth, 0)

        linked_positions = concat_ranges(samples - sample_gaps + 1, n_linked)
        parent = np.arange(self.n_rows)
        parent[linked_positions] += np.repeat(predecessors - samples, n_linked)
        active = linked_positions
        while len(active := active[parent[parent[active]] != parent[active]]):
            parent[active] = parent[parent[active]]
        earliest = np.arange(self.n_rows)
        np.minimum.at(earliest, parent[linked_positions], linked_positions)
        return (earliest[parent] < np.arange(self.n_rows))[symbols != _STREAMED_END]

    def _common_prefix(
        self, index_pos: np.ndarray, query_windows: np.ndarray, query_pos: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) lengths of paired index and query positions, capped at ``depth``."""
        lengths = _common_prefix_lengths(
            self.ahead[index_pos, :_PREFIX_CHECK_LENGTH],
            query_windows[query_pos, :_PREFIX_CHECK_LENGTH],
        )
        unresolved = np.flatnonzero(lengths == _PREFIX_CHECK_LENGTH)
        lengths[unresolved] = _common_prefix_lengths(
            self.ahead[index_pos[unresolved]], query_windows[query_pos[unresolved]]
        )
        return lengths


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    n = len(symbols)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.pad(symbols + 1, (0, prefix_length))
    key = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        key = key << _SYMBOL_BITS | padded[shift : shift + n]

    suffix_array = np.arange(n)
    rows = np.arange(n)
    rank = np.zeros(n + 1, np.int32)
    while len(rows):
        order = np.argsort(key)
        suffix_array[rows] = tied = suffix_array[rows][order]
        is_run_start = flag_run_starts(key[order])
        rank[tied] = np.maximum.accumulate(rows * is_run_start) + 1
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, tied = rows[is_tied], tied[is_tied]
        key = rank[tied] * np.int64(n + 1) + rank[np.minimum(tied + prefix_length, n)]
        prefix_length *= 2
    return suffix_array


def _to_symbols(texts: TextBatch, sentinel: int) -> np.ndarray:
    return np.insert(texts.data.astype(np.uint16), texts.offsets[1:], sentinel)


def _sliding_windows(symbols: np.ndarray, depth: int, sentinel: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the ``depth`` symbols starting at position ``i``."""
    return sliding_window_view(
        np.pad(symbols, (0, depth), constant_values=sentinel), depth
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_mismatch = np.ones((len(left), left.shape[1] + 1), bool)
    is_mismatch[:, :-1] = left != right
    return is_mismatch.argmax(axis=1)


def _split_into_lanes(texts: TextBatch, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's end offset in the symbol array and its length, longest first. Lanes overlap by ``depth - 1``."""
    n_lanes = np.maximum(texts.lengths - depth, 0) // _LANE_LENGTH + 1
    rows = lengths_to_run_ids(n_lanes)
    starts = _LANE_LENGTH * concat_ranges(0, n_lanes)
    lengths = np.minimum(texts.lengths[rows] - starts, _LANE_LENGTH + depth - 1)
    order = np.argsort(-lengths)
    return (texts.offsets[rows] + rows + starts + lengths)[order], lengths[order]
