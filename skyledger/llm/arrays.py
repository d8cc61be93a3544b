"""NumPy idioms that the operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flag_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before it in any key."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def iter_batch_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``budget`` plus their last element."""
    cuts = np.flatnonzero(flag_run_starts(lengths_to_offsets(weights)[:-1] // budget))
    return (
        slice(start, end) for start, end in pairwise([*cuts.tolist(), len(weights)])
    )


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the wanted values that are among the sorted ``keys``, and their first places there."""
    places = np.searchsorted(keys, wanted)
    found = (
        np.flatnonzero(keys.take(places, mode="clip") == wanted)
        if len(keys)
        else places[:0]
    )
    return found, places[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one (a step of the SplitMix64 generator)."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def hash_ngrams(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive bytes. Each pass joins two grams into one up to twice as long."""
    constants = splitmix64(np.arange(320) + 320 * seed)
    hashes = constants[:256].take(data)
    factors = iter(constants[256:] | 1)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * next(factors) + hashes[step:]
        covered += step
    return hashes


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive hashes, the index of the first one whose upper half is smallest."""
    least = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & 0xFFFFFFFF).view(np.int64)


class HashIndex:
    """An inverted index from 64-bit hashes to the entries that have them, fronted by a filter for the many misses."""

    def __init__(self, hashes: np.ndarray):
        self.entries = np.argsort(hashes, kind="stable")
        self.keys, self.starts, self.counts = np.unique(
            hashes[self.entries], return_index=True, return_counts=True
        )
        n_bits = min(len(self.keys).bit_length() + 6, 25)
        self.shift = 64 - n_bits
        self.filter = np.zeros(1 << n_bits, bool)
        self.filter[self.keys >> self.shift] = True

    def hits(
        self, hashes: np.ndarray, at_once: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of an index into ``hashes`` and an entry with that hash, about ``at_once`` at a time."""
        likely = np.flatnonzero(self.filter.take((hashes >> self.shift).view(np.int64)))
        found, keys = find_sorted(self.keys, hashes[likely])
        places = likely[found]
        starts = self.starts[keys]
        counts = self.counts[keys]
        for part in iter_batch_slices(counts, at_once):
            yield np.repeat(places[part], counts[part]), self.entries[
                concat_ranges(starts[part], counts[part])
            ]
