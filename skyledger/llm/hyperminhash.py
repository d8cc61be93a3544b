"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

The leading bits of a hash select a bucket. Each bucket's register encodes its minimum hash as a compact float: the
leading-zero count plus one, followed by the bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

import numpy as np

from skyledger.llm.arrays import splitmix64

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 1 << BUCKET_BITS
_VALUE_BITS = 52
# Expected collisions are summed over cells of register values that share a leading-zero count and two mantissa bits.
_CELL_EDGES = np.append(np.outer(2.0 ** np.arange(-32, 0), [1, 1.25, 1.5, 1.75]), 1)
_REGISTERS_PER_CELL = 1 << MANTISSA_BITS - 2
_PAIRS_PER_BATCH = 2048


def sketch(hashes: np.ndarray, row_ids: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute the registers for ``n_rows`` sets, where ``row_ids`` assigns each hash to a set."""
    minima = np.full(n_rows * N_BUCKETS, np.inf)
    buckets = row_ids * N_BUCKETS + (hashes >> 64 - BUCKET_BITS).view(np.int64)
    np.minimum.at(
        minima, buckets, (hashes & (1 << _VALUE_BITS) - 1 | 1) / 2.0**_VALUE_BITS
    )
    filled = np.flatnonzero(minima < 1)
    fraction, exponent = np.frexp(minima[filled])
    registers = np.zeros(len(minima), "<u2")
    registers[filled] = (1 - exponent) << MANTISSA_BITS | np.ldexp(
        2 * fraction - 1, MANTISSA_BITS
    ).astype(np.int32)
    return registers.reshape(n_rows, N_BUCKETS)


def choose_band_shape(threshold: float, max_miss_rate: float) -> tuple[int, int]:
    """Choose the widest, then fewest, LSH bands with a false negative rate <= ``max_miss_rate`` at ``threshold``."""
    for width in range(N_BUCKETS, 0, -1):
        for n_bands in range(1, N_BUCKETS // width + 1):
            if (1 - threshold**width) ** n_bands <= max_miss_rate:
                return n_bands, width
    raise ValueError(
        f"{N_BUCKETS} registers cannot find a similarity of {threshold} that reliably"
    )


def compute_band_keys(registers: np.ndarray, n_bands: int, width: int) -> np.ndarray:
    """Hash each LSH band of registers. The sketched sets must be non-empty.

    Sketches are densified (Shrivastava, 2017): each empty bucket copies the first non-empty bucket in its own random
    probe sequence. Otherwise, all small sets would collide on their empty bands.
    """
    tagged = registers.astype(np.int64) * N_BUCKETS + np.arange(N_BUCKETS)
    values = tagged[:, : n_bands * width].copy()
    rows, buckets = np.nonzero(values < N_BUCKETS)
    attempt = 0
    while len(rows):
        probe_buckets = (
            splitmix64(np.arange(N_BUCKETS) + attempt * N_BUCKETS) % N_BUCKETS
        ).view(np.int64)
        values[rows, buckets] = probed = tagged[rows, probe_buckets[buckets]]
        rows = rows[probed < N_BUCKETS]
        buckets = buckets[probed < N_BUCKETS]
        attempt = attempt + 1
    bucket_hashes = splitmix64(values * N_BUCKETS + np.arange(n_bands * width))
    return bucket_hashes.reshape(-1, n_bands, width).sum(axis=2).view(np.int64)


class Sketches:
    """Sketches of non-empty sets, with precomputed statistics for bulk similarity estimation."""

    def __init__(self, registers: np.ndarray):
        self.registers = registers
        self.empty = (registers == 0).astype(np.float32)
        tail_probs = np.exp(
            np.outer(
                estimate_cardinalities(registers), np.log1p(-_CELL_EDGES / N_BUCKETS)
            )
        )
        self.cell_odds = tail_probs[:, :-1] - tail_probs[:, 1:]

    def jaccard(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated Jaccard similarity and the number of buckets used for every left-right pair of rows.

        Registers have limited precision, so distinct minima can collide. The expected number of collisions between
        two unrelated sets of these cardinalities is subtracted from the match count.
        """
        others = self.registers[right]
        step = _PAIRS_PER_BATCH // len(right) + 1
        n_equal = np.vstack(
            [
                np.bitwise_count(
                    (self.registers[left[start : start + step], None] == others).view(
                        np.uint64
                    )
                ).sum(axis=2)
                for start in range(0, len(left), step)
            ]
        )
        n_empty = self.empty[left] @ self.empty[right].T
        expected_collisions = (
            self.cell_odds[left]
            @ self.cell_odds[right].T
            * (N_BUCKETS / _REGISTERS_PER_CELL)
        )
        return (n_equal - n_empty - expected_collisions) / (
            N_BUCKETS - n_empty
        ), N_BUCKETS - n_empty


def estimate_cardinalities(registers: np.ndarray) -> np.ndarray:
    """Return each set's maximum-likelihood cardinality: its non-empty bucket count over its mean bucket minimum."""
    ranks, mantissas = np.divmod(registers.astype(np.int32), 1 << MANTISSA_BITS)
    minima = np.ldexp(1 + mantissas / (1 << MANTISSA_BITS), -ranks)
    return np.count_nonzero(registers, axis=1) / minima.mean(axis=1)
