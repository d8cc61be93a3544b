"""Bit-sliced integers (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

An integer column is stored as one bitmap per bit of its two's complement representation. The first array axis indexes
these slices, from the least significant bit to the sign bit, and the last indexes rows packed into 64-bit words. Any
intermediate axes hold additional columns, over which all operations are vectorised.
"""

from __future__ import annotations

import numpy as np

# Attributes are split into groups of this size. Each group's subset sums are precomputed and reused across queries.
_ATTRIBUTES_PER_GROUP = 4


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert signed integers to bit slices. The last axis of ``values`` indexes rows."""
    return np.stack(
        [
            pack_bitmaps((values >> bit & 1).astype(bool))
            for bit in range(_required_bit_width(values))
        ]
    )


def add(left: np.ndarray, right: np.ndarray, plus_one: bool = False) -> np.ndarray:
    """Add bit-sliced integers with a ripple-carry adder on whole bitmaps, trimming redundant sign slices."""
    n_bits = max(len(left), len(right)) + 1
    sums = np.empty(
        (n_bits, *np.broadcast_shapes(left.shape[1:], right.shape[1:])), np.uint64
    )
    carry = ~np.uint64(0) if plus_one else np.uint64(0)
    for bit in range(n_bits):
        a = left[min(bit, len(left) - 1)]
        b = right[min(bit, len(right) - 1)]
        propagate = a ^ b
        np.bitwise_xor(propagate, carry, out=sums[bit])
        carry = a & b | propagate & carry
    while len(sums) > 1 and np.array_equal(sums[-1], sums[-2]):
        sums = sums[:-1]
    return sums


def compute_subset_sums(attributes: np.ndarray) -> np.ndarray:
    """Sum every subset of each attribute group, mapping axes (bit, attribute, word) to (bit, group, subset, word)."""
    n_bits, n_attributes, n_words = attributes.shape
    padded = np.pad(
        attributes, [(0, 0), (0, -n_attributes % _ATTRIBUTES_PER_GROUP), (0, 0)]
    )
    groups = padded.reshape(n_bits, -1, _ATTRIBUTES_PER_GROUP, n_words)
    sums = np.zeros_like(groups[:1, :, :1])
    for member in range(_ATTRIBUTES_PER_GROUP):
        sums = _concat_slices(
            sums, add(sums, groups[:, :, member : member + 1]), axis=2
        )
    return sums


def compute_weighted_sums(subset_sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's bit-sliced weighted sum of attributes from the output of :func:`compute_subset_sums`.

    Each bit of the integer weights selects a subset of the attributes, and the subset sums are combined by
    shift-and-add. Missing weights and attributes count as zero, and sums that overflow 64 bits are clamped.
    """
    n_groups = subset_sums.shape[1]
    weights = np.pad(weights, [(0, 0), (0, n_groups * _ATTRIBUTES_PER_GROUP)])[
        :, : n_groups * _ATTRIBUTES_PER_GROUP
    ].reshape(-1, n_groups, _ATTRIBUTES_PER_GROUP)
    total = None
    for bit in reversed(range(_required_bit_width(weights))):
        subset_ids = (weights >> bit & 1) @ (1 << np.arange(_ATTRIBUTES_PER_GROUP)) + (
            np.arange(n_groups) << _ATTRIBUTES_PER_GROUP
        )
        terms = subset_sums.reshape(len(subset_sums), -1, subset_sums.shape[-1]).take(
            subset_ids.T, axis=1
        )
        while (half := terms.shape[1] // 2) > 0:
            terms = _concat_slices(
                add(terms[:, :half], terms[:, half : 2 * half]),
                terms[:, 2 * half :],
                axis=1,
            )
        term = terms[:, 0]
        zero = np.zeros_like(terms[:1, 0])
        total = (
            add(~term, zero, plus_one=True)
            if total is None
            else add(np.concatenate([zero, total]), term)
        )
    return _clamp_to_int64(total)


def select_top_k_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` highest-scoring eligible rows.

    Slices are scanned from the most significant down, and each row is selected, eliminated or still tied. Rows that
    remain tied after the last slice have equal scores, so the row index slices break the tie, lowest index first.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for is_better in [
        ~scores[-1],
        *scores[-2::-1],
        *~to_bit_slices(np.arange(64 * eligible.shape[-1]))[::-1],
    ]:
        candidates = tied & is_better
        exceeds_k = (
            np.bitwise_count(selected | candidates).sum(axis=-1, keepdims=True) > k
        )
        selected = np.where(exceeds_k, selected, selected | candidates)
        tied = np.where(exceeds_k, candidates, tied ^ candidates)
    below_k = np.bitwise_count(selected).sum(axis=-1, keepdims=True) < k
    selected = np.where(below_k, selected | tied, selected)

    queries, words = selected.nonzero()
    indices, bits = np.nonzero(
        selected[queries, words, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return queries[indices], 64 * words[indices] + bits


def decode_scores(
    scores: np.ndarray, queries: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced scores at the given query and row indices to int64."""
    bits = (
        _sign_extend(scores[:, queries, rows // 64], 64)
        >> (rows % 64).astype(np.uint64)
        & 1
    )
    return (bits << np.arange(64, dtype=np.uint64)[:, None]).sum(axis=0).view(np.int64)


def _required_bit_width(values: np.ndarray) -> int:
    return int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1


def _sign_extend(slices: np.ndarray, n_bits: int) -> np.ndarray:
    return slices[np.minimum(np.arange(n_bits), len(slices) - 1)]


def _concat_slices(left: np.ndarray, right: np.ndarray, axis: int) -> np.ndarray:
    n_bits = max(len(left), len(right))
    return (
        np.concatenate(
            [_sign_extend(left, n_bits), _sign_extend(right, n_bits)], axis=axis
        )
        if right.size
        else left
    )


def _clamp_to_int64(slices: np.ndarray) -> np.ndarray:
    if len(slices) <= 64:
        return slices
    sign = slices[-1:]
    overflows = np.bitwise_or.reduce(slices[63:] ^ sign)
    return np.concatenate([slices[:63] & ~overflows | overflows & ~sign, sign])
