"""Benchmark decontamination by approximate string matching (Navarro and Baeza-Yates, 1999; Myers, 1999).

An item that may differ by ``e`` edits is split into ``e + 1`` pieces, so any occurrence matches at least one exactly.
Pieces are looked up by hash at every byte offset of every text. By the same pigeonhole argument, some run of ``j``
pieces around an exact match has fewer than ``j`` edits. Such a run fits in a machine word, so all hits are first
filtered with a vectorised bit-parallel edit distance, and only the few that pass are verified against the full item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    HashIndex,
    flag_run_starts,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from skyledger.llm.texts import TextBatch, with_text_features, is_space
from skyledger.workspace import stage

# Maximum benchmark text collected and sent to the tasks per pass. Larger benchmarks take extra passes over the corpus.
PASS_BYTES = 8 << 20
_WORD_BITS = 64
# Maximum length of the piece prefix used as the lookup key.
_KEY_BYTES = 16
_HITS_PER_BATCH = 8192
_SLICE_BYTES = 1 << 20

Bits = TypeVar("Bits", int, np.ndarray)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    min_bytes: int = 20,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``benchmark_items`` column listing the items that approximately match within the text, without a shuffle.

    Both sides are compared as UTF-8 bytes, with A-Z lowercased and whitespace runs collapsed to one space. An item
    of ``n`` bytes may differ by ``floor(error_rate * n)`` insertions, deletions and substitutions. Each match has the
    ``item_id``, the minimum ``distance``, and the span ``byte_start`` to ``byte_end`` (exclusive) in the original text.
    Ties between spans are broken by earliest end, then by shortest length.

    Null items and items under ``min_bytes`` (too short to indicate contamination) are ignored. Null and empty texts
    never match. Items are deduplicated, and duplicate documents get identical results. An empty benchmark matches
    nothing, empty input produces empty output, and an existing ``benchmark_items`` column is overwritten.
    """
    if not 0 <= error_rate < 1 or min_bytes < 1:
        raise ValueError("error_rate must be from 0 to below 1, and min_bytes positive")
    items_df = benchmark.select(
        F.col(item_id_col).alias("id"),
        F.col(item_text_col).cast("binary").alias("text"),
    )
    items_df = items_df.dropna(subset="text").distinct()
    n_passes = (
        items_df.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    ) // PASS_BYTES + 1
    matches_type = f"array<struct<item_id {dict(items_df.dtypes)['id']}, distance int, byte_start long, byte_end long>>"

    df = docs.drop("benchmark_items").select(F.struct("*").alias("row"))
    for pass_index in range(n_passes):
        pass_items = items_df.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_passes)) == pass_index
        ).toArrow()
        matcher = _BenchmarkMatcher(
            pass_items["id"].to_pylist(),
            TextBatch.of(pass_items["text"]),
            error_rate,
            min_bytes,
        )
        df = stage(df) if pass_index else df
        df = with_text_features(
            df,
            f"row.{text_col}",
            f"found_{pass_index} {matches_type}",
            matcher,
            _SLICE_BYTES,
        )
    return df.select(
        "row.*", F.sort_array(F.concat(*df.columns[1:])).alias("benchmark_items")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_items`, preserving all input columns regardless of name."""
    nested_df = docs.select(F.struct("*").alias("doc"))
    annotated_df = find_benchmark_items(
        nested_df, benchmark, text_col=f"doc.{text_col}", **options
    )
    return annotated_df.filter("size(benchmark_items) = 0").select("doc.*")


class _BenchmarkMatcher:
    """Matcher for a batch of benchmark items. Indexes their pieces by key length and maps each piece to its run."""

    def __init__(self, ids: list, items: TextBatch, error_rate: float, min_bytes: int):
        self.ids, (self.items, _) = ids, _normalise_texts(items)
        lengths = self.items.lengths
        self.budgets = (lengths * error_rate + 1e-9).astype(np.int64)
        n_pieces = (self.budgets + 1) * (lengths >= min_bytes)
        self.item_of = lengths_to_run_ids(n_pieces)
        piece_index = concat_ranges(0, n_pieces)
        item_length, n_pieces = lengths[self.item_of], n_pieces[self.item_of]

        def get_piece_start(piece: np.ndarray) -> np.ndarray:
            return self.items.offsets[self.item_of] + piece * item_length // n_pieces

        n_runs = -(
            -n_pieces // np.maximum(_WORD_BITS // -(-item_length // n_pieces), 1)
        )
        run_index = piece_index * n_runs // n_pieces
        start_piece = -(-run_index * n_pieces // n_runs)
        end_piece = -(-(run_index + 1) * n_pieces // n_runs)
        self.piece_start = get_piece_start(piece_index)
        self.run_start = get_piece_start(start_piece)
        self.run_budget = end_piece - start_piece - 1
        self.run_length = np.minimum(
            get_piece_start(end_piece) - self.run_start, _WORD_BITS
        )

        key_lengths = np.minimum(item_length // n_pieces, _KEY_BYTES)
        self.indexes = []
        for key_length in np.unique(key_lengths).tolist():
            pieces = np.flatnonzero(key_lengths == key_length)
            keys = hash_ngrams(self.items.data, key_length)[self.piece_start[pieces]]
            self.indexes.append((key_length, pieces, HashIndex(keys)))

    def __call__(self, raw_texts: TextBatch) -> list[list[list[tuple]]]:
        texts, keep_mask = _normalise_texts(raw_texts)
        best_matches = {}
        for row, item, start, end in _merge_overlapping_spans(
            self._stretches(texts)
        ).T.tolist():
            distance, end_offset = _find_best_match(
                self._item(item), texts.data[start:end].tobytes()
            )
            if distance < best_matches.get((row, item), [self.budgets[item] + 1])[0]:
                best_matches[row, item] = distance, start + end_offset

        matches_by_row = [[] for _ in range(len(texts))]
        raw_positions = np.flatnonzero(keep_mask)
        for (row, item), (distance, end) in best_matches.items():
            pattern = self._item(item)[::-1]
            window = texts.data[
                max(end - len(pattern) - distance, texts.offsets[row]) : end
            ]
            span = (
                raw_positions[
                    [
                        end - _find_best_match(pattern, window.tobytes()[::-1])[1],
                        end - 1,
                    ]
                ]
                - raw_texts.offsets[row]
            )
            matches_by_row[row].append((self.ids[item], distance, span[0], span[1] + 1))
        return [matches_by_row]

    def _item(self, item: int) -> bytes:
        return self.items.data[
            self.items.offsets[item] : self.items.offsets[item + 1]
        ].tobytes()

    def _stretches(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield candidate spans as (row, item, start, end) columns, around hits whose run is within its edit budget."""
        for key_length, piece_ids, index in self.indexes:
            for positions, entries in index.hits(
                hash_ngrams(texts.data, key_length), _HITS_PER_BATCH
            ):
                pieces = piece_ids[entries]
                within_budget = (
                    self._run_distances(texts, positions, pieces)
                    <= self.run_budget[pieces]
                )
                positions = positions[within_budget]
                pieces = pieces[within_budget]
                rows = texts.rows_at(positions)
                items = self.item_of[pieces]
                shifts = positions - self.piece_start[pieces]
                starts = np.maximum(
                    self.items.offsets[items] + shifts - self.budgets[items],
                    texts.offsets[rows],
                )
                ends = np.minimum(
                    self.items.offsets[items + 1] + shifts + self.budgets[items],
                    texts.offsets[rows + 1],
                )
                yield _merge_overlapping_spans([np.stack([rows, items, starts, ends])])

    def _run_distances(
        self, texts: TextBatch, places: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the edit distance between each hit's run of pieces and the surrounding text."""
        starts, first_hit, hit_run_ids = np.unique(
            self.run_start[pieces], return_index=True, return_inverse=True
        )
        lengths = self.run_length[pieces]
        budgets = self.run_budget[pieces]
        run_ids = lengths_to_run_ids(lengths[first_hit])
        bits = concat_ranges(0, lengths[first_hit])
        masks = np.zeros(256 * len(starts), np.int64)
        np.add.at(
            masks, 256 * run_ids + self.items.data[starts[run_ids] + bits], 1 << bits
        )

        window_starts = (
            places - (self.piece_start[pieces] - self.run_start[pieces]) - budgets
        )
        mask_offsets = 256 * hit_run_ids
        columns = (
            texts.data.take(window_starts + step, mode="clip")
            for step in range((lengths + 2 * budgets).max())
        )
        return reduce(
            np.minimum,
            _iter_myers_distances(
                (masks.take(mask_offsets + column) for column in columns),
                lengths,
                ones=-1,
            ),
        )


def _merge_overlapping_spans(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Sort spans and merge overlaps per (row, item), so no byte is rescanned for an item even in repetitive text."""
    spans = np.hstack([np.zeros((4, 0), np.int64), *parts])
    rows, items, starts, ends = spans[:, np.lexsort(spans[::-1])]
    group_offsets = np.cumsum(flag_run_starts(rows, items)) * (ends.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(ends + group_offsets) - group_offsets
    is_new_span = flag_run_starts(group_offsets) | (
        starts > np.roll(running_max_end, 1)
    )
    return np.stack(
        [
            rows[is_new_span],
            items[is_new_span],
            starts[is_new_span],
            running_max_end[np.roll(is_new_span, -1)],
        ]
    )


def _iter_myers_distances(
    masks: Iterable[Bits], length: Bits, ones: int
) -> Iterator[Bits]:
    """For each byte of a text, yield the minimum edit distance between a pattern and any substring ending there.

    ``masks`` gives the pattern positions that match each text byte. The bit vectors encode the positive and negative
    deltas in the current edit matrix column. They are arbitrary-length Python integers, or arrays holding many
    single-word patterns.
    """
    vert_pos = ones
    vert_neg = 0
    distance = length
    top_bit = length - 1
    for match_mask in masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> top_bit & 1) - (horiz_neg >> top_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & ones
        vert_neg = horiz_pos & diag_zero
        yield distance


def _find_best_match(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and its earliest end offset."""
    masks = [0] * 256
    for position, byte in enumerate(pattern):
        masks[byte] |= 1 << position
    distances = [
        len(pattern),
        *_iter_myers_distances(
            (masks[byte] for byte in text), len(pattern), (1 << len(pattern)) - 1
        ),
    ]
    return min(distances), distances.index(min(distances))


def _normalise_texts(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    """Lowercase, strip and collapse whitespace. Return the normalised texts and a mask of the retained input bytes."""
    keep_mask = ~is_space(texts.data)
    words = texts.words(keep_mask)
    data = np.where(keep_mask, texts.lowered().data, np.uint8(ord(" ")))
    has_next_word = ~np.roll(
        flag_run_starts(lengths_to_run_ids(np.diff(words.offsets))), -1
    )
    keep_mask[words.ends[has_next_word]] = True
    return (
        TextBatch(
            data[keep_mask],
            lengths_to_offsets(words.ends - words.starts + has_next_word)[
                words.offsets
            ],
        ),
        keep_mask,
    )
