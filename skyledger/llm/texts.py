"""Text columns backed by a single NumPy buffer, and helpers for running per-document operators on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from skyledger.llm.execution import limit_arrow_batch_size

# Bytes of text processed at a time, which keeps per-byte arrays small.
SLICE_BYTES = 1 << 19


class WordSpans(NamedTuple):
    """Start and end positions of words in a buffer. The words of text ``i`` begin at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Texts in one contiguous buffer: text ``i`` is the bytes ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a batch from an Arrow string or binary column, treating nulls as empty."""
        array = column.cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """Each text's length in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def slices(self, n_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, TextBatch]]:
        """Yield ``(byte offset, slice)`` pairs of about ``n_bytes`` each, without splitting any text."""
        for rows in iter_batch_slices(self.lengths, n_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield offsets[0], TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def distinct(self) -> tuple[TextBatch, np.ndarray]:
        """Return the distinct texts in order of first appearance, and each input text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBatch.of(encoded.dictionary), encoded.indices.to_numpy()

    def lowered(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(
            self.data | (self.data - ord("A") < 26).view(np.uint8) << 5, self.offsets
        )

    def words(self, mask: np.ndarray | None = None) -> WordSpans:
        """Split each text into maximal runs of bytes selected by ``mask`` (default: all but ASCII whitespace)."""
        mask = ~is_space(self.data) if mask is None else mask
        continues_word = np.zeros(len(mask) + 1, bool)
        continues_word[1:-1] = mask[1:] & mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_word[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = words.ends - words.starts
        n_chunks = (lengths + 7) >> 3
        offsets = 8 * concat_ranges(0, n_chunks)
        remaining = np.repeat(lengths, n_chunks) - offsets
        chunks = windows[np.repeat(words.starts, n_chunks) + offsets] << (
            8 * np.maximum(8 - remaining, 0)
        ).view(np.uint64)
        return np.add.reduceat(
            splitmix64(chunks ^ splitmix64(remaining)),
            lengths_to_offsets(n_chunks)[:-1],
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or part of a non-ASCII character."""
    return ((data | 32) - ord("a") < 26) | (data >= 128)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII digits."""
    return data - ord("0") < 10


def with_text_features(
    docs: DataFrame,
    text: Column | str,
    schema: str,
    feature_fn: Callable[[TextBatch], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``feature_fn`` to each slice of texts, without a shuffle.

    Only the text is sent to Python workers. Input columns with the same names are replaced; all others pass through.
    """
    limit_arrow_batch_size(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def process_slice(texts: TextBatch) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(feature_fn(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_slice(texts)
                for _, texts in TextBatch.of(column).slices(slice_bytes)
            ]
        )

    result = F.arrow_udf(process_batch, struct_type)(
        (F.col(text) if isinstance(text, str) else text).cast("binary")
    )
    # Wrap the UDF in a generator so it is evaluated only once, even if a downstream filter uses its result.
    return docs.drop(*struct_type.names).select("*", F.inline(F.array(result)))


def text_version_hash(text: Column | str) -> Column:
    """Return a hash that distinguishes rows with the same id but different texts."""
    return F.hash(text)
