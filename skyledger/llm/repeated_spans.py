"""Exact substring deduplication (Lee et al., 2022) using run-length indexes over shards of the corpus.

A *window* is ``min_bytes`` consecutive bytes of a text, and a *passage* is a run of windows with the bytes they cover.
Identical windows must be co-located in one index, while index size must stay independent of corpus size:

1. Compute each window's *seed*, its minimizer (smallest n-gram hash), so identical windows have the same seed. Windows
   whose seed occurs only once are unique and are filtered out, which eliminates most of the text.
2. Group the remaining windows by *family*, a key for the earliest text chunk that contains their seed. A copied span
   is thus shuffled intact to its original, and each family is highly repetitive, which suits a run-length index.
3. Each task indexes the earliest text of its families, streams the rest through that index, and flags long matches.
4. Families too large for one task are split by salting. The windows that remain in each split go through another
   pass, with the hash of the whole window as the seed, until no family needs splitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import (
    flag_run_starts,
    find_sorted,
    hash_ngrams,
    find_minimizers,
    lengths_to_run_ids,
    concat_ranges,
    find_true_runs,
)
from skyledger.llm.execution import ScratchSpace, map_work_units
from skyledger.llm.run_length_index import RunLengthIndex
from skyledger.llm.texts import TextBatch, text_version_hash
from skyledger.operators.skew import lookup_join, get_shuffle_partitions
from skyledger.workspace import stage

# Windows per chunk (``piece``). Texts are chunked so that a long text is distributed across tasks.
PIECE_WINDOWS = 2048
# Approximate number of text bytes processed per index.
SHARD_BYTES = 1 << 20
# Approximate number of seeds that a task holds in memory at once.
BLOCK_SEEDS = 100_000
_SEED_SLICE_BYTES = 1 << 16
# One row per passage. A null text marks a confirmed duplicate, whose entire byte range is to be removed.
_PASSAGE_SCHEMA = "id long, version int, piece int, start long, end long, text binary"
_CORPUS_SORT_KEYS = [
    ("id", "ascending"),
    ("version", "ascending"),
    ("start", "ascending"),
]


def find_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges covered by ``min_bytes``-byte substrings that also occur earlier.

    Spans are sorted structs of ``start`` (inclusive) and ``end`` (exclusive), as zero-based UTF-8 byte offsets.
    An occurrence is earlier if its document has a smaller integer id, or it starts at a lower offset in the same one.

    Null, empty and short texts have no spans. Rows with a null id have no spans and are excluded from matching. Rows
    with the same id and text count as one document and get the same spans; different texts with the same id are ordered
    by hash. Empty input returns no rows, and an existing ``repeated_spans`` column is replaced.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    doc_id = F.col(id_col).cast("long")
    version = text_version_hash(text_col)
    texts = docs.select(
        doc_id.alias("id"),
        version.alias("version"),
        F.col(text_col).cast("binary").alias("text"),
    )
    texts = texts.where(f"id IS NOT NULL AND length(text) >= {min_bytes}")
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = stage(_merged(_find_repeated_passages(texts, min_bytes, scratch)))

    nested_spans = spans.select(F.struct("*").alias("repeated_spans"))
    join_condition = (doc_id == F.col("repeated_spans.id")) & (
        version == F.col("repeated_spans.version")
    )
    joined = docs.drop("repeated_spans").join(nested_spans, join_condition, "left")
    return joined.withColumn(
        "repeated_spans", F.coalesce("repeated_spans.spans", F.array())
    )


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply :func:`find_repeated_spans` and remove the spans from the text. A null text stays null.

    Characters only partially covered by a span are kept, so the text remains valid UTF-8.
    """
    data = F.col(text_col).cast("binary")

    def count_continuation_bytes(offset: Column, direction: int) -> Column:
        """Count consecutive UTF-8 continuation bytes from ``offset`` in the given direction."""
        scanned_bytes = (
            F.substring(data, _to_sql_index(offset + direction * step), 1)
            for step in range(3)
        )
        first, second, third = (
            byte.between(b"\x80", b"\xbf") for byte in scanned_bytes
        )
        return F.when(~first, 0).when(~second, 1).when(~third, 2).otherwise(3)

    def align_to_char_boundaries(span: Column) -> Column:
        start = span["start"] + count_continuation_bytes(span["start"], 1)
        return F.struct(
            start.alias("start"),
            F.greatest(
                start, span["end"] - count_continuation_bytes(span["end"], -1)
            ).alias("end"),
        )

    docs_with_spans = find_repeated_spans(
        docs, min_bytes=min_bytes, id_col=id_col, text_col=text_col
    )
    remaining_bytes = remove_byte_spans(
        data, F.transform("repeated_spans", align_to_char_boundaries)
    )
    return docs_with_spans.withColumn(
        text_col, F.when(data.isNotNull(), remaining_bytes.cast("string"))
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted byte spans from a binary value. Null is treated as empty."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(data, _to_sql_index(start), (end - start).cast("int")).cast(
            "string"
        )

    return F.concat_ws("", F.zip_with(starts, ends, slice_bytes)).cast("binary")


def _to_sql_index(offset: Column) -> Column:
    return (offset + 1).cast("int")


def _find_repeated_passages(
    texts: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the passages in which every window duplicates an earlier one."""
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passages = _split_into_passages(texts, min_bytes)
    duplicates = []
    for pass_number in count():
        dedup_pass = _DeduplicationPass(
            pass_number,
            min_bytes,
            gram=min_bytes if pass_number else -(-min_bytes // 3),
        )
        candidates = scratch.table(dedup_pass.suspects(passages, n_bytes))
        results, n_bytes = scratch.measured(
            dedup_pass.judge(candidates.dropna(subset="text")), F.sum(F.length("text"))
        )
        duplicates += [
            df.where("text IS NULL").select("id", "version", "start", "end")
            for df in (candidates, results)
        ]
        if not n_bytes:
            break
        passages = results.dropna(subset="text")
    return reduce(DataFrame.union, duplicates)


def _split_into_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split the texts into overlapping passages so that each window belongs to exactly one."""
    starts_expr = f"sequence(1, length(text) - {min_bytes - 1}, {PIECE_WINDOWS})"
    chunks_expr = f"transform({starts_expr}, start -> substr(text, start, {PIECE_WINDOWS + min_bytes - 1}))"
    return texts.selectExpr(
        "id", "version", f"posexplode({chunks_expr}) AS (place, part)"
    ).selectExpr(
        "id",
        "version",
        "hash(id, version, place) AS piece",
        f"place * {PIECE_WINDOWS}L AS start",
        f"place * {PIECE_WINDOWS}L + length(part) AS end",
        "part AS text",
    )


def _merged(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate passages into maximal ``spans``, with one row per document.

    The passages share no windows, so sorting by start also sorts their ends.
    """
    grouped = duplicates.groupBy("id", "version").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS found")
    )
    return grouped.selectExpr(
        "id",
        "version",
        "filter(found, (span, i) -> nvl(span.start > get(found, i - 1).end, true)).start AS start",
        "filter(found, (span, i) -> nvl(span.end < get(found, i + 1).start, true)).end AS end",
    ).select("id", "version", F.arrays_zip("start", "end").alias("spans"))


@dataclass(frozen=True)
class _DeduplicationPass:
    """One pass of seeding, grouping by family and index matching. Seeds are hashes of ``gram``-byte n-grams."""

    number: int
    window: int
    gram: int

    def suspects(self, passages: DataFrame, n_bytes: int) -> DataFrame:
        """Return candidate duplicates: runs of windows whose seeds occur more than once, with their ``family``.

        Passages are hash-partitioned into blocks once, and each block is read twice: to emit its seeds, then to split
        its passages by family. A block emits each seed at most twice, which keeps groups small even for hot seeds.
        """
        n_seeds = 2 * n_bytes // (self.window - self.gram + 2)
        n_partitions = get_shuffle_partitions(passages)
        block_id = F.pmod(
            "piece", F.lit(max(2 * n_partitions, n_seeds // BLOCK_SEEDS))
        ).alias("block")
        blocks = (
            passages.select(block_id, "*")
            .repartition(n_partitions, "block")
            .groupBy("block")
        )

        schema = StructType.fromDDL(f"{_PASSAGE_SCHEMA}, family long")
        arrow_schema = to_arrow_schema(schema)

        def report_seeds(rows: pa.Table) -> pa.Table:
            return self._report_seeds(_in_order(rows))

        def split_by_family(rows: pa.Table, families: pa.Table) -> pa.Table:
            return (
                self._cut_by_family(_in_order(rows), families)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        by_seed = Window.partitionBy("seed").orderBy("id", "piece")
        by_seed = by_seed.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        seed_families = blocks.applyInArrow(
            report_seeds, "seed long, id long, piece int"
        ).select(
            block_id,
            "seed",
            F.first(F.xxhash64("id", "piece")).over(by_seed).alias("family"),
            F.count("*").over(by_seed).alias("n_holders"),
        )
        repeated_seeds = (
            seed_families.where("n_holders > 1")
            .drop("n_holders")
            .repartition(n_partitions, "block")
        )
        return blocks.cogroup(repeated_seeds.groupBy("block")).applyInArrow(
            split_by_family, schema
        )

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Verify the candidates, returning confirmed duplicates and the unresolved passages of split families."""
        # A family has at most one chunk's worth of distinct windows, so deduplication always shrinks splits this large.
        split_bytes = 2 * PIECE_WINDOWS * self.window
        weighted = candidates.withColumn("weight", F.expr("end - start"))
        split_counts = weighted.groupBy("family").agg(
            F.ceil(F.sum("weight") / split_bytes).alias("n_parts")
        )
        salt = F.pmod(F.xxhash64("piece", "start", F.lit(self.number)), "n_parts")
        salted = lookup_join(
            weighted, split_counts.where("n_parts > 1"), ["family"], "left"
        ).withColumns(
            {
                "unit": F.xxhash64("family", salt),
                "is_split": F.col("n_parts").isNotNull(),
            }
        )
        return map_work_units(
            salted.drop("n_parts"),
            self._judge_shard,
            StructType.fromDDL(_PASSAGE_SCHEMA),
            SHARD_BYTES,
        )

    def _seeds(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and seed of each run of windows that share a minimizer."""
        runs = [np.zeros((3, 0), np.int64)]
        for offset, batch in texts.slices(_SEED_SLICE_BYTES):
            hashes = hash_ngrams(batch.data, self.gram, self.number)
            minimizers = find_minimizers(hashes, self.window - self.gram + 1)
            stops = batch.offsets[1:] - self.window + 1
            is_boundary = np.append(flag_run_starts(minimizers), True)
            is_boundary[batch.offsets[:-1]] = is_boundary[stops] = True
            boundaries = np.flatnonzero(is_boundary)
            valid_runs = np.flatnonzero(
                boundaries[:-1] < stops[batch.rows_at(boundaries[:-1])]
            )
            starts = boundaries[valid_runs]
            ends = boundaries[valid_runs + 1]
            runs.append(
                np.stack(
                    [
                        offset + starts,
                        offset + ends,
                        hashes[minimizers[starts]].view(np.int64),
                    ]
                )
            )
        return tuple(np.hstack(runs))

    def _report_seeds(self, passages: pa.Table) -> pa.Table:
        """Return the first two occurrences of each seed."""
        texts = TextBatch.of(passages["text"])
        starts, _, seeds = self._seeds(texts)
        order = np.argsort(seeds, kind="stable")
        is_first = flag_run_starts(seeds[order])
        selected = np.sort(order[is_first | np.roll(is_first, 1)])
        occurrences = passages.select(["id", "piece"]).take(
            texts.rows_at(starts[selected])
        )
        return occurrences.add_column(0, "seed", pa.array(seeds[selected]))

    def _cut_by_family(self, passages: pa.Table, families: pa.Table) -> pa.Table:
        texts = TextBatch.of(passages["text"])
        families = families.sort_by("seed")
        starts, ends, seeds = self._seeds(texts)
        matched, family_rows = find_sorted(families["seed"].to_numpy(), seeds)
        starts = starts[matched]
        ends = ends[matched]
        family_ids = families["family"].to_numpy()[family_rows]
        is_run_start = flag_run_starts(family_ids, texts.rows_at(starts)) | (
            starts != np.roll(ends, 1)
        )
        candidates = self._cut(
            passages, texts, starts[is_run_start], ends[np.roll(is_run_start, -1)]
        )
        originals, duplicates = _split_off_duplicates(
            candidates.append_column("family", pa.array(family_ids[is_run_start]))
        )
        return pa.concat_tables([originals, _null_out_text(duplicates)])

    def _judge_shard(self, passages: pa.Table) -> pa.Table:
        """Verify the candidates in one shard.

        Identical windows belong to the same family, so any match against a family's earliest chunk is a later occurrence.
        """
        passages, exact_duplicates = _split_off_duplicates(
            passages.sort_by(_CORPUS_SORT_KEYS)
        )
        may_match = self._may_match(TextBatch.of(passages["text"]))
        passages, unique = passages.filter(may_match), passages.filter(~may_match)
        chunk_ids = np.cumsum(
            flag_run_starts(
                *(passages[name].to_numpy() for name in ("id", "version", "piece"))
            )
        )
        _, first_rows, family_indices = np.unique(
            passages["family"].to_numpy(), return_index=True, return_inverse=True
        )
        is_earliest = chunk_ids == chunk_ids[first_rows][family_indices]
        earliest = passages.filter(is_earliest)
        later = passages.filter(~is_earliest)

        index = RunLengthIndex(TextBatch.of(earliest["text"]), self.window)
        earliest_duplicates, earliest_originals = self._divide(
            earliest, index.repeats()
        )
        matched, unmatched = self._divide(
            later, index.matching_statistics(TextBatch.of(later["text"])) >= self.window
        )
        later_duplicates, later_originals = self._divide(
            unmatched,
            RunLengthIndex(TextBatch.of(unmatched["text"]), self.window).repeats(),
        )

        remaining = pa.concat_tables([unique, earliest_originals, later_originals])
        duplicates = _null_out_text(
            pa.concat_tables(
                [exact_duplicates, earliest_duplicates, matched, later_duplicates]
            )
        )
        return pa.concat_tables(
            [duplicates, remaining.filter(remaining["is_split"])]
        ).combine_chunks()

    def _may_match(self, texts: TextBatch) -> np.ndarray:
        """Flag passages with a repeated window hash. Many candidates share only a short line and can skip indexing."""
        n_windows = texts.lengths - self.window + 1
        hashes = []
        for _, batch in texts.slices(_SEED_SLICE_BYTES):
            starts = concat_ranges(batch.offsets[:-1], batch.lengths - self.window + 1)
            hashes.append(hash_ngrams(batch.data, self.window)[starts])
        row_bits = len(texts).bit_length()
        packed_keys = np.sort(
            np.concatenate(hashes).view(np.int64) >> row_bits << row_bits
            | lengths_to_run_ids(n_windows)
        )
        is_run_start = flag_run_starts(packed_keys >> row_bits)
        return (
            np.bincount(
                packed_keys[~(is_run_start & np.roll(is_run_start, -1))]
                & (1 << row_bits) - 1,
                minlength=len(texts),
            )
            > 0
        )

    def _divide(
        self, passages: pa.Table, is_duplicate: np.ndarray
    ) -> tuple[pa.Table, pa.Table]:
        """Split passages into runs of duplicate and original windows, given a per-byte mask of duplicate window starts."""
        texts = TextBatch.of(passages["text"])
        is_original = ~is_duplicate
        is_original[
            concat_ranges(
                texts.offsets[1:] - self.window + 1,
                np.full(len(texts), self.window - 1),
            )
        ] = False
        return self._cut(passages, texts, *find_true_runs(is_duplicate)), self._cut(
            passages, texts, *find_true_runs(is_original)
        )

    def _cut(
        self, passages: pa.Table, texts: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Extract one passage per run of windows, given the start and end positions of the runs in ``texts``."""
        rows, ends, data = (
            texts.rows_at(starts),
            ends + self.window - 1,
            texts.data.tobytes(),
        )
        shift = passages["start"].to_numpy()[rows] - texts.offsets[rows]
        substrings = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        overrides = {
            "start": starts + shift,
            "end": ends + shift,
            "text": pa.array(substrings, passages["text"].type),
        }
        columns = [
            overrides[name] if name in overrides else passages[name].take(rows)
            for name in passages.column_names
        ]
        return pa.table(columns, schema=passages.schema)


def _in_order(passages: pa.Table) -> pa.Table:
    """Sort passages in corpus order and deduplicate those that come from duplicate input rows."""
    passages = passages.sort_by(_CORPUS_SORT_KEYS)
    return passages.filter(
        flag_run_starts(*(passages[name].to_numpy() for name, _ in _CORPUS_SORT_KEYS))
    )


def _split_off_duplicates(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split passages, which must be in corpus order, into the first occurrence of each text and the duplicates."""
    _, text_ids = TextBatch.of(passages["text"]).distinct()
    is_first = flag_run_starts(np.maximum.accumulate(text_ids))
    return passages.filter(is_first), passages.filter(~is_first)


def _null_out_text(passages: pa.Table) -> pa.Table:
    field_index = passages.schema.get_field_index("text")
    return passages.set_column(
        field_index,
        passages.field(field_index),
        pa.nulls(len(passages), passages["text"].type),
    )
