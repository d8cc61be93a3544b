"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Compute a HyperMinHash sketch per document and deduplicate documents with identical shingle sets.
2. Bucket the sketches with locality-sensitive hashing (LSH) on bands of registers.
3. Build candidate clusters from the estimated similarity within each bucket, favouring recall over precision.
4. Verify the links in each cluster on the full shingle sets. Texts are not shuffled until this step.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import hyperminhash
from skyledger.llm.arrays import flag_run_starts, splitmix64, lengths_to_run_ids
from skyledger.llm.execution import ScratchSpace
from skyledger.llm.linking import (
    PairComparator,
    find_component_roots,
    build_spanning_edges,
)
from skyledger.llm.texts import TextBatch, with_text_features, text_version_hash
from skyledger.operators.ranking import first_per_group, top_per_group
from skyledger.operators.skew import salted_join
from skyledger.workspace import stage

# Approximate size limits, in documents and in text bytes, of the blocks that a task compares pairwise.
BLOCK_DOCS = 256
BLOCK_BYTES = 4 << 20
_SHINGLES_PER_BATCH = 1024


class SimilarityOptions(NamedTuple):
    """Options for linking documents whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold. It applies separately to
    LSH banding and to the sketch estimate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Texts are split on ASCII whitespace and A-Z is lowercased; shingles are compared by their 64-bit hashes.
    A text with too few words forms a single shingle, and the threshold is inclusive.

    A null or blank text has no shingles and forms a singleton group. A row with a null id is never linked: its
    component is null and it is kept. Duplicate rows get the same result, and rows that only share an id are
    evaluated on their own texts. Empty input returns no rows. Other input columns are not read.
    """
    return _assign_components(docs, similarity, id_col, text_col).select(
        F.col("node.id").alias(id_col),
        "n_shingles",
        F.col("root.id").alias("component_id"),
        F.expr("node.id <=> root.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated. All input columns are preserved, regardless of their names.
    """
    root_nodes = (
        _assign_components(docs, similarity, id_col, text_col)
        .filter("node = root")
        .select("node")
    )
    keyed_rows = docs.select(_node_key(id_col, text_col), F.struct("*").alias("row"))
    deduplicated = top_per_group(
        keyed_rows, ["node"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(root_nodes, "node", "semi").select("row.*")


def _node_key(id_col: str, text_col: str) -> Column:
    return F.struct(
        F.col(id_col).alias("id"), text_version_hash(text_col).alias("version")
    ).alias("node")


def _assign_components(
    docs: DataFrame, similarity: SimilarityOptions, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``node``, ``n_shingles`` and the ``root`` node of its connected component."""
    if similarity.shingle_words < 1 or not 0 < similarity.threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be above 0 and at most 1"
        )
    texts = docs.select(
        _node_key(id_col, text_col), F.col(text_col).cast("binary").alias("payload")
    )
    sketch_fn = partial(_build_sketches, shingle_words=similarity.shingle_words)

    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = with_text_features(
            texts,
            "payload",
            "n_shingles long, digest binary, registers binary",
            sketch_fn,
        )
        is_eligible = F.expr("n_shingles > 0 AND node.id IS NOT NULL")
        sketches = scratch.table(
            sketches.withColumns(
                {
                    "digest": F.when(is_eligible, F.col("digest")),
                    "n_bytes": F.length("payload"),
                }
            ).drop("payload")
        )
        deduplicated = first_per_group(
            sketches.dropna(subset="digest"), ["digest"], ["node"]
        )
        banded = scratch.table(_with_lsh_bands(deduplicated, similarity))
        roots = _verify_clusters(
            _find_candidate_clusters(banded, similarity, scratch),
            banded,
            texts,
            similarity,
            scratch,
        )

        root_by_digest = banded.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        labelled = salted_join(
            sketches.select("node", "n_shingles", "digest"),
            root_by_digest,
            ["digest"],
            "left",
        )
        return stage(
            labelled.select(
                "node", "n_shingles", F.coalesce("root", "node").alias("root")
            )
        )


def _with_lsh_bands(sketches: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    band_shape = hyperminhash.choose_band_shape(
        similarity.threshold, similarity.miss_rate
    )

    def compute_bands(batch: TextBatch) -> list[list[np.ndarray]]:
        return [
            list(hyperminhash.compute_band_keys(_decode_registers(batch), *band_shape))
        ]

    return with_text_features(sketches, "registers", "bands array<long>", compute_bands)


def _find_candidate_clusters(
    sketches: DataFrame, similarity: SimilarityOptions, scratch: ScratchSpace
) -> DataFrame:
    """Return the connected components of pairs that share an LSH bucket and pass the sketch similarity check."""
    weight = F.lit(1).cast("long").alias("weight")
    members = sketches.select(F.explode("bands").alias("key"), "node", weight)
    payloads = sketches.select("node", weight, F.col("registers").alias("payload"))
    make_comparator = partial(_make_sketch_comparator, similarity=similarity)
    return find_component_roots(
        build_spanning_edges(members, payloads, make_comparator, BLOCK_DOCS, scratch),
        scratch,
    )


def _verify_clusters(
    clusters: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityOptions,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected components within the candidate clusters, using exact Jaccard similarity."""
    members = clusters.union(
        clusters.selectExpr("root AS node", "root").distinct()
    ).withColumnRenamed("root", "key")
    weight = (
        F.greatest("n_bytes", F.lit(BLOCK_BYTES // BLOCK_DOCS))
        .cast("long")
        .alias("weight")
    )
    members = members.join(sketches.select("node", weight), "node")
    member_texts = scratch.table(texts.join(members, "node").dropDuplicates(["node"]))
    edges = build_spanning_edges(
        member_texts.drop("payload"),
        member_texts.drop("key"),
        partial(_make_exact_comparator, similarity=similarity),
        BLOCK_BYTES,
        scratch,
    )
    return find_component_roots(edges, scratch)


def _build_shingle_sets(texts: TextBatch, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    shingle_sets = []
    for _, batch in texts.slices():
        words = batch.words()
        n_words = np.diff(words.offsets)
        hashes = batch.lowered().hashes(words)
        n_remaining = np.repeat(words.offsets[1:], n_words) - np.arange(len(hashes))
        shingles = hashes
        for step in range(1, shingle_words):
            shingles = splitmix64(shingles) + np.roll(hashes, -step) * (
                n_remaining > step
            )
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        for start, count in zip(words.offsets.tolist(), n_shingles.tolist()):
            doc_shingles = np.sort(shingles[start : start + count])
            shingle_sets.append(doc_shingles[flag_run_starts(doc_shingles)])
    return shingle_sets


def _build_sketches(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    shingle_sets = _build_shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    registers = hyperminhash.sketch(
        np.concatenate(shingle_sets), lengths_to_run_ids(sizes), len(shingle_sets)
    )
    return (
        sizes,
        [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
        [row.tobytes() for row in registers],
    )


def _decode_registers(sketches: TextBatch) -> np.ndarray:
    return sketches.data.view("<u2").reshape(-1, hyperminhash.N_BUCKETS)


def _make_sketch_comparator(
    payloads: pa.ChunkedArray, similarity: SimilarityOptions
) -> PairComparator:
    """Build a comparator that accepts a pair if its Jaccard estimate plus a Bernstein bound reaches the threshold."""
    sketches = hyperminhash.Sketches(_decode_registers(TextBatch.of(payloads)))
    threshold = similarity.threshold
    neg_log_miss_rate = -math.log(similarity.miss_rate)

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        estimate, n_buckets = sketches.jaccard(left, right)
        margin = np.sqrt(
            2 * threshold * (1 - threshold) * neg_log_miss_rate / n_buckets
        ) + 2 * neg_log_miss_rate / (3 * n_buckets)
        return estimate + margin >= threshold

    return is_candidate


def _make_exact_comparator(
    payloads: pa.ChunkedArray, similarity: SimilarityOptions
) -> PairComparator:
    shingle_sets = _build_shingle_sets(TextBatch.of(payloads), similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows = np.union1d(left, right)
        overlap = _compute_intersection_sizes(
            [shingle_sets[row] for row in rows],
            rows.searchsorted(left),
            rows.searchsorted(right),
        )
        return threshold.denominator * overlap >= threshold.numerator * (
            sizes[left, None] + sizes[right] - overlap
        )

    return is_match


def _compute_intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices.

    Only shingles that occur in more than one set are counted, so the result is not valid for a set paired with itself.
    """
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles, kind="stable")
    is_run_start = flag_run_starts(all_shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = lengths_to_run_ids([len(shingles) for shingles in shingle_sets])[
        order[is_shared]
    ]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for batch in np.split(
        np.arange(len(rows)),
        np.flatnonzero(flag_run_starts(columns // _SHINGLES_PER_BATCH))[1:],
    ):
        incidence = np.zeros((len(shingle_sets), _SHINGLES_PER_BATCH), np.float32)
        incidence[rows[batch], columns[batch] % _SHINGLES_PER_BATCH] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes
