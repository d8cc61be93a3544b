"""Bounded, deterministic sampling of labelled rows for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import hash_ngrams
from skyledger.llm.texts import TextBatch, with_text_features
from skyledger.operators.ranking import first_per_group

# Number of MinHash signatures and n-gram size in bytes. Texts that match on any signature are treated as duplicates.
_N_SIGNATURES = 3
_SIGNATURE_GRAM = 32


def sample_labelled(df: DataFrame, max_rows: int, balanced: bool) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``id``. Input rows must have a non-null ``label``.

    A balanced sample gives every label the same quota. ``weight`` is the inverse of each row's sampling rate.
    """
    counts = dict(df.groupBy("label").count().limit(max_rows + 1).collect())
    if len(counts) > max_rows:
        raise ValueError(
            f"{max_rows} training rows cannot cover all the different labels"
        )
    rate = F.lit(1.0)
    if counts:
        effective_sizes = [
            count * len(counts) if balanced else sum(counts.values())
            for count in counts.values()
        ]
        rates = [min(1.0, max_rows / size) for size in effective_sizes]
        rate = F.map_from_arrays(F.lit(list(counts)), F.lit(rates))[F.col("label")]
    weighted = df.withColumns(
        {"draw": (F.xxhash64("id") / 2.0**64 + 0.5) / rate, "weight": 1 / rate}
    )
    return (
        weighted.filter("draw <= 1")
        .orderBy("draw", *df.columns)
        .limit(max_rows)
        .drop("draw")
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    *,
    balanced: bool,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``label``, ``weight`` and ``text`` for at most ``max_rows`` documents labelled 0 or 1.

    Sampling is done on ids, so only the sampled texts are shuffled. An id with both labels is treated as 1, and an id
    with several texts keeps the first in sort order. Exact and near-duplicates are removed within each label, so that
    no single text dominates the sample.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs, "id", "semi")
    )
    sampled_docs = docs.join(
        F.broadcast(sample_labelled(valid_labels, max_rows, balanced)), "id"
    )
    sample = with_text_features(
        first_per_group(sampled_docs, ["id"], ["text"]),
        "text",
        "signatures array<long>",
        _compute_signatures,
    )
    for index in range(_N_SIGNATURES):
        with_signature = sample.withColumn("signature", F.col("signatures")[index])
        sample = first_per_group(with_signature, ["label", "signature"], ["id"])
    return sample.select("id", "label", "weight", "text")


def _compute_signatures(texts: TextBatch) -> list[list[np.ndarray]]:
    def compute_minhashes(text: np.ndarray) -> np.ndarray:
        ngram_hashes = (
            hash_ngrams(text, min(len(text), _SIGNATURE_GRAM), seed)
            for seed in range(_N_SIGNATURES)
        )
        return np.array(
            [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in ngram_hashes]
        )

    return [
        [compute_minhashes(text) for text in np.split(texts.data, texts.offsets[1:-1])]
    ]
