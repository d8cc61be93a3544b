"""Document quality scoring with k-nearest neighbours in a latent semantic space (Deerwester et al., 1990).

Features include both words and word shapes, since low-quality text differs from prose more in form than in vocabulary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from skyledger.llm.arrays import flag_run_starts, splitmix64, lengths_to_run_ids
from skyledger.llm.texts import TextBatch, with_text_features, is_digit, is_letter
from skyledger.llm.training import sample_labelled_texts

# Number of feature hashing buckets for each term type (words and word shapes).
_N_FEATURES = 512
_WORD_WEIGHT = 0.5
# Number of preceding words to check when flagging a word as repeated.
_REPEAT_WINDOW = 4
# Unit vectors are rounded to multiples of this step. Their dot products are then exact in single precision, so a
# document's score does not depend on which block it is in.
_QUANTISATION_STEP = 2.0**-11
_BLOCK_DOCS = 256


class QualityModel(NamedTuple):
    """The projection from term weights to the latent space, with the training embeddings and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6000,
    n_dimensions: int = 48,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit TF-IDF weights and their truncated singular value decomposition on at most ``max_rows`` labelled documents.

    ``labels`` contains the id and a label (1 = good). Labels other than 0 and 1, null ids and unknown ids are ignored.
    """
    sample = sample_labelled_texts(
        docs,
        labels,
        label_col,
        max_rows,
        balanced=False,
        id_col=id_col,
        text_col=text_col,
    )

    def encode_term_weights(texts: TextBatch) -> list[list[bytes]]:
        return [[row.tobytes() for row in _compute_term_weights(texts)]]

    rows = (
        with_text_features(sample, "text", "terms binary", encode_term_weights)
        .select("id", "label", "terms")
        .toArrow()
        .sort_by("id")
    )
    term_weights = (
        TextBatch.of(rows["terms"]).data.view(np.float32).reshape(-1, 2 * _N_FEATURES)
    )
    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    tfidf = _l2_normalise(term_weights * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, -n_dimensions:]
    return QualityModel(
        projection, _embed(term_weights, projection), rows["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    n_neighbours: int = 15,
    text_col: str = "text",
) -> DataFrame:
    """Add ``quality_score``: the fraction of nearest neighbours with label 1, weighted by cosine similarity.

    The model, whose size is bounded by ``max_rows``, is broadcast, and each full text is compared with every training
    document. Neighbours tied with the k-th are included. A null or blank text scores 0. Any other text with no similar
    training document gets the mean training label, or 0.5 if the training set is empty. Duplicate rows get equal
    scores, empty input returns no rows, and an existing ``quality_score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: TextBatch) -> list[np.ndarray]:
        local_model = QualityModel(*broadcast_model.value)
        term_weights = _compute_term_weights(texts)
        blocks = np.split(
            _embed(term_weights, local_model.projection),
            range(_BLOCK_DOCS, len(term_weights), _BLOCK_DOCS),
        )
        return [
            np.concatenate(
                [_score_by_knn(block, local_model, n_neighbours) for block in blocks]
            )
            * term_weights.any(axis=1)
        ]

    return with_text_features(docs, text_col, "quality_score double", score_batch)


def _score_by_knn(
    vectors: np.ndarray, model: QualityModel, n_neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.vectors.T
    kth_index = max(len(model.labels) - n_neighbours, 0)
    cutoff = np.maximum(
        np.partition(similarities, kth_index, axis=1)[:, kth_index, None],
        _QUANTISATION_STEP**2,
    )
    rows, neighbours = np.divmod(
        np.flatnonzero(similarities >= cutoff), len(model.labels)
    )
    weights = similarities[rows, neighbours]
    totals = np.bincount(rows, weights, len(vectors))
    positive_totals = np.bincount(
        rows, weights * model.labels[neighbours], len(vectors)
    )
    return np.divide(
        positive_totals,
        totals,
        out=np.full(len(vectors), model.labels.mean()),
        where=totals > 0,
    )


def _compute_term_weights(texts: TextBatch) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, with words scaled by ``_WORD_WEIGHT``."""
    words = texts.words()
    n_words = np.diff(words.offsets)
    rows = lengths_to_run_ids(n_words)
    hashes = texts.lowered().hashes(words)

    doc_word_keys = hashes + rows.view(np.uint64)
    is_repeated = np.zeros(len(rows), bool)
    for lag in range(1, _REPEAT_WINDOW + 1):
        is_repeated[lag:] |= doc_word_keys[lag:] == doc_word_keys[:-lag]
    is_line_start = flag_run_starts(rows) | (texts.data[words.starts - 1] == ord("\n"))
    length_bucket = np.frexp(words.ends - words.starts)[1]
    first_class = _classify_bytes(texts.data[words.starts])
    last_class = _classify_bytes(texts.data[words.ends - 1])
    shapes = splitmix64(
        first_class << 16
        | last_class << 8
        | length_bucket << 2
        | 2 * is_line_start
        | is_repeated
    )

    def compute_sqrt_tf(term_hashes: np.ndarray) -> np.ndarray:
        flat_indices = rows * _N_FEATURES + (term_hashes % _N_FEATURES).view(np.int64)
        counts = np.bincount(flat_indices, minlength=len(texts) * _N_FEATURES).reshape(
            -1, _N_FEATURES
        )
        return np.sqrt(counts / np.maximum(n_words, 1)[:, None], dtype=np.float32)

    return np.hstack([_WORD_WEIGHT * compute_sqrt_tf(hashes), compute_sqrt_tf(shapes)])


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map A-Z to ``A``, other letters to ``a`` and digits to ``0``, leaving other bytes unchanged."""
    class_masks = [data - ord("A") < 26, is_letter(data), is_digit(data)]
    return np.select(class_masks, list(b"Aa0"), data.astype(np.int64))


def _embed(term_weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_l2_normalise(term_weights @ projection) / _QUANTISATION_STEP)
        * _QUANTISATION_STEP
    ).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
