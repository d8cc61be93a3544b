"""Toxicity scoring with a sentence-level SVM, using a subsequence string kernel and Nyström landmarks.

The kernel between two sentences sums the string kernel over their word pairs, so it is robust to inserted or deleted
letters. It is approximated with landmarks (Williams and Seeger, 2001): the words most predictive of toxic documents.
A sentence's margin is then a sum over its words, so each distinct word is scored only once.

Labels are per document, so training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002).
Sentences from clean documents are negative examples. Sentences from toxic documents start as positive if they contain
a landmark, and are then relabelled by the SVM. The positives are augmented with misspelt landmarks, so each landmark
generalises as far as similar clean words allow.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from skyledger.llm.execution import ScratchSpace
from skyledger.llm.string_kernel import LandmarkKernel
from skyledger.llm.texts import TextBatch, with_text_features, is_letter
from skyledger.llm.training import sample_labelled_texts

# Maximum word and sentence lengths; longer ones are split.
_WORD_BYTES = 24
_SENTENCE_WORDS = 24
# Training sentences per document; those most similar to a landmark are selected.
_SENTENCES_PER_DOC = 4
# Number of highest sentence margins used to score a document.
_N_TOP_MARGINS = 3
_N_RELABELLINGS = 3
# Minimum log-likelihood ratio for a landmark's association with toxic documents. With few labels hardly any word
# reaches it, so the threshold is capped at half the top word's ratio.
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
_TRAINING_SLICE_BYTES = 1 << 17
_SCORING_SLICE_BYTES = 8 << 20


class ToxicityModel(NamedTuple):
    """Per-landmark SVM weights and a bias, plus logistic coefficients that map a document's top margins to a score."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float
    calibration: np.ndarray


class _Sentences(NamedTuple):
    """Tokenised texts: words as indices into ``vocabulary``, plus each sentence's first word offset and source row."""

    vocabulary: TextBatch
    words: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6000,
    n_landmarks: int = 192,
    cost: float = 16.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the SVM on at most ``max_rows`` labelled documents, with half of the quota for each label.

    ``labels`` contains the id and a label, 1 for toxic; documents may be single sentences. Labels other than 0 and 1,
    null ids and unknown ids are ignored. ``cost`` is the penalty for margin violations (the SVM's C parameter).
    """
    sample = sample_labelled_texts(
        docs,
        labels,
        label_col,
        max_rows,
        balanced=True,
        id_col=id_col,
        text_col=text_col,
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.table(sample.withColumn("text", F.make_valid_utf8("text")))
        kernel = LandmarkKernel(_select_discriminative_words(sample, n_landmarks))
        feature_fn = partial(_compute_sentence_features, kernel=kernel)
        features_df = with_text_features(
            sample, "text", "sentences binary", feature_fn, _TRAINING_SLICE_BYTES
        )
        rows = features_df.drop("text").toArrow().sort_by("id")

    shape = len(rows), _SENTENCES_PER_DOC, len(kernel.landmarks)
    features = TextBatch.of(rows["sentences"]).data.view(np.float32).reshape(shape)
    is_toxic = rows["label"].to_numpy() == 1
    weights, bias = _fit_kernel_svm(
        features[is_toxic], features[~is_toxic], kernel, cost
    )
    top_margins = -np.sort(-(features @ weights + bias), axis=1)[:, :_N_TOP_MARGINS]
    return ToxicityModel(
        kernel,
        weights,
        bias,
        _calibrate(top_margins, is_toxic, rows["weight"].to_numpy()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity_score`` from 0 to 1, based on each text's most toxic sentences, without a shuffle.

    Case, digits and punctuation inside words, and spaces between single letters are ignored. Texts that are null or
    have no letters score 0. For all other texts, a model trained on a single class scores close to that label, and one
    trained on no labels scores close to 0. Duplicate rows get identical scores, empty input gives empty output, and an
    existing ``toxicity_score`` column is replaced.
    """

    def compute_scores(texts: TextBatch) -> list[np.ndarray]:
        sentences = _split_sentences(texts)
        word_scores = np.zeros(len(sentences.vocabulary))
        for word_ids, block in model.kernel.blocks(sentences.vocabulary):
            word_scores[word_ids] = np.einsum("wl,l->w", block, model.weights)
        margins = (
            np.add.reduceat(word_scores[sentences.words], sentences.starts) + model.bias
        )
        top_margins = np.full((len(texts), _N_TOP_MARGINS), model.bias)
        selected, ranks = _top_k_per_row(margins, sentences.rows, _N_TOP_MARGINS)
        top_margins[sentences.rows[selected], ranks] = margins[selected]
        has_words = np.bincount(sentences.rows, minlength=len(texts)) > 0
        return [
            _sigmoid(_build_calibration_features(top_margins) @ model.calibration)
            * has_words
        ]

    return with_text_features(
        docs,
        F.make_valid_utf8(text_col),
        "toxicity_score double",
        compute_scores,
        _SCORING_SLICE_BYTES,
    )


def _split_sentences(texts: TextBatch) -> _Sentences:
    """Split texts into sentences of normalised words, collapsing consecutive duplicate words.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """
    texts = TextBatch.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    tokens = texts.words()
    letter_mask = is_letter(texts.data)
    rows = lengths_to_run_ids(np.diff(tokens.offsets))
    lengths = np.add.reduceat(letter_mask, tokens.starts, dtype=np.int32)

    is_boundary = np.append(flag_run_starts(rows), True)
    is_boundary[1:] |= np.isin(texts.data[tokens.ends - 1], list(b".!?"))
    is_boundary[tokens.starts.searchsorted(np.flatnonzero(texts.data == ord("\n")))] = (
        True
    )
    continues_word = (lengths == 1) & ~flag_run_starts(rows, lengths)
    n_words = -(-lengths // _WORD_BYTES) * ~continues_word

    word_to_token = lengths_to_run_ids(n_words)
    letters = texts.data[letter_mask]
    word_starts = lengths_to_offsets(lengths)[
        word_to_token
    ] + _WORD_BYTES * concat_ranges(0, n_words)
    vocabulary, word_ids = TextBatch(
        letters, np.append(word_starts, len(letters))
    ).distinct()
    is_run_start = flag_run_starts(word_ids, rows[word_to_token])
    word_ids = word_ids[is_run_start]
    word_to_token = word_to_token[is_run_start]
    starts = np.flatnonzero(flag_run_starts(np.cumsum(is_boundary)[word_to_token]))
    n_chunks = -(-np.diff(starts, append=len(word_ids)) // _SENTENCE_WORDS)
    starts = np.repeat(starts, n_chunks) + _SENTENCE_WORDS * concat_ranges(0, n_chunks)
    return _Sentences(vocabulary, word_ids, starts, rows[word_to_token[starts]])


def _top_k_per_row(
    values: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the ``k`` highest values in each row."""
    order = np.lexsort([-values, rows])
    ranks = concat_ranges(0, np.bincount(rows))
    return order[ranks < k], ranks[ranks < k]


def _select_discriminative_words(sample: DataFrame, n_words: int) -> TextBatch:
    """Select the words most over-represented in toxic documents, ranked by Poisson log-likelihood ratio (LLR)."""

    def extract_distinct_words(texts: TextBatch) -> list[pa.Array]:
        sentences = _split_sentences(texts)
        stride = len(texts.data) + 1
        rows = np.repeat(
            sentences.rows, np.diff(sentences.starts, append=len(sentences.words))
        )
        row_word_keys = np.sort(rows * stride + sentences.words)
        rows, word_ids = np.divmod(
            row_word_keys[flag_run_starts(row_word_keys)], stride
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return [
            pa.ListArray.from_arrays(
                offsets,
                sentences.vocabulary.to_arrow().take(word_ids).cast(pa.binary()),
            )
        ]

    toxic_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    doc_words = with_text_features(
        sample, "text", "words array<binary>", extract_distinct_words
    ).selectExpr("label", "explode(words) AS word")
    counts = doc_words.groupBy("word").agg(
        F.sum("label").alias("seen"), (F.count("*") * toxic_rate).alias("expected")
    )
    llr = F.expr("seen * ln(seen / expected) - seen + expected AS surprise")
    ranked = (
        counts.filter("seen > expected")
        .select("word", llr)
        .orderBy(F.desc("surprise"), "word")
    )
    words, llr_scores = ranked.limit(n_words).toArrow().columns
    llr_scores = llr_scores.to_numpy()
    return TextBatch.of(
        words.filter(
            llr_scores >= min(_MIN_LOG_LIKELIHOOD_RATIO, llr_scores.max(initial=0) / 2)
        )
    )


def _compute_sentence_features(
    texts: TextBatch, kernel: LandmarkKernel
) -> list[list[bytes]]:
    """Return each text's serialised kernel matrix of training sentences by landmarks, zero-padded to a fixed size."""
    sentences = _split_sentences(texts)
    word_similarity = np.zeros(len(sentences.vocabulary))
    for word_ids, block in kernel.blocks(sentences.vocabulary):
        word_similarity[word_ids] = block.max(axis=1, initial=0)
    sentence_similarity = np.maximum.reduceat(
        word_similarity[sentences.words], sentences.starts
    )
    selected, ranks = _top_k_per_row(
        sentence_similarity, sentences.rows, _SENTENCES_PER_DOC
    )

    lengths = np.diff(sentences.starts, append=len(sentences.words))[selected]
    words = sentences.vocabulary.to_arrow().take(
        sentences.words[concat_ranges(sentences.starts[selected], lengths)]
    )
    features = np.zeros(
        (len(texts), _SENTENCES_PER_DOC, len(kernel.landmarks)), np.float32
    )
    features[sentences.rows[selected], ranks] = np.add.reduceat(
        kernel.matrix(TextBatch.of(words)), lengths_to_offsets(lengths)[:-1]
    )
    return [[doc_features.tobytes() for doc_features in features]]


def _generate_misspellings(words: TextBatch) -> TextBatch:
    """Generate every variant of each word with one interior byte duplicated or deleted."""
    splits = [
        (word[:i], word[i:])
        for word in words.to_arrow().to_pylist()
        for i in range(1, len(word) - 1)
    ]
    variants = [
        head + middle + tail[1:]
        for head, tail in splits
        for middle in (tail[:1] * 2, b"")
    ]
    return TextBatch.of(pa.array(variants, pa.binary()))


def _fit_kernel_svm(
    toxic_features: np.ndarray,
    clean_features: np.ndarray,
    kernel: LandmarkKernel,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit the landmark weights and bias. Whitening by the landmark Gram matrix gives the Nyström features."""
    eigvals, eigvecs = np.linalg.eigh(kernel.matrix(kernel.landmarks))
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    candidates, negatives = (
        np.concatenate(features.swapaxes(0, 1))
        for features in (toxic_features, clean_features)
    )
    misspellings = kernel.matrix(_generate_misspellings(kernel.landmarks))

    is_positive = candidates.max(axis=1, initial=0) > 0.99
    for _ in range(_N_RELABELLINGS):
        examples = np.vstack([negatives, candidates[is_positive], misspellings])
        coef = _fit_linear_svm(
            examples @ whitening,
            np.where(np.arange(len(examples)) < len(negatives), -1.0, 1.0),
            cost,
        )
        weights = whitening @ coef[:-1]
        bias = float(coef[-1])
        is_positive = candidates @ weights + bias > 0
    return weights.astype(np.float32), bias


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by Newton's method (Keerthi and DeCoste, 2005).

    The last of the returned coefficients is the bias.
    """
    features = np.pad(features, [(0, 0), (0, 1)], constant_values=1) * labels[:, None]

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + cost * np.sum(np.maximum(1 - features @ coef, 0) ** 2)

    def newton_step(coef: np.ndarray) -> np.ndarray:
        support = features[features @ coef < 1]
        return (
            np.linalg.solve(
                support.T @ support + np.eye(len(coef)) / cost, support.sum(axis=0)
            )
            - coef
        )

    return _minimise(loss, newton_step, np.zeros(features.shape[1]))


def _calibrate(
    top_margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on the top margins (Platt, 1999), weighted to correct for balanced sampling.

    The fit is regularised towards the SVM's decision boundary, which matters when there are few labels.
    """
    features, weights = _build_calibration_features(top_margins), weights * len(
        weights
    ) / max(weights.sum(), 1)
    prior = np.array(
        [4.0, *[0.0] * (_N_TOP_MARGINS - 1), 0.0 if is_toxic.any() else -10.0]
    )

    def loss(coef: np.ndarray) -> float:
        logits = features @ coef
        return (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + np.sum((coef - prior) ** 2) / 2
        )

    def newton_step(coef: np.ndarray) -> np.ndarray:
        probs = _sigmoid(features @ coef)
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.eye(
            len(coef)
        )
        return np.linalg.solve(
            hessian, features.T @ (weights * (is_toxic - probs)) + prior - coef
        )

    return _minimise(loss, newton_step, prior)


def _minimise(loss: Callable, newton_step: Callable, coef: np.ndarray) -> np.ndarray:
    """Minimise a convex loss by Newton's method with backtracking line search, stopping when no step improves it."""
    while True:
        step, current_loss = newton_step(coef), loss(coef)
        candidates = (coef + step / 2**halvings for halvings in range(12))
        next_coef = next(
            (
                candidate
                for candidate in candidates
                if loss(candidate) < current_loss * (1 - 1e-6)
            ),
            None,
        )
        if next_coef is None:
            return coef
        coef = next_coef


def _build_calibration_features(top_margins: np.ndarray) -> np.ndarray:
    """Clip margins at -1 (a clean sentence), as lower values add no information, and append an intercept column."""
    return np.pad(np.maximum(top_margins, -1), [(0, 0), (0, 1)], constant_values=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
