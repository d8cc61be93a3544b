"""Language identification with a byte-level convolutional network (based on Kim, 2014, and Zhang et al., 2015).

Filters of several widths are convolved over a byte window and max-pooled, and a softmax layer produces language
probabilities. Each text is split into windows that cover all of it, and their predictions are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_run_ids, concat_ranges
from skyledger.llm.texts import TextBatch, with_text_features, is_letter
from skyledger.llm.training import sample_labelled

UNDETERMINED = "und"
WINDOW_BYTES = 128
# Training uses an excerpt of at most this length from anywhere in each text, which also bounds the sample's byte size.
EXCERPT_BYTES = 1024
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """CNN weights. ``banks`` has one (width, byte, filter) kernel per width; ``dense`` has shape (filter, language)."""

    languages: list[str]
    banks: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each byte window."""
        pooled = np.hstack(
            [_convolve(kernel, windows).max(axis=0) for kernel in self.banks]
        )
        return _softmax(np.maximum(pooled, 0) @ self.dense + self.bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to ``banks``, ``dense`` and ``bias``."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.banks]
        hidden = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grad = _softmax(hidden @ self.dense + self.bias)
        logit_grad[np.arange(len(targets)), targets] -= 1
        logit_grad /= len(targets)

        pooled_grads = np.hsplit(
            (logit_grad @ self.dense.T * (hidden > 0)).astype(np.float32),
            len(self.banks),
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.banks]
        for kernel_grad, feature_map, grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            argmax = feature_map.argmax(axis=0)
            for tap, tap_grad in enumerate(kernel_grad):
                np.add.at(
                    tap_grad,
                    (
                        np.take_along_axis(windows, argmax + tap, axis=1),
                        np.arange(grad.shape[1]),
                    ),
                    grad,
                )
        return [*kernel_grads, hidden.T @ logit_grad, logit_grad.sum(axis=0)]

    def predict(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, weighting windows by letter count."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        stride = WINDOW_BYTES - max(map(len, self.banks)) + 1
        n_windows = -(-texts.lengths // stride)
        rows = lengths_to_run_ids(n_windows)
        starts = texts.offsets[rows] + stride * concat_ranges(0, n_windows)
        windows = _extract_windows(texts.lowered(), starts, texts.offsets[rows + 1])

        scores = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(rows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            n_letters = is_letter(windows[batch]).sum(axis=1, keepdims=True)
            np.add.at(
                scores, rows[batch], n_letters * self.probabilities(windows[batch])
            )
        totals = scores.sum(axis=1)
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(totals > 0, predictions, UNDETERMINED), scores.max(
            axis=1
        ) / np.where(totals > 0, totals, 1)


def train_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 8000,
    widths: Sequence[int] = (2, 3, 5),
    n_filters: int = 16,
    n_steps: int = 500,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train the network with Adam on at most ``max_rows`` labelled documents, with an equal quota per language.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows remain, the
    model has no languages. Increase ``n_filters`` (per width) and ``n_steps`` for more than a dozen languages.
    """
    text = _null_if_no_letters(text_col).cast("binary")
    start = (
        F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - EXCERPT_BYTES, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpts = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("label"),
        F.substring(text, start, EXCERPT_BYTES).alias("excerpt"),
    )
    sample = (
        sample_labelled(excerpts.dropna(subset="label"), max_rows, balanced=True)
        .select("label", "excerpt")
        .toArrow()
    )
    sample = (
        sample.drop_null()
        .group_by(["label", "excerpt"], use_threads=False)
        .aggregate([])
    )
    languages, targets = np.unique(sample["label"].to_pylist(), return_inverse=True)

    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages.tolist(),
        [
            rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
            for width in widths
        ],
        rng.normal(0, 0.1, (len(widths) * n_filters, len(languages))),
        np.zeros(len(languages)),
    )
    if len(languages) > 1:
        _fit(model, TextBatch.of(sample["excerpt"]).lowered(), targets, n_steps, rng)
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score`` to every row, using the full text and no shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows get identical results, empty input gives empty output,
    and existing columns with either name are overwritten.
    """
    return with_text_features(
        docs,
        _null_if_no_letters(text_col),
        "lang_pred string, lang_score double",
        model.predict,
    )


def _null_if_no_letters(text_col: str) -> Column:
    return F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))


def _fit(
    model: LanguageModel,
    texts: TextBatch,
    targets: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train ``model`` in place on random windows. About half are truncated so that it generalizes to short texts."""
    rows = rng.integers(len(texts), size=n_steps * _BATCH_WINDOWS)
    lengths = np.minimum(
        rng.integers(8, 2 * WINDOW_BYTES, len(rows)), WINDOW_BYTES
    ).clip(max=texts.lengths[rows])
    starts = rng.integers(texts.offsets[rows], texts.offsets[rows + 1] - lengths + 1)
    batches = zip(
        np.split(_extract_windows(texts, starts, starts + lengths), n_steps),
        np.split(targets[rows], n_steps),
    )

    params = [*model.banks, model.dense, model.bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, model.gradients(*batch)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _extract_windows(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a fixed-size byte window at each start offset, zero-padded from the corresponding end offset."""
    windows = sliding_window_view(np.pad(texts.data, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ]
    return windows * (np.arange(WINDOW_BYTES) < (ends - starts)[:, None])


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Compute the (position, window, filter) feature map. With one-hot bytes, each kernel tap is a table lookup."""
    byte_values = windows.T.astype(np.intp, order="C")
    n_positions = WINDOW_BYTES - len(kernel) + 1
    feature_map = kernel[0].take(byte_values[:n_positions], axis=0)
    for tap in range(1, len(kernel)):
        feature_map += kernel[tap].take(byte_values[tap : tap + n_positions], axis=0)
    return feature_map


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
