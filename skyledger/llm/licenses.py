"""Licence notice detection in documents.

Texts are normalized to lower-case alphanumerics and fingerprinted by winnowing (Schleimer, Wilkerson and Aiken,
2003). An inverted index of template fingerprints yields candidate templates and positions, and a banded word-level
local alignment then measures how much of each candidate template is present.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    HashIndex,
    flag_run_starts,
    hash_ngrams,
    find_minimizers,
    lengths_to_offsets,
)
from skyledger.llm.license_templates import STANDARD_TEMPLATES
from skyledger.llm.texts import TextBatch, with_text_features, is_digit, is_letter

# Two texts that share GRAM + WINDOW - 1 consecutive alphanumerics are guaranteed to share a fingerprint.
GRAM, WINDOW = 7, 4
# Number of inserted or deleted words tolerated when aligning a notice with its template.
ALIGNMENT_BAND = 16
# Templates with at most this many words must match in full, since any word could be the licence name.
SHORT_TEMPLATE_WORDS = 12
# A candidate is aligned only if it has at least this fraction of the fingerprints expected at the minimum coverage.
_MIN_FINGERPRINT_FRACTION = 0.25
_MATCH, _PENALTY = 2, 1
_HITS_PER_BATCH = 1 << 20
_MATCHES_SCHEMA = "licenses array<struct<license string, coverage double, byte_start long, byte_end long>>"


class _LicenseMatch(NamedTuple):
    """An alignment of a template with the words at indices ``first`` to ``last``, inclusive."""

    score: int
    coverage: float
    template: int
    first: int
    last: int


class _FingerprintedTexts:
    """Word hashes and fingerprints for a batch of texts, with each fingerprint mapped to the word it starts in."""

    def __init__(self, texts: TextBatch):
        texts = texts.lowered()
        is_alnum = is_letter(texts.data) | is_digit(texts.data)
        # Typographic quotes, dashes and spaces are three-byte UTF-8 sequences starting with 0xE2 0x80.
        punctuation = np.flatnonzero(
            (texts.data[:-2] == 0xE2) & (texts.data[1:-1] == 0x80)
        )
        is_alnum[punctuation[:, None] + np.arange(3)] = False
        self.words = texts.words(is_alnum)
        self.word_hashes = texts.hashes(self.words)
        ngram_hashes = hash_ngrams(texts.data[is_alnum], GRAM)
        minimizers = find_minimizers(ngram_hashes, WINDOW)
        self._places = minimizers[flag_run_starts(minimizers)]
        self._word_places = lengths_to_offsets(self.words.ends - self.words.starts)
        self.fingerprints = ngram_hashes[self._places]

    def word_of(self, fingerprint_idx: np.ndarray | slice) -> np.ndarray:
        """Return the index of the word in which each selected fingerprint starts."""
        return (
            self._word_places.searchsorted(self._places[fingerprint_idx], side="right")
            - 1
        )


class _LicenseScanner:
    """Matches texts against licence templates using an inverted index of template fingerprints."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        hashed = [
            _FingerprintedTexts(TextBatch.of(pa.array([text]))) for _, text in templates
        ]
        if not hashed or not all(len(template.fingerprints) for template in hashed):
            raise ValueError(
                f"there must be templates, each of at least {GRAM + WINDOW - 1} letters and digits"
            )
        self.names = [name for name, _ in templates]
        self.words = [template.word_hashes for template in hashed]
        self.min_coverage = np.array(
            [
                min_coverage if len(words) > SHORT_TEMPLATE_WORDS else 1.0
                for words in self.words
            ]
        )
        n_fingerprints = np.array([len(template.fingerprints) for template in hashed])
        self.min_votes = _MIN_FINGERPRINT_FRACTION * self.min_coverage * n_fingerprints
        self.index = HashIndex(
            np.concatenate([template.fingerprints for template in hashed])
        )
        self.template_of = np.repeat(np.arange(len(hashed)), n_fingerprints)
        self.word_of = np.concatenate(
            [template.word_of(slice(None)) for template in hashed]
        )

    def __call__(self, texts: TextBatch) -> list[list[list[tuple]]]:
        docs = _FingerprintedTexts(texts)
        matches = defaultdict(list)
        for row, template, band in self._candidates(docs):
            matches[row] += self._notices(docs, row, template, band * ALIGNMENT_BAND)
        text_offsets = np.repeat(texts.offsets[:-1], np.diff(docs.words.offsets))
        starts = docs.words.starts - text_offsets
        ends = docs.words.ends - text_offsets
        return [
            [
                [
                    (self.names[m.template], m.coverage, starts[m.first], ends[m.last])
                    for m in _select_non_overlapping(matches[row])
                ]
                for row in range(len(texts))
            ]
        ]

    def _candidates(self, docs: _FingerprintedTexts) -> list[list[int]]:
        """Return each (row, template, band) with enough fingerprint hits across that diagonal band and the next."""
        hits = [np.zeros((3, 0), np.int64)]
        for fingerprint_idx, entries in self.index.hits(
            docs.fingerprints, _HITS_PER_BATCH
        ):
            word_idx = docs.word_of(fingerprint_idx)
            rows = docs.words.offsets.searchsorted(word_idx, side="right") - 1
            bands = (word_idx - self.word_of[entries]) // ALIGNMENT_BAND
            hits += [
                np.stack([rows, self.template_of[entries], bands - shift])
                for shift in (0, 1)
            ]
        hits = np.hstack(hits)
        hits = hits[:, np.lexsort(hits)]
        run_starts = np.flatnonzero(flag_run_starts(*hits))
        is_candidate = (
            np.diff(run_starts, append=hits.shape[1])
            >= self.min_votes[hits[1, run_starts]]
        )
        return hits[:, run_starts[is_candidate]].T.tolist()

    def _notices(
        self, docs: _FingerprintedTexts, row: int, template: int, diagonal: int
    ) -> Iterator[_LicenseMatch]:
        """Yield alignments that meet the minimum coverage in the band starting at ``diagonal``, best first."""
        template_words = self.words[template]
        min_coverage = self.min_coverage[template]
        word_idx = (
            diagonal
            + np.arange(len(template_words))[:, None]
            + np.arange(2 * ALIGNMENT_BAND)
        )
        in_bounds = (word_idx >= docs.words.offsets[row]) & (
            word_idx < docs.words.offsets[row + 1]
        )
        is_match = in_bounds & (
            docs.word_hashes.take(word_idx, mode="clip") == template_words[:, None]
        )
        while is_match.any(axis=1).mean() >= min_coverage:
            score, cells = _align(is_match)
            first = word_idx[cells[-1]]
            last = word_idx[cells[0]]
            if len(cells) / len(template_words) >= min_coverage:
                yield _LicenseMatch(
                    score, len(cells) / len(template_words), template, first, last
                )
            is_match &= (word_idx < first) | (word_idx > last)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    *,
    min_coverage: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column listing the notices in each full text, in order. Does not shuffle.

    ``templates`` are (licence name, notice text) pairs. Each match has a ``license``, a ``coverage`` (the fraction
    of template words matched) and a zero-based, end-exclusive span from ``byte_start`` to ``byte_end`` in the UTF-8
    text. Case, punctuation and whitespace are ignored. When matches overlap, the one with the highest alignment
    score is kept; ties go to the higher coverage, then to the earlier template.

    Null and empty texts have no matches. Duplicate rows get identical results, empty input gives empty output, and
    an existing ``licenses`` column is overwritten.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    return with_text_features(
        docs, text_col, _MATCHES_SCHEMA, _LicenseScanner(templates, min_coverage)
    )


def _align(is_match: np.ndarray) -> tuple[int, list[tuple[int, int]]]:
    """Run banded Smith-Waterman on a (word, diagonal) mask. Return the best score and its matched cells, last first."""
    match_scores = np.where(is_match, _MATCH, -_PENALTY)
    gap_costs = _PENALTY * np.arange(is_match.shape[1])
    scores = np.zeros((len(is_match) + 1, is_match.shape[1] + 1), np.int64)
    for word, word_scores in enumerate(match_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[word, :-1] + word_scores, scores[word, 1:] - _PENALTY), 0
        )
        scores[word + 1, :-1] = (
            np.maximum.accumulate(from_prev_row + gap_costs) - gap_costs
        )

    word, diagonal = divmod(int(scores.argmax()), scores.shape[1])
    best_score = int(scores[word, diagonal])
    cells = []
    while (score := scores[word, diagonal]) > 0:
        if score == scores[word - 1, diagonal] + match_scores[word - 1, diagonal]:
            word -= 1
            if is_match[word, diagonal]:
                cells.append((word, diagonal))
        elif score == scores[word - 1, diagonal + 1] - _PENALTY:
            word, diagonal = word - 1, diagonal + 1
        else:
            diagonal -= 1
    return best_score, cells


def _select_non_overlapping(matches: list[_LicenseMatch]) -> list[_LicenseMatch]:
    """Greedily select the highest-scoring non-overlapping matches and return them in text order."""
    selected, covered_words = [], set()
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.template, match.first),
    ):
        span = range(match.first, match.last + 1)
        if covered_words.isdisjoint(span):
            covered_words.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
