"""Token counts under a unigram model (Kudo, 2018), computed by dynamic programming over a trie.

The distinct pre-tokens in a batch of documents are inserted into a byte trie. Each node stores the score and token
count of its prefix's best segmentation, and the forward score over all segmentations, computed from its ancestors.
Shared prefixes are therefore scored only once, and a document's totals are the sums over its terminal nodes.

Unspaced scripts and encoded data produce long pre-tokens with no shared prefixes. These are split into chunks between
bytes that are never adjacent in a piece. Every segmentation has a boundary there, so the totals are unchanged.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    flag_run_starts,
    find_sorted,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from skyledger.llm.texts import TextBatch, with_text_features

# Larger batches share more prefixes.
_SLICE_BYTES = 2 << 20
# Pre-tokens of up to this many bytes are inserted without splitting.
WHOLE_BYTES = 32
# Log-probability penalty for an out-of-vocabulary byte, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0


class _Trie(NamedTuple):
    """Byte trie with nodes numbered breadth-first from root 0. Nodes at depth ``d`` start at ``levels[d]``.

    A node's key is ``256 * parent + byte``, so ``keys`` is sorted. ``terminals`` holds each text's terminal node.
    """

    keys: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray


class Vocabulary:
    """Pieces and their log-probabilities, with byte fallback so that any text can be segmented.

    Pieces are stored reversed in a trie, so they can be matched against a node's ancestors.
    ``joins[a, b]`` is true if any piece contains byte ``a`` immediately followed by ``b``.
    """

    def __init__(self, log_probs: dict[bytes, float]):
        unknown_log_prob = min(log_probs.values(), default=0.0) - _UNKNOWN_PENALTY
        pieces = {bytes([byte]): unknown_log_prob for byte in range(256)} | log_probs
        self.trie = _build_trie(
            TextBatch.of(pa.array([piece[::-1] for piece in pieces], pa.binary()))
        )
        self.log_probs = np.full(len(self.trie.keys), -np.inf)
        self.log_probs[self.trie.terminals] = list(pieces.values())
        self.joins, bigram_keys = (
            np.zeros((256, 256), bool),
            self.trie.keys[self.trie.levels[2] :],
        )
        self.joins[bigram_keys & 255, self.trie.keys[bigram_keys >> 8] & 255] = True


def read_sentencepiece_model(model_path: str) -> dict[bytes, float]:
    """Read pieces and log-probabilities from a SentencePiece model file, converting space markers to plain spaces.

    Unigram scores are used as is. BPE models only rank their pieces, so probabilities are estimated with Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return {
        model.id_to_piece(piece_id).replace("▁", " ").encode(): score
        for piece_id, score in zip(ids, scores.tolist())
    }


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens``, ``best_log_prob`` and ``log_likelihood`` for each text, without a shuffle.

    As in SentencePiece, a space is prepended to the text. A pre-token is a line feed, or a run of other bytes with its
    leading spaces. ``n_tokens`` and ``best_log_prob`` describe the most likely segmentation, with ties broken by
    fewest tokens; ``log_likelihood`` sums over all segmentations.

    Null and empty texts get zeros. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with these names are replaced.
    """

    def compute_token_stats(texts: TextBatch) -> list[np.ndarray]:
        pretokens, n_pretokens = _pretokenise(texts)
        distinct, inverse = pretokens.distinct()
        rows = lengths_to_run_ids(n_pretokens)
        n_tokens, *scores = (
            np.bincount(rows, values[inverse], len(texts))
            for values in _totals(distinct, vocabulary)
        )
        return [n_pretokens, n_tokens.astype(np.int64), *scores]

    prefixed_text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), text_col))
    schema = (
        "n_pretokens long, n_tokens long, best_log_prob double, log_likelihood double"
    )
    return with_text_features(
        docs, prefixed_text, schema, compute_token_stats, _SLICE_BYTES
    )


def _pretokenise(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    """Return the pre-tokens, which share the input buffer, and the number of pre-tokens per text."""
    is_space = texts.data == ord(" ")
    is_newline = texts.data == ord("\n")
    is_boundary = np.append(is_newline, True)
    is_boundary[1:-1] |= is_newline[:-1] | is_space[1:] & ~is_space[:-1]
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return TextBatch(texts.data, offsets), np.diff(offsets.searchsorted(texts.offsets))


def _totals(pretokens: TextBatch, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return each pre-token's token count, best score and forward score, summed over its chunks."""
    is_boundary = np.append(
        np.repeat(pretokens.lengths > WHOLE_BYTES, pretokens.lengths), True
    )
    is_boundary[1:-1] &= ~vocabulary.joins[pretokens.data[:-1], pretokens.data[1:]]
    is_boundary[pretokens.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    trie = _build_trie(TextBatch(pretokens.data, offsets))
    pretoken_ids = pretokens.rows_at(offsets[:-1])
    return [
        np.bincount(pretoken_ids, values[trie.terminals], len(pretokens))
        for values in _score_nodes(trie, vocabulary)
    ]


def _build_trie(texts: TextBatch) -> _Trie:
    """Build a trie one level at a time. Texts are sorted first so that shared prefixes are adjacent."""
    lengths = texts.lengths
    terminals = np.zeros(len(texts), np.int64)
    rows = pc.sort_indices(texts.to_arrow()).to_numpy().astype(np.int64)
    levels, n_nodes = [np.array([-1])], 1
    for depth in range(lengths.max(initial=0)):
        rows = rows[lengths[rows] > depth]
        keys = terminals[rows] * 256 + texts.data[texts.offsets[rows] + depth]
        is_new = flag_run_starts(keys)
        terminals[rows] = n_nodes - 1 + is_new.cumsum()
        levels.append(keys[is_new])
        n_nodes += len(levels[-1])
    return _Trie(
        np.concatenate(levels),
        lengths_to_offsets([len(level) for level in levels]),
        terminals,
    )


def _build_lattice_arcs(
    trie: _Trie, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the end node, source ancestor and score of every matching piece, sorted by end node."""
    nodes = np.arange(1, len(trie.keys))
    sources = nodes
    states = np.zeros_like(nodes)
    arcs = [(nodes[:0], nodes[:0], np.zeros(0))]
    while len(nodes):
        keys = trie.keys[sources]
        matched, states = find_sorted(vocabulary.trie.keys, states * 256 + (keys & 255))
        nodes = nodes[matched]
        sources = keys[matched] >> 8
        scores = vocabulary.log_probs[states]
        is_piece = scores > -np.inf
        can_extend = sources > 0
        arcs.append((nodes[is_piece], sources[is_piece], scores[is_piece]))
        nodes = nodes[can_extend]
        sources = sources[can_extend]
        states = states[can_extend]
    nodes, sources, scores = map(np.concatenate, zip(*arcs))
    order = np.argsort(nodes, kind="stable")
    return nodes[order], sources[order], scores[order]


def _score_nodes(
    trie: _Trie, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each node's token count, best (Viterbi) score and forward score."""
    nodes, sources, scores = _build_lattice_arcs(trie, vocabulary)
    arc_offsets = lengths_to_offsets(np.bincount(nodes, minlength=len(trie.keys)))
    n_tokens, best, forward = np.zeros((3, len(trie.keys)))
    for start, end in pairwise(trie.levels[1:].tolist()):
        arcs = slice(arc_offsets[start], arc_offsets[end])
        group_starts = arc_offsets[start:end] - arc_offsets[start]
        path_scores = best[sources[arcs]] + scores[arcs]
        best[start:end] = np.maximum.reduceat(path_scores, group_starts)
        path_lengths = np.where(
            path_scores == best[nodes[arcs]], n_tokens[sources[arcs]] + 1, np.inf
        )
        n_tokens[start:end] = np.minimum.reduceat(path_lengths, group_starts)
        forward[start:end] = np.logaddexp.reduceat(
            forward[sources[arcs]] + scores[arcs], group_starts
        )
    return n_tokens, best, forward
