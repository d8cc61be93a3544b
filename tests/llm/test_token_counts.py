import base64
import os
import re
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from skyledger.llm.queries import VOCABULARY_FILE, document_token_counts, read_table
from skyledger.llm.token_counts import (
    Vocabulary,
    count_tokens,
    read_sentencepiece_model,
)
from tests.llm.support import assert_passes_columns_through, documents, generate_text
from tests.support import collect_sorted_tuples

COUNT_COLUMNS = ["n_pretokens", "n_tokens", "best_log_prob", "log_likelihood"]


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)


def brute_force_token_counts(texts, pieces):
    """Yield reference counts and scores by segmenting each full text independently, without a trie or pre-tokenization."""
    pieces = {bytes([byte]): min(pieces.values()) - 10 for byte in range(256)} | pieces
    max_piece_len = max(map(len, pieces))
    for text in texts:
        data, viterbi, forward = f" {text}".encode() if text else b"", [(0.0, 0)], [0.0]
        for end in range(1, len(data) + 1):
            arcs = [
                (start, pieces[data[start:end]])
                for start in range(max(end - max_piece_len, 0), end)
                if data[start:end] in pieces
            ]
            viterbi.append(
                max(
                    (viterbi[start][0] + score, viterbi[start][1] - 1)
                    for start, score in arcs
                )
            )
            forward.append(
                np.logaddexp.reduce([forward[start] + score for start, score in arcs])
            )
        yield len(re.findall(rb" *[^ \n]+| +|\n", data)), -viterbi[-1][1], viterbi[-1][
            0
        ], forward[-1]


def test_corpus_and_edge_case_texts_match_brute_force(spark, data_dir, model_path):
    texts = [row.text for row in read_table(spark, data_dir, "documents").take(8)]
    texts += [
        None,
        "",
        " ",
        "\n\n a  b \n",
        "the theme then the",
        "日本語 🦉\0\t",
        "ab" * 2000,
        generate_text(0, 5000),
        texts[0],
    ]
    pieces = read_sentencepiece_model(model_path)
    counts_df = (
        count_tokens(documents(spark, enumerate(texts)), Vocabulary(pieces))
        .orderBy("doc_id")
        .select(COUNT_COLUMNS)
    )
    assert np.array(counts_df.collect()) == pytest.approx(
        np.array(list(brute_force_token_counts(texts, pieces))), rel=1e-9
    )


def test_long_texts_without_spaces_match_brute_force(spark, model_path):
    rng = np.random.default_rng(0)
    pieces = read_sentencepiece_model(model_path)
    # Synthetic inputs: CJK ideographs, base64-encoded bytes and concatenated words.
    ideographs = "".join(map(chr, rng.integers(0x4E00, 0x5400, 2000)))
    texts = [
        ideographs,
        base64.b64encode(rng.bytes(4000)).decode(),
        generate_text(1, 800).replace(" ", ""),
        "7" * 1000,
    ]
    counts_df = count_tokens(
        documents(spark, enumerate([*texts, "7" * 1_001_000])), Vocabulary(pieces)
    )
    *counts, longest_doc = counts_df.orderBy("doc_id").select(COUNT_COLUMNS).collect()
    assert np.array(counts) == pytest.approx(
        np.array(list(brute_force_token_counts(texts, pieces))), rel=1e-9
    )
    assert (longest_doc.n_pretokens, longest_doc.n_tokens) == (
        1,
        counts[-1].n_tokens + 1_000_000,
    )


def test_segmentation_ties_are_broken_by_fewest_tokens(spark):
    vocabulary = Vocabulary({b" ": -1, b"a": -1, b"b": -1, b"ab": -2})
    row = (
        count_tokens(documents(spark, [(1, "ab")]), vocabulary)
        .select(COUNT_COLUMNS)
        .first()
    )
    assert tuple(row) == pytest.approx((1, 2, -3, -3 + np.log(2)))


def test_token_counts_approximate_sentencepiece(spark, data_dir, model_path):
    texts = [
        text
        for _, text in collect_sorted_tuples(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = [
        len(tokens)
        for tokens in sentencepiece.SentencePieceProcessor(
            model_file=model_path
        ).encode(texts)
    ]
    counts = [
        count
        for _, count in collect_sorted_tuples(
            document_token_counts(spark, data_dir), "doc_id", "n_tokens"
        )
    ]
    assert sum(counts) == pytest.approx(
        sum(expected), rel=0.05
    ) and counts == pytest.approx(expected, rel=0.25, abs=2)


def test_preserves_input_columns(spark):
    docs = documents(spark, [(None, "a b")])
    assert_passes_columns_through(
        lambda df: count_tokens(df, Vocabulary({})), docs, COUNT_COLUMNS
    )
