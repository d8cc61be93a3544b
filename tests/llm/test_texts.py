import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.arrays import HashIndex, hash_ngrams, find_minimizers
from skyledger.llm.texts import TextBatch
from skyledger.llm.training import sample_labelled_texts, sample_labelled
from tests.llm.support import documents, generate_text, replace_random_words


@given(
    st.lists(st.none() | st.text("abAB é\0\t\n\x0b\x1c\xa0", max_size=40)),
    st.integers(1, 50),
)
def test_tokenization_matches_regex_and_hashes_identify_words(values, slice_bytes):
    tokenized, word_hashes = [], []
    for _, texts in TextBatch.of(pa.array([None, *values], pa.string())[1:]).slices(
        slice_bytes
    ):
        words, lowered = texts.words(), texts.lowered()
        word_bytes = [
            lowered.data[start:end].tobytes()
            for start, end in zip(words.starts, words.ends)
        ]
        tokenized += [
            word_bytes[start:end]
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
        word_hashes += zip(word_bytes, lowered.hashes(words))
    assert tokenized == [
        re.findall(rb"[^\x20\x09-\x0D]+", (value or "").encode().lower())
        for value in values
    ]
    assert (
        len(set(word_hashes))
        == len({word for word, _ in word_hashes})
        == len({value for _, value in word_hashes})
    )


@given(st.text("ab", max_size=60), st.integers(1, 13), st.integers(1, 9))
def test_ngram_hashes_and_minimizers_match_brute_force(text, length, window):
    hashes = hash_ngrams(np.frombuffer(text.encode(), np.uint8), length)
    ngrams = [text[start : start + length] for start in range(len(text) - length + 1)]
    assert len(hashes) == len(ngrams) and len(set(zip(ngrams, hashes))) == len(
        set(ngrams)
    ) == len(set(hashes))
    expected = [
        start + (hashes[start : start + window] >> 32).argmin()
        for start in range(len(hashes) - window + 1)
    ]
    assert find_minimizers(hashes, window).tolist() == expected


@given(st.text("abc", max_size=30), st.text("abcd", max_size=30))
def test_hash_index_finds_all_matching_pairs(indexed_text, query_text):
    indexed_hashes, query_hashes = (
        hash_ngrams(np.frombuffer(text.encode(), np.uint8), 1)
        for text in (indexed_text, query_text)
    )
    matches = [
        pair
        for positions, entries in HashIndex(indexed_hashes).hits(query_hashes, 7)
        for pair in zip(positions, entries)
    ]
    assert matches == [
        (i, j)
        for i, a in enumerate(query_text)
        for j, b in enumerate(indexed_text)
        if a == b
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "int(id % 100 = 0) AS label")
    sample = sample_labelled(df, 300, balanced=True).collect()
    assert 240 < len(sample) <= 300 and 110 < sum(row.label for row in sample) < 190
    assert 15_000 < sum(row.weight for row in sample) < 25_000
    assert sample_labelled(df.repartition(5), 300, balanced=True).collect() == sample


def test_sample_excludes_near_duplicates_and_invalid_labels(spark):
    near_duplicates = [
        (100 + seed, replace_random_words(generate_text(0, 400), 1, seed))
        for seed in range(50)
    ]
    docs = documents(
        spark,
        [
            *near_duplicates,
            (1, generate_text(1, 50)),
            (1, generate_text(1, 50)),
            (2, generate_text(2, 50)),
            (3, None),
            (None, "x"),
        ],
    )
    label_rows = [
        *((doc_id, 1) for doc_id, _ in near_duplicates),
        (1, 0),
        (1, 1),
        (2, 7),
        (2, None),
        (3, 0),
        (4, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, mark int")
    sample = sample_labelled_texts(
        docs, labels, "mark", 1000, balanced=False, id_col="doc_id", text_col="text"
    )
    assert sorted((row.id, row.label) for row in sample.collect()) == [
        (1, 1),
        (3, 0),
        (100, 1),
    ]
