import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import string_kernel
from skyledger.llm.quality import score_quality, train_quality_model
from skyledger.llm.queries import document_quality, document_toxicity, read_table
from skyledger.llm.texts import TextBatch
from skyledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    assert_passes_columns_through,
    collect_by_doc_id,
    documents,
    generate_text,
)

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
WORDS = st.text("abé", min_size=1, max_size=12)


def make_labels_df(spark, label_col, values):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id long, {label_col} int"
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    words = [*INSULTS, *[""] * 8] * 20
    texts = [
        f"{generate_text(n, 9)}. {generate_text(n + 500, 4)} {word} {generate_text(n + 900, 5)}."
        for n, word in enumerate(words)
    ]
    labels_df = make_labels_df(spark, "toxic", [int(word != "") for word in words])
    return train_toxicity_model(documents(spark, enumerate(texts)), labels_df)


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        (
            generate_text(n, 80)
            if n % 2
            else generate_text(n, 80).upper().replace(" ", "!! ")
        )
        for n in range(100)
    ]
    return train_quality_model(
        documents(spark, enumerate(texts)),
        make_labels_df(spark, "quality", [0, 1] * 50),
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds"),
    [(document_quality, "quality", 0, 5), (document_toxicity, "toxic", 2, 4)],
)
def test_held_out_accuracy_without_label_leakage(
    spark, large_data_dir, tmp_path, query, label, fold, n_folds
):
    true_labels = collect_by_doc_id(read_table(spark, large_data_dir, "labels"), label)
    held_out_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    }
    flipped_labels = [
        (doc_id, 1 - value if doc_id in held_out_ids else value)
        for doc_id, value in true_labels.items()
    ]
    spark.createDataFrame(flipped_labels, f"doc_id long, {label} int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_data_dir}/documents.parquet")

    rows = query(spark, str(tmp_path)).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion.total() == len(held_out_ids)
    assert (
        np.mean(
            [
                confusion[value, value] / (confusion[value, 0] + confusion[value, 1])
                for value in (0, 1)
            ]
        )
        > 0.95
    )


@settings(deadline=None, max_examples=30)
@given(st.lists(WORDS | st.just(""), max_size=6), st.lists(WORDS, max_size=3))
def test_kernel_matches_brute_force_subsequence_enumeration(words, landmarks):
    def unit_vector(word):
        padded, weights = f" {word} ".encode(), Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= string_kernel.MAX_GAP:
                weights[padded[i], padded[j], padded[k]] += string_kernel.DECAY ** (
                    k - i - 2
                )
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    def cosine(a, b):
        return sum(
            weight * unit_vector(b).get(key, 0)
            for key, weight in unit_vector(a).items()
        )

    kernel = string_kernel.LandmarkKernel(
        TextBatch.of(pa.array(landmarks, pa.string()))
    )
    expected = [
        cosine(word, landmark) ** string_kernel.SHARPNESS
        for word in words
        for landmark in landmarks
    ]
    assert kernel.matrix(
        TextBatch.of(pa.array(words, pa.string()))
    ).ravel() == pytest.approx(expected, abs=1e-5)


def test_detects_obfuscated_insults(spark, toxicity_model):
    obfuscated = ["idiot", "IDIOT!!", "i.d.i.o.t", "s t u p i d", "stu*pid"]
    obfuscated += ["stuupid", "idi0ot", "worthhless", "pathetc"]
    benign = ["idiom", "studio", "worth", "path", "riot"]
    docs_df = documents(
        spark,
        enumerate(
            f"{generate_text(2000, 6)} {word} {generate_text(2001, 6)}."
            for word in obfuscated + benign
        ),
    )
    scores = collect_by_doc_id(
        score_toxicity(docs_df, toxicity_model), "toxicity_score"
    )
    assert [
        word for n, word in enumerate(obfuscated + benign) if scores[n] >= 0.3
    ] == obfuscated


def test_learns_insult_from_three_positive_examples(spark):
    docs_df = documents(
        spark,
        [(n, f"{generate_text(n, 8)} {'idiot' * (n % 6 == 0)}") for n in range(24)],
    )
    model = train_toxicity_model(
        docs_df, make_labels_df(spark, "toxic", [1, 0, 0, 0, 0, 0] * 3)
    )
    scores = collect_by_doc_id(score_toxicity(docs_df, model), "toxicity_score")
    assert [n for n in range(24) if scores[n] >= 0.3] == [0, 6, 12, 18]


def test_toxicity_handles_edge_case_texts(spark, toxicity_model):
    long_text = generate_text(3000, 100_000)
    rows = [
        *enumerate([None, "", " .. ", long_text, "x" * 100_000, f"{long_text} idiot"]),
        *[(None, "stupid")] * 2,
    ]
    scores = [
        row.toxicity_score
        for row in score_toxicity(documents(spark, rows), toxicity_model).collect()
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and max(scores[3:5]) < 0.3 < min(scores[5:])
        and scores[6] == scores[7]
    )


def test_quality_handles_edge_case_texts(spark, quality_model):
    low_quality_text = f"{generate_text(200, 300)} {generate_text(201, 100_000).upper().replace(' ', '!! ')}"
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, low_quality_text),
        (4, generate_text(202, 100_000)),
        *[(None, generate_text(203, 60))] * 2,
    ]
    scored_df = score_quality(documents(spark, rows), quality_model).drop("text")
    assert [row.quality_score for row in scored_df.collect()] == [0, 0, 0, 0, 1, 1, 1]


def test_quality_score_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, [(0, "the same words"), (1, "the same words")])
    model = train_quality_model(docs_df, make_labels_df(spark, "quality", [0, 1]))
    assert collect_by_doc_id(
        score_quality(docs_df, model, n_neighbours=1), "quality_score"
    ) == {0: 0.5, 1: 0.5}


@pytest.mark.parametrize(
    ("given_labels", "quality", "toxic"),
    [([], 0.5, False), ([0, 0], 0, False), ([1, 1], 1, True)],
)
def test_trains_with_single_class_or_no_labels(spark, given_labels, quality, toxic):
    docs_df = documents(spark, [(0, generate_text(0, 20)), (1, generate_text(1, 20))])
    model = train_quality_model(docs_df, make_labels_df(spark, "quality", given_labels))
    assert collect_by_doc_id(score_quality(docs_df, model), "quality_score") == {
        0: quality,
        1: quality,
    }
    model = train_toxicity_model(docs_df, make_labels_df(spark, "toxic", given_labels))
    assert {
        score > 0.5
        for score in collect_by_doc_id(
            score_toxicity(docs_df, model), "toxicity_score"
        ).values()
    } == {toxic}


def test_passes_columns_through(spark, quality_model, toxicity_model):
    docs_df = documents(spark, [(1, "the end")])
    assert_passes_columns_through(
        lambda df: score_quality(df, quality_model),
        docs_df,
        ["quality_score"],
        ["label"],
    )
    assert_passes_columns_through(
        lambda df: score_toxicity(df, toxicity_model),
        docs_df,
        ["toxicity_score"],
        ["id"],
    )
