import zlib

import numpy as np
import pytest

from skyledger.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    identify_language,
    train_language_model,
)
from skyledger.llm.queries import document_languages, read_table
from tests.llm.support import (
    assert_passes_columns_through,
    collect_by_doc_id,
    documents,
)


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return read_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus, n_steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [rng.normal(size=(width, 256, 3)) for width in (2, 4)]
    model = LanguageModel(
        ["a", "b", "c"], filter_banks, rng.normal(0, 0.2, (6, 3)), np.zeros(3)
    )
    windows = rng.integers(0, 256, (5, WINDOW_BYTES), dtype=np.uint8)
    targets = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(5), targets]).mean()

    for weights, gradient in zip(
        [*filter_banks, model.dense, model.bias], model.gradients(windows, targets)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_accuracy_without_label_leakage(spark, corpus, tmp_path):
    true_labels = collect_by_doc_id(corpus, "lang")
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_df = corpus.selectExpr(
        "doc_id", "text", f"IF(doc_id IN {tuple(held_out_ids)}, 'hidden', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))

    rows = document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids and len(
        rows
    ) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "hidden" for row in rows)


def test_handles_edge_case_texts(spark, corpus, model):
    english, german = (
        " ".join(row.text for row in corpus.filter(f"lang = '{lang}'").take(20))
        for lang in ("en", "de")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34 ... €€"),
        (4, english[:3000] + german * 30),
        *[(None, english)] * 2,
    ]
    result = (
        identify_language(documents(spark, rows), model)
        .select("doc_id", "lang_pred", "lang_score")
        .collect()
    )
    assert [tuple(row) for row in result[:3]] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
    ]
    assert (
        result[3].lang_pred == "de"
        and result[4].lang_pred == "en"
        and result[4] == result[5]
    )


def test_trains_with_single_language_or_no_labels(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None), (3, "more")])
    single_lang_model = train_language_model(
        docs_df.selectExpr(
            "*", "element_at(array('xx', 'yy', NULL), int(doc_id)) AS lang"
        )
    )
    assert collect_by_doc_id(
        identify_language(docs_df, single_lang_model), "lang_pred"
    ) == {1: "xx", 2: "und", 3: "xx"}
    empty_model = train_language_model(docs_df.selectExpr("*", "string(NULL) AS lang"))
    assert set(
        collect_by_doc_id(identify_language(docs_df, empty_model), "lang_pred").values()
    ) == {"und"}


def test_tie_resolves_to_first_language(spark):
    uniform_model = LanguageModel(
        ["a", "b"], [np.ones((2, 256, 1))], np.ones((1, 2)), np.zeros(2)
    )
    assert identify_language(documents(spark, [(1, "word")]), uniform_model).first()[
        2:
    ] == ("a", 0.5)


def test_passes_columns_through(spark, model):
    docs_df = documents(spark, [(1, "the end")])
    assert_passes_columns_through(
        lambda df: identify_language(df, model), docs_df, ["lang_pred", "lang_score"]
    )
