import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.license_templates import STANDARD_TEMPLATES
from skyledger.llm.licenses import _align, scan_licenses
from skyledger.llm.queries import license_notices, read_table
from tests.llm.support import (
    assert_passes_columns_through,
    collect_by_doc_id,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_tuples

MIT = " ".join(STANDARD_TEMPLATES[0][1].split())


def detect_notices(spark, texts, **options):
    notices_by_doc = collect_by_doc_id(
        scan_licenses(documents(spark, enumerate(texts)), **options), "licenses"
    )
    return [notices_by_doc[doc_id] for doc_id in range(len(texts))]


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal_score = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    band = [
        [0 <= i + d < len(text) and text[i + d] == a for d in range(-12, 13)]
        for i, a in enumerate(template)
    ]
    score, cells = _align(np.array(band))
    assert score == scores.max() <= 2 * len(cells) and all(
        band[word_index][diagonal] for word_index, diagonal in cells
    )


def test_detects_each_template_with_correct_span(spark):
    texts = [
        f"{generate_text(n, 3 * n)}\n{text}\n{generate_text(n + 100, 20)}"
        for n, (_, text) in enumerate(STANDARD_TEMPLATES)
    ]
    for (name, template), text, (notice,) in zip(
        STANDARD_TEMPLATES, texts, detect_notices(spark, texts)
    ):
        assert (notice["license"], notice["coverage"]) == (name, 1)
        assert text.encode()[
            notice["byte_start"] : notice["byte_end"]
        ].decode() == template.rstrip("./")


def test_coverage_of_edited_and_partial_notices(spark):
    commented_text = "\n * ".join(MIT.upper().replace('"', "”").split())
    text_with_insertion = MIT.replace(
        "conditions:", f"conditions: {generate_text(0, 12)}"
    )
    notices_by_doc = detect_notices(
        spark,
        [
            commented_text,
            text_with_insertion,
            replace_random_words(MIT, 16, 0),
            MIT[:760],
            MIT[:300],
        ],
    )
    coverages = [
        [notice["coverage"] for notice in notices] for notices in notices_by_doc
    ]
    assert coverages == [
        [1],
        [1],
        [pytest.approx(0.9, abs=0.02)],
        [pytest.approx(0.7, abs=0.03)],
        [],
    ]


def test_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        "All rights",
        "reserved",
        "under the Foo License",
        "All rights reserved. " * 40,
    ]
    notices_by_doc = detect_notices(
        spark, [*texts, f"{MIT} {generate_text(0, 100_000)} {MIT}", MIT, MIT]
    )
    assert [len(notices) for notices in notices_by_doc] == [
        0,
        0,
        0,
        0,
        0,
        40,
        2,
        1,
        1,
    ] and notices_by_doc[-1] == notices_by_doc[-2]


def test_custom_template_tie_breaking_and_validation(spark):
    templates = [("first", "for family use only"), ("second", "For family use only!")]
    assert (
        detect_notices(spark, ["Meant for family use only."], templates=templates)[0][
            0
        ]["license"]
        == "first"
    )
    with pytest.raises(ValueError):
        detect_notices(spark, [""], templates=[("short", "MIT")])


def test_corpus_notices_match_substring_search(spark, data_dir):
    license_phrases = {
        "GPL-3.0-only": "GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0.",
        "MIT": "under the MIT License.",
        "Apache-2.0": "Apache License, Version 2.0.",
    }
    rows = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, name)
        for doc_id, text in rows
        for name, phrase in license_phrases.items()
        if phrase in text
    ]
    assert expected and collect_sorted_tuples(
        license_notices(spark, data_dir), "doc_id", "license"
    ) == sorted(expected)


def test_passes_columns_through(spark):
    assert_passes_columns_through(
        scan_licenses,
        documents(spark, [(None, MIT)]),
        ["licenses"],
        ["license", "coverage"],
    )
