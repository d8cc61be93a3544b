import random
import re
from functools import partial

import numpy as np
import pytest

from skyledger.llm import decontamination
from skyledger.llm.decontamination import drop_contaminated, find_benchmark_items
from skyledger.llm.queries import benchmark_leaks, read_table
from tests.llm.support import (
    assert_passes_columns_through,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_tuples


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def normalize_text(data):
    return b" ".join(data.lower().split())


def edit_distance(pattern, text, anywhere):
    text, offsets = np.frombuffer(text, np.uint8), np.arange(len(text) + 1)
    row = offsets * (not anywhere)
    for i, byte in enumerate(pattern, 1):
        row = np.concatenate([[i], np.minimum(row[:-1] + (text != byte), row[1:] + 1)])
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min() if anywhere else row[-1]


def add_typos(text, n_edits, rng):
    """Apply ``n_edits`` random character deletions, substitutions or insertions."""
    for _ in range(n_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "#", f"#{text[index]}"]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_fuzzy_search_matches_reference_edit_distance(spark, error_rate):
    rng = random.Random(0)
    items = [
        generate_text(seed, n_words) for seed, n_words in enumerate([5, 9, 10, 20, 60])
    ]
    texts = [
        f"{generate_text(100 + n, n % 3 * 9)} {add_typos(item, rng.randint(0, int(2 * error_rate * len(item)) + 2), rng)}"
        f"{generate_text(200 + n, n % 2 * 9)}"
        for n, item in enumerate(items * 12)
    ]
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    result_df = find_benchmark_items(
        documents(spark, enumerate(texts)), benchmark_df, error_rate=error_rate
    )

    patterns = [normalize_text(item.encode()) for item in items]
    n_matches = 0
    for doc_id, matches in collect_by_doc_id(result_df, "benchmark_items").items():
        text_bytes = texts[doc_id].encode()
        distances = [
            edit_distance(pattern, normalize_text(text_bytes), anywhere=True)
            for pattern in patterns
        ]
        expected = [
            (n, distance)
            for n, distance in enumerate(distances)
            if distance <= error_rate * len(patterns[n]) + 1e-9
        ]
        assert [(match["item_id"], match["distance"]) for match in matches] == expected
        for match in matches:
            span = text_bytes[match["byte_start"] : match["byte_end"]]
            assert (
                edit_distance(
                    patterns[match["item_id"]], re.sub(rb"\s+", b" ", span), False
                )
                == match["distance"]
            )
        n_matches += len(matches)
    assert 10 < n_matches < len(texts)


def test_handles_edge_case_texts_and_items_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 100)
    item = "what is the boiling point of water"
    other_item = "name the longest river of the old world"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, other_item),
            (None, other_item),
            (3, None),
            (4, ""),
            (5, "water"),
        ],
    )
    long_text = generate_text(0, 100_000)
    texts = [
        None,
        "",
        item[:17],
        item[17:],
        f" WHAT  is\n\nthe{item[11:]}",
        f"{item} {item} {other_item}",
        f"{long_text} {item}",
    ]
    matches_by_doc = collect_by_doc_id(
        find_benchmark_items(documents(spark, enumerate(texts)), benchmark_df),
        "benchmark_items",
    )
    assert [
        [tuple(match.values()) for match in matches_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ] == [
        *[[]] * 4,
        [(1, 0, 1, 37)],
        [(None, 0, 70, 109), (1, 0, 0, 34), (2, 0, 70, 109)],
        [(1, 0, len(long_text.encode()) + 1, len(long_text.encode()) + 35)],
    ]


def test_repetitive_text_yields_single_match(spark):
    result_df = find_benchmark_items(
        documents(spark, [(1, "ab" * 50_000)]),
        make_benchmark_df(spark, [(7, "ba" * 40)]),
    )
    assert result_df.first().benchmark_items == [(7, 0, 1, 81)]


def test_corpus_leaks_match_substring_search(spark, data_dir):
    texts = {
        row.doc_id: normalize_text(row.text.encode())
        for row in read_table(spark, data_dir, "documents").collect()
    }
    items = {
        item_id: normalize_text(text.encode())
        for item_id, text in read_table(spark, data_dir, "benchmark").collect()
    }
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    leaks = collect_sorted_tuples(
        benchmark_leaks(spark, data_dir), "doc_id", "item_id", "distance"
    )
    assert expected and [leak[:2] for leak in leaks if leak[2] == 0] == sorted(expected)
    assert all(
        edit_distance(items[item_id], texts[doc_id], anywhere=True) == distance
        for doc_id, item_id, distance in leaks
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, generate_text(1, 30)),
        (2, generate_text(2, 30)),
        (2, generate_text(2, 30)),
        (None, None),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "0 AS benchmark_items", "1 AS doc", "2 AS row"
    )
    assert collect_sorted_tuples(
        drop_contaminated(
            docs_df, make_benchmark_df(spark, [(0, generate_text(1, 20))])
        )
    ) == collect_sorted_tuples(docs_df.offset(1))
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == collect_sorted_tuples(docs_df)


def test_passes_columns_through(spark):
    docs_df = documents(spark, [(1, generate_text(1, 30))])
    benchmark_df = make_benchmark_df(spark, [(0, generate_text(1, 20))])
    transform = partial(find_benchmark_items, benchmark=benchmark_df)
    assert_passes_columns_through(
        transform, docs_df, ["benchmark_items"], ["item_id", "row", "found_0"]
    )
