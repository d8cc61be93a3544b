import hashlib
import random

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from skyledger.llm import repeated_spans
from skyledger.llm.queries import read_table, repeated_span_totals
from skyledger.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from skyledger.llm.run_length_index import RunLengthIndex
from skyledger.llm.texts import TextBatch
from tests.llm.support import (
    assert_passes_columns_through,
    collect_by_doc_id,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_tuples

TEXT_LISTS = st.lists(
    st.text("ab\0", max_size=70) | st.text("a", max_size=70), max_size=5
)


def make_texts(values):
    return TextBatch.of(pa.array(values, pa.string()))


def brute_force_spans(rows, length):
    seen, spans = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        doc_spans = spans.setdefault(doc_id, [])
        for start in range(len(data) - length + 1):
            if data[start : start + length] not in seen:
                seen.add(data[start : start + length])
            elif doc_spans and start <= doc_spans[-1]["end"]:
                doc_spans[-1]["end"] = start + length
            else:
                doc_spans.append({"start": start, "end": start + length})
    return spans


@settings(deadline=None)
@given(TEXT_LISTS, TEXT_LISTS, st.integers(1, 24))
@example(["same end", "other", "same end", "other", "same end"], ["the same end"], 4)
def test_run_length_index_matches_naive_search(indexed_texts, query_texts, depth):
    index = RunLengthIndex(make_texts(indexed_texts), depth)
    suffixes = [
        text[start : start + depth]
        for text in query_texts
        for start in range(len(text))
    ]
    match_lengths = [
        max(n for n in range(len(suffix) + 1) if suffix[:n] in "|".join(indexed_texts))
        for suffix in suffixes
    ]
    assert index.matching_statistics(make_texts(query_texts)).tolist() == match_lengths
    windows = [
        text[start : start + depth]
        for text in indexed_texts
        for start in range(len(text))
    ]
    assert index.repeats().tolist() == [
        len(window) == depth and window in windows[:i]
        for i, window in enumerate(windows)
    ]


def test_duplicate_texts_add_few_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex(make_texts([generate_text(0, 300)] * n_copies), 100)
        for n_copies in (1, 30)
    )
    assert len(duplicated_index.keys) < len(single_index.keys) + 40


def test_corpus_span_totals_match_brute_force(spark, data_dir):
    rows = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    spans, expected = brute_force_spans(rows, 100), []
    for doc_id, text in rows:
        deduplicated = bytearray(text.encode())
        for span in reversed(spans[doc_id]):
            del deduplicated[span["start"] : span["end"]]
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans[doc_id]),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert collect_sorted_tuples(repeated_span_totals(spark, data_dir)) == expected


def test_multi_shard_groups_and_edge_cases_match_brute_force(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name, value in {
        "PIECE_WINDOWS": 64,
        "SHARD_BYTES": 3840,
        "BLOCK_SEEDS": 5000,
    }.items():
        monkeypatch.setattr(repeated_spans, name, value)
    rng = random.Random(0)
    texts = [
        *(
            f"{generate_text(seed, 4)} {generate_text(-1000, 12)} {generate_text(seed + 1000, 4)}"
            for seed in range(600)
        ),
        *(replace_random_words(generate_text(2000, 40), 2, seed) for seed in range(60)),
        *("".join(rng.choices("ab", [9, 1], k=300)) for _ in range(30)),
        *[generate_text(2001, 30)] * 50,
        *(
            None,
            "",
            "z" * 19,
            "y" * 20,
            "w" * 21,
            "é" * 4000,
            generate_text(2002, 3000) * 2,
        ),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    spans_df = find_repeated_spans(documents(spark, rows + rows[:40]), min_bytes=20)
    assert spans_df.count() == len(rows) + 40 and collect_by_doc_id(
        spans_df, "repeated_spans"
    ) == brute_force_spans(rows, 20)


def test_span_removal_respects_utf8_boundaries_and_preserves_edge_case_rows(spark):
    shared = "0123456789"
    rows = [
        *[(1, f"é{shared}é")] * 2,
        (2, f"aĩ{shared}èz"),
        (3, shared),
        (None, shared),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeated_spans(documents(spark, rows), min_bytes=10)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[4],
        *rows[:2],
        (2, "aĩèz"),
        (3, ""),
        *rows[5:],
    ]
    assert collect_by_doc_id(deduplicated_df, "repeated_spans")[2] == [
        {"start": 2, "end": 14}
    ]


def test_preserves_input_columns(spark):
    docs = documents(spark, [(1, "a" * 200)])
    assert_passes_columns_through(
        find_repeated_spans,
        docs,
        ["repeated_spans"],
        ["id", "version", "start", "spans"],
    )
