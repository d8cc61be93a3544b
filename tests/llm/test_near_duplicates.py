import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from skyledger.llm import hyperminhash, near_duplicates
from skyledger.llm.arrays import splitmix64, lengths_to_run_ids
from skyledger.llm.execution import ScratchSpace
from skyledger.llm.linking import find_component_roots
from skyledger.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from skyledger.llm.queries import near_duplicate_components, read_table
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import collect_sorted_tuples


def brute_force_clusters(rows, n_words, threshold):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in dict(rows).items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, shingles in shingle_sets.items():
        for b, n_common in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            low, high = sorted((component[a], component[b]))
            if low != high and n_common >= Fraction(threshold) * (
                len(shingles) + len(shingle_sets[b]) - n_common
            ):
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def build_sketches(*sets):
    return hyperminhash.sketch(
        splitmix64(np.concatenate(sets)),
        lengths_to_run_ids([len(values) for values in sets]),
        len(sets),
    )


@pytest.mark.parametrize("size", [20, 600, 100_000])
def test_sketches_estimate_cardinality_and_jaccard_similarity(size):
    registers = build_sketches(
        *(np.arange(size) + shift for shift in (0, size // 10, size // 2))
    )
    assert hyperminhash.estimate_cardinalities(registers) == pytest.approx(
        size, rel=0.2
    )
    estimates, _ = hyperminhash.Sketches(registers).jaccard(np.array([0]), np.arange(3))
    assert estimates[0] == pytest.approx([1, 9 / 11, 1 / 3], abs=0.08)


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = build_sketches(*np.arange(400 * 3000).reshape(400, -1))
    uncorrected = (registers[:200, None] == registers[200:]).mean()
    estimates, _ = hyperminhash.Sketches(registers).jaccard(
        np.arange(200), np.arange(200, 400)
    )
    assert uncorrected > 1e-4 and abs(estimates.mean()) < uncorrected / 10


@pytest.mark.parametrize("size", [5, 20, 1000])
def test_lsh_bands_match_pairs_at_threshold_but_not_disjoint_sets(size):
    sets = np.arange(500 * size).reshape(500, -1)
    shape = hyperminhash.choose_band_shape(0.8, 1e-6)
    full_keys, subset_keys = (
        hyperminhash.compute_band_keys(build_sketches(*rows), *shape)
        for rows in (sets, sets[:, size // 5 :])
    )
    assert (full_keys == subset_keys).any(axis=1).all() and len(
        np.unique(full_keys)
    ) == full_keys.size


def test_corpus_components_match_brute_force(spark, data_dir):
    rows = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        near_duplicate_components(spark, data_dir)
    ) == brute_force_clusters(rows, 3, "0.85")


def test_multi_block_groups_and_edge_cases_match_brute_force(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)
    chain = [generate_text(1, 200)]
    words = generate_text(2, 22).split()
    for seed in range(30):
        chain.append(replace_random_words(chain[-1], 4, seed))
    texts = [
        *chain,
        *(
            replace_random_words(generate_text(3, 150), 1 + seed % 4, seed)
            for seed in range(90)
        ),
        *[generate_text(4, 30)] * 600,
        *(" ".join(words[:length]) for length in (22, 19, 16)),
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE\t",
            "one two",
            "É é",
            "é é",
            "a a a a a",
            "a a a",
        ),
        *(
            generate_text(5, 60_000),
            replace_random_words(generate_text(5, 60_000), 500, 0),
        ),
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    rows += rows[:3]
    result = find_near_duplicate_groups(
        documents(spark, rows), SimilarityOptions(3, 0.85)
    )
    assert collect_sorted_tuples(result) == brute_force_clusters(rows, 3, "0.85")


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, replace_random_words(first, 1, 0)),
        (None, first),
        (6, second),
        (6, third),
        (8, None),
    ]
    conflicting_columns = ["node", "row", "rank", "root", "payload", "kept"]
    docs = documents(spark, rows).selectExpr(
        "*", *(f"0 AS {name}" for name in conflicting_columns)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        [rows[0], *rows[3:]]
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [*zip(chain, chain[1:]), *((leaf, 5000) for leaf in range(1000, 2000))]
    with ScratchSpace(spark) as scratch:
        roots = collect_sorted_tuples(
            find_component_roots(
                spark.createDataFrame(edges, "a long, b long"), scratch
            )
        )
    assert roots == [
        *((node, 0) for node in range(1, 200)),
        *((node, 1000) for node in [*range(1001, 2000), 5000]),
    ]
