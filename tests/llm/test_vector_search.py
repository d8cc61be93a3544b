import math

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from skyledger.llm import bit_slices, vector_search
from skyledger.llm.queries import nearest_embeddings
from skyledger.llm.vector_search import top_inner_products
from skyledger.plain_sql import build_plain_sql
from tests.support import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
)

COMPONENTS = st.integers(-3, 3) | st.integers(-(2**40), 2**40)
SCHEMA = "vec_id long, embedding array<double>"


def matrices(max_rows):
    return arrays(
        np.int64,
        st.tuples(st.integers(1, max_rows), st.integers(1, 13)),
        elements=COMPONENTS,
    )


def saturating_dot_product(left, right):
    return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), -(2**63))


@settings(deadline=None, max_examples=50)
@given(matrices(70), matrices(3), st.integers(1, 8))
def test_bit_sliced_top_k_matches_integer_arithmetic(vectors, queries, k):
    scores = bit_slices.compute_weighted_sums(
        bit_slices.compute_subset_sums(bit_slices.to_bit_slices(vectors.T)), queries
    )
    query_indices, rows = bit_slices.select_top_k_rows(
        scores, bit_slices.pack_bitmaps(np.ones((len(queries), len(vectors)), bool)), k
    )
    expected = []
    for query_index, query in enumerate(queries.tolist()):
        candidates = [
            (query_index, row, saturating_dot_product(query, vector))
            for row, vector in enumerate(vectors.tolist())
        ]
        expected += sorted(candidates, key=lambda candidate: -candidate[2])[:k]
    assert list(
        zip(query_indices, rows, bit_slices.decode_scores(scores, query_indices, rows))
    ) == sorted(expected)


def test_nearest_embeddings_match_plain_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        assert_same_rows(
            collect_rows(nearest_embeddings(spark, data_dir)),
            fetch_sql_rows(connection, build_plain_sql("nearest_embeddings")),
        )


def test_multi_block_search_with_ties_and_edge_cases_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    valid_vectors = [
        *np.random.default_rng(0).normal(size=(200, 6)).tolist(),
        *[[1.0] * 6] * 100,
        [],
        [0.5],
        [-0.001] * 9,
    ]
    invalid_rows = [
        (400, None),
        (405, [1.0, None]),
        (410, [math.nan]),
        (415, [-math.inf]),
        (None, [9.0] * 6),
    ]
    rows = [*enumerate(valid_vectors), (0, valid_vectors[0]), *invalid_rows]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS block", "0 AS score", "0 AS rank"
    )

    quantised = [[math.floor(256 * x) for x in vector] for vector in valid_vectors]
    expected = []
    for query_id in range(0, len(valid_vectors), 5):
        ranked = sorted(
            (-saturating_dot_product(quantised[query_id], vector), vec_id)
            for vec_id, vector in enumerate(quantised)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:4], 1)
        ]
    assert (
        collect_sorted_tuples(
            top_inner_products(vectors, vectors.filter("vec_id % 5 = 0"), k=4)
        )
        == expected
    )


def test_handles_fewer_than_k_vectors(spark):
    single_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_sorted_tuples(
        top_inner_products(single_df, single_df, exclude_own=False)
    ) == [(1, 1, 1, 65536)]
    assert [
        top_inner_products(*tables).count()
        for tables in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0, 0, 0]
