"""Exact top-k inner product search over quantised vectors, using a bit-sliced index.

Vectors and queries are both hash-partitioned into blocks of bounded size. A task scores a tile (one block from each
side) with bitmap arithmetic and keeps the top ``k`` rows per query, so neither side is broadcast and the cross join is
never materialised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import bit_slices
from skyledger.llm.arrays import lengths_to_run_ids, concat_ranges
from skyledger.operators.ranking import top_per_group
from skyledger.operators.skew import get_shuffle_partitions

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
# Query components scored per batch, sized so that the bit slices being summed stay in the CPU cache.
_COMPONENTS_PER_BATCH = 2048


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: float = 256,
    exclude_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer id and a numeric array. Each component ``x`` is quantised to ``floor(scale * x)``, and
    the score is the integer inner product; both are clamped to the range of a long. Ties go to the smaller id.
    With ``exclude_own``, a query never matches the vector with the same id.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Short and empty vectors are
    zero-padded. For duplicate ids, the vector that sorts first is kept. If either input is empty, so
    is the result. Other input columns are not read.
    """
    if k < 1:
        raise ValueError("k must be positive")
    index_blocks, n_index_blocks = _pack_blocks(
        _quantise_vectors(vectors, scale, id_col, vector_col),
        BLOCK_VECTORS,
        _bit_slice_by_attribute,
    )
    query_blocks, n_query_blocks = _pack_blocks(
        _quantise_vectors(queries, scale, id_col, vector_col), BLOCK_QUERIES, np.asarray
    )
    n_partitions = min(n_index_blocks * n_query_blocks, get_shuffle_partitions(vectors))

    def to_tiles(
        blocks: DataFrame, alias: str, n_replicas: int, tile_expr: str
    ) -> DataFrame:
        replicas = blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicas.selectExpr(
            f"{tile_expr} AS tile", f"struct(ids, shape, data) AS {alias}"
        ).repartition(n_partitions, "tile")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_block, query_block in zip(batch["index"], batch["asked"]):
                yield _search_tile(index_block, query_block, k, exclude_own)

    tiles = to_tiles(
        index_blocks, "index", n_query_blocks, f"block * {n_query_blocks}L + partner"
    ).join(
        to_tiles(
            query_blocks,
            "asked",
            n_index_blocks,
            f"partner * {n_query_blocks}L + block",
        ).hint("merge"),
        "tile",
    )
    candidates = tiles.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _quantise_vectors(
    vectors: DataFrame, scale: float, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("x"),
    )
    valid_df = df.filter(
        "id IS NOT NULL AND forall(x, value -> abs(value) < double('infinity'))"
    )
    return valid_df.select(
        "id",
        F.transform("x", lambda value: F.floor(value * float(scale))).alias("vector"),
    )


def _pack_blocks(
    vectors: DataFrame, block_rows: int, encode: Callable[[np.ndarray], np.ndarray]
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and hash-partition them into blocks, returning the blocks and the block count.

    Each ``block`` is one row holding its sorted ``ids`` and the ``shape`` and ``data`` of its encoded matrix.
    """
    n_blocks = vectors.count() // block_rows + 1

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        components = table["vector"].combine_chunks()
        lengths = components.value_lengths().to_numpy()
        matrix = np.zeros((len(table), lengths.max(initial=1)), np.int64)
        matrix[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = (
            components.flatten().to_numpy()
        )
        encoded = encode(matrix)
        columns = {
            "ids": [table["id"].to_numpy()],
            "shape": [list(encoded.shape)],
            "data": [encoded.tobytes()],
        }
        return pa.table({"block": table["block"][:1], **columns})

    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    deduplicated = deduplicated.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    ).groupBy("block")
    return (
        deduplicated.applyInArrow(
            pack_block, "block long, ids array<long>, shape array<long>, data binary"
        ),
        n_blocks,
    )


def _bit_slice_by_attribute(matrix: np.ndarray) -> np.ndarray:
    return bit_slices.to_bit_slices(np.ascontiguousarray(matrix.T))


def _unpack_block(block: pa.StructScalar, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    return block["ids"].values.to_numpy(), np.frombuffer(
        block["data"].as_py(), dtype
    ).reshape(block["shape"].as_py())


def _search_tile(
    index: pa.StructScalar, query_block: pa.StructScalar, k: int, exclude_own: bool
) -> pa.RecordBatch:
    (vec_ids, attributes), (query_ids, weights) = _unpack_block(
        index, np.uint64
    ), _unpack_block(query_block, np.int64)
    subset_sums = bit_slices.compute_subset_sums(attributes)
    batch_size = _COMPONENTS_PER_BATCH // attributes.shape[1] + 1
    results = []
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = bit_slices.compute_weighted_sums(
            subset_sums, weights[start : start + batch_size]
        )
        candidate_mask = bit_slices.pack_bitmaps(
            (batch_ids[:, None] != vec_ids) | (not exclude_own)
        )
        queries, rows = bit_slices.select_top_k_rows(scores, candidate_mask, k)
        results.append(
            np.stack(
                [
                    batch_ids[queries],
                    vec_ids[rows],
                    bit_slices.decode_scores(scores, queries, rows),
                ]
            )
        )
    return pa.record_batch(
        list(np.hstack(results)), names=["query_id", "vec_id", "score"]
    )
