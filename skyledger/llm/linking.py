"""Connected components over candidate groups, without materializing all pairs in any group."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import flag_run_starts
from skyledger.llm.execution import ScratchSpace, map_work_units
from skyledger.operators.skew import LookupTable, lookup_join

# Takes two arrays of row indices and returns a boolean matrix indicating which pairs match.
PairComparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def build_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Callable[[pa.ChunkedArray], PairComparator],
    block_weight: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges ``a``-``b`` that give the same connected components as all matching pairs within the groups.

    ``members`` has ``key``, ``node`` and ``weight``; ``payloads`` has one row per ``node``, with its ``weight`` and the
    ``payload`` passed to ``comparison``. Identical groups are deduplicated. Most groups are singletons, so nodes are
    shuffled as 64-bit hashes until those are filtered out; a hash collision only adds a candidate.

    Each group is split into blocks of about ``block_weight``, and a random pivot member is replicated to every block.
    Members connected to the pivot need no cross-block comparison, so a group of duplicates takes linear time at any
    size. Unmatched members (``strays``) are then compared with every block of their group, so no connection is missed.
    """
    node_hash = F.xxhash64("node")
    groups = members.groupBy("key").agg(
        F.bit_xor(node_hash).alias("group"),
        F.min(node_hash).alias("pivot"),
        F.ceil(F.sum("weight") / block_weight).alias("n_blocks"),
    )
    non_singletons = groups.filter("group != pivot")
    grouped = (
        lookup_join(
            members.select("key", node_hash.alias("tag")), non_singletons, ["key"]
        )
        .drop("key")
        .distinct()
    )
    blocks = (
        grouped.withColumn("leads", F.expr("tag = pivot"))
        .join(payloads.withColumn("tag", node_hash), "tag")
        .selectExpr(
            "*",
            "explode(IF(leads, sequence(0, n_blocks - 1), array(pmod(hash(node), n_blocks)))) AS block",
        )
        .withColumn("unit", F.xxhash64("group", "block"))
    )

    def assign_roots(
        tiles: DataFrame, keep_cols: list[str], exhaustive: bool
    ) -> DataFrame:
        schema = tiles.select(
            *keep_cols,
            "node",
            F.col("node").alias("root"),
            F.col("leads").alias("strays"),
        ).schema
        connect_batch = partial(
            _connect_tiles, comparison=comparison, exhaustive=exhaustive
        )
        tiles = tiles.select(
            *dict.fromkeys([*keep_cols, "unit", "weight", "node", "leads", "payload"])
        )
        return map_work_units(
            tiles, connect_batch, schema.toNullable(), block_weight, order=["node"]
        )

    roots, has_unmatched = scratch.measured(
        assign_roots(blocks, ["group", "n_blocks", "weight"], exhaustive=True),
        F.expr("any(strays AND n_blocks > 1)"),
    )
    edges = roots.select("node", "root")
    if has_unmatched:
        tiles = _build_unmatched_tiles(
            roots.filter("n_blocks > 1").drop("root").distinct(), payloads, block_weight
        )
        edges = edges.union(
            assign_roots(tiles, [], exhaustive=False).select("node", "root")
        )
    return edges.filter("node != root").toDF("a", "b")


def _build_unmatched_tiles(
    members: DataFrame, payloads: DataFrame, block_weight: int
) -> DataFrame:
    """Re-block each group, unmatched members first, and pair each unmatched block with itself and all later blocks."""
    n_unmatched_blocks = F.ceil(F.sum("weight") / block_weight).alias("n_first")
    members = lookup_join(
        members,
        members.filter("strays").groupBy("group").agg(n_unmatched_blocks),
        ["group"],
    )
    n_matched_blocks = "n_blocks - n_first + 1"
    block_pairs = (
        members.drop("weight")
        .join(payloads, "node")
        .selectExpr(
            "*",
            f"IF(strays, pmod(xxhash64(node), n_first), n_first + pmod(xxhash64(node), {n_matched_blocks})) AS block",
            "explode(sequence(0, IF(strays, n_blocks, n_first - 1))) AS partner",
        )
    )
    return block_pairs.selectExpr(
        "*",
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS unit",
        "block <= partner AS leads",
    )


def _connect_tiles(
    rows: pa.Table,
    comparison: Callable[[pa.ChunkedArray], PairComparator],
    exhaustive: bool,
) -> pa.Table:
    """Add ``root`` (first node of the row's component within its tile) and ``strays`` (not connected to the pivot).

    Pivot rows (``leads``) are compared with non-pivot rows, or with each other if there are none. If ``exhaustive``,
    rows that match no pivot are also compared with the remaining rows.
    """
    comparator = comparison(rows["payload"])
    is_pivot = rows["leads"].to_numpy()
    pivot_idx = np.arange(len(rows))
    edges = [np.zeros((2, 0), np.int64)]

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = comparator(left, right)
        left_idx, right_idx = is_match.nonzero()
        edges.append(np.stack([left[left_idx], right[right_idx]]))
        return right[~is_match.any(axis=0)]

    for tile in np.split(
        np.arange(len(rows)),
        np.flatnonzero(flag_run_starts(rows["unit"].to_numpy()))[1:],
    ):
        pivots = tile[is_pivot[tile]]
        non_pivots = tile[~is_pivot[tile]]
        if len(pivots):
            pivot_idx[tile] = pivots[0]
            unmatched = compare(pivots, non_pivots if len(non_pivots) else pivots)
            if exhaustive and len(unmatched) and len(non_pivots) > 1:
                compare(unmatched, non_pivots)
    root = _find_local_roots(len(rows), np.hstack(edges))
    return rows.append_column("root", rows["node"].take(root)).append_column(
        "strays", pa.array(root != root[pivot_idx])
    )


def _find_local_roots(n_rows: int, edges: np.ndarray) -> np.ndarray:
    parent = np.arange(n_rows)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def find_component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` in the edges ``a``-``b`` to its ``root``, the smallest node in its component.

    Each node's parent is its smallest neighbour. Every iteration applies pointer jumping and redirects the other
    edges to their endpoints' parents, until every component is a star (Liu and Tarjan, 2019). The edge count never
    grows, and the number of iterations is polylogarithmic even for a path graph.
    """
    edges = scratch.table(
        edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .filter("a != b")
        .distinct()
    )
    changed = True
    while changed:
        parents = LookupTable(edges.groupBy("a").agg(F.min("b"))).side
        with_parents = edges.join(parents.toDF("a", "from_a"), "a").join(
            parents.toDF("b", "from_b"), "b", "left"
        )
        updated = with_parents.selectExpr(
            "a", "b", "IF(b = from_a, a, from_a) AS x", "nvl(from_b, b) AS y"
        ).selectExpr(
            "greatest(x, y) AS a", "least(x, y) AS b", "x != a OR y != b AS moved"
        )
        edges, changed = scratch.measured(
            updated.filter("a != b").distinct(), F.expr("any(moved)")
        )
        edges = edges.drop("moved")
    return edges.toDF("node", "root")
