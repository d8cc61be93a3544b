"""Connected components, and friends-of-friends clustering of sky positions built on them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.formulas import number
from skyledger.functions.sky import ARCSEC_PER_RADIAN
from skyledger.operators.cones import search_cones
from skyledger.operators.skew import lookup_join
from skyledger.workspace import stage, stage_with_metrics

# Number of Arrow batches (10,000 edges each by default) that a task contracts at once.
BATCHES_PER_CHUNK = 200
# A patch's three grid indices are packed into one long.
_BITS_PER_AXIS = 21


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` (longs) with its ``component``, identified by a member node.

    Each task contracts its own edges. Nodes shared between tasks link the local components, and those links form
    the smaller graph for the next pass. Edges are range-partitioned by node, so with spatially ordered ids one pass
    does nearly all the work. Component labels follow a new random order on each pass, so for any ids the number
    of passes is logarithmic in the length of the longest chain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    parents = []
    edges, metrics = stage_with_metrics(edges.select("a", "b"), n_edges=F.count("*"))
    for seed in count():
        if not metrics["n_edges"]:
            break
        symmetric = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).repartitionByRange("a")
        local_labels = stage(
            _contract_locally(symmetric.sortWithinPartitions("a"), seed)
        )
        parent = local_labels.groupBy("node").agg(F.min("piece").alias("component"))
        links = (
            local_labels.join(parent, "node")
            .filter("piece != component")
            .selectExpr("component AS a", "piece AS b")
        )
        edges, metrics = stage_with_metrics(links.distinct(), n_edges=F.count("*"))
        parents.append(parent)

    labels = parents.pop() if parents else edges.toDF("node", "component")
    for parent in reversed(parents):
        merged = lookup_join(
            parent, labels.toDF("component", "whole"), ["component"], "left"
        )
        labels = merged.selectExpr("node", "coalesce(whole, component) AS component")
    return labels


def _contract_locally(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its local component (``piece``), computed independently for each chunk of edges."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            yield _find_local_components(pa.Table.from_batches(chunk))

    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    return ranked.mapInArrow(contract_chunks, "node long, piece long")


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find: link nodes to lower-ranked neighbours and compress paths until no edge joins two roots."""
    a, b, rank_a, rank_b = (column.to_numpy() for column in edges.columns)
    # Hashing a long is collision-free, so ranks both identify and order the nodes.
    _, first_idx, endpoints = np.unique(
        np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_idx]
    root = np.arange(len(first_idx))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch([nodes, nodes[root]], names=["node", "piece"])


def cluster_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Add a ``group`` id (long) shared by all targets connected by links of at most ``radius`` arcseconds.

    The graph's nodes are patches: grid cubes small enough that all points in one are linked. Two patches share an
    edge if a point in one has its nearest neighbour in the other within the radius, so the edge count of a dense
    cluster depends on the patches it covers rather than on its number of points.
    """
    patch_size = 2 * math.sin(radius / ARCSEC_PER_RADIAN / 2) / math.sqrt(3)
    if patch_size * (2 ** (_BITS_PER_AXIS - 1) - 1) < 1:
        raise ValueError(
            f"a link of {radius} arcseconds is too short for the grid of patches"
        )
    patch_sql = " + ".join(
        f"shiftleft(floor((target_at.{axis} + 1) / {number(patch_size)}), {_BITS_PER_AXIS * index})"
        for index, axis in enumerate("xyz")
    )
    points = points.withColumn("patch", F.expr(patch_sql))
    probes = points.selectExpr(
        "target_id AS probe_id", "target_at AS probe_at", "patch AS a"
    )
    links = search_cones(
        probes, points.select("target_id", "target_at", "patch"), radius, per=["patch"]
    )
    components = connected_components(
        links.filter("a < patch").selectExpr("a", "patch AS b").distinct()
    )
    labelled = lookup_join(
        points, components.toDF("patch", "component"), ["patch"], "left"
    )
    return labelled.withColumn("group", F.coalesce("component", "patch")).drop(
        "patch", "component"
    )
