"""Exact cone searches: all pairs, nearest neighbours, and totals within a radius.

See :mod:`skyledger.operators.sky_grid` for probes, targets and cells. At typical densities a search is a single
equi-join on the cell. Cells dense enough to make this join quadratic use a
:class:`~skyledger.operators.box_tree.BoxTree` instead, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sky import ARCSEC_PER_RADIAN
from skyledger.operators.box_tree import BoxTree
from skyledger.operators.many_to_many import ManyToManyJoin
from skyledger.operators.ranking import first_per_group, top_per_group
from skyledger.operators.skew import lookup_join
from skyledger.operators.sky_grid import (
    RADII_PER_CELL,
    filter_within_radius,
    assign_grid_cells,
)
from skyledger.workspace import checkpoint, run_concurrently, stage, stage_with_metrics

NEAREST_FIRST_ORDER = ("sep_arcsec", "target_id")
# A k-nearest search multiplies its radius by these factors for probes that still have fewer than k neighbours.
_FIRST_WIDENING, _WIDENING = 3, 8
# Its cones are sized to hold several targets, so default-sized cells would become hot keys in dense regions.
_RADII_PER_FULL_CELL = 3


def pairs_within(
    probes: DataFrame, targets: DataFrame, radius: float | str, on: Sequence[str] = ()
) -> DataFrame:
    """Return each probe-target pair within ``radius`` arcseconds exactly once, with its ``sep_arcsec``."""
    return filter_within_radius(
        ManyToManyJoin(
            *assign_grid_cells(probes, targets, radius, on), "cell"
        ).all_pairs()
    )


def nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    radius: float | str,
    *,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each probe's nearest target within ``radius``, breaking ties by lowest ``target_id``."""
    return first_per_group(
        search_cones(probes, targets, radius, on=on, per=per),
        ["probe_id", *per],
        NEAREST_FIRST_ORDER,
    )


def count_within(
    probes: DataFrame,
    targets: DataFrame,
    radius: float | str,
    *,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the result of :func:`nearest_within` plus ``n_within``, the number of targets within the radius."""
    matches = search_cones(
        probes, targets.selectExpr("*", "1L AS n"), radius, on=on, per=per, totals=["n"]
    )
    order_by = [F.isnull("target_id"), *NEAREST_FIRST_ORDER]
    return first_per_group(
        matches, ["probe_id", *per], order_by, F.sum("n").alias("n_within")
    ).drop("n")


def k_nearest(probes: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return each probe's ``k`` nearest targets at any distance, with ``rank`` and without the direction vectors.

    The initial radius covers ``2 * k`` uniformly distributed targets, which resolves most probes. The second pass
    resolves those that fell short by chance, so only probes in empty regions need radii large enough to cause skew.
    """
    n_targets = targets.count()
    k = min(k, n_targets)
    sky_fraction = 2 * k / max(n_targets, 1)
    radius = 2 * math.sqrt(sky_fraction) * ARCSEC_PER_RADIAN
    growth_factor = _FIRST_WIDENING
    results, n_pending = [], 1
    while n_pending:
        # A box tree expands a few boxes per neighbour, so it only pays off for cells with k times as many targets.
        pairs = search_cones(
            probes,
            targets,
            radius,
            nearest=k,
            radii_per_cell=_RADII_PER_FULL_CELL,
            leeway=max(k, 1),
        )
        top_k = top_per_group(
            pairs.drop("probe_at", "target_at"), ["probe_id"], NEAREST_FIRST_ORDER, k
        )
        top_k = top_k.withColumn(
            "_n_found", F.expr("count(*) OVER (PARTITION BY probe_id)")
        )
        results.append(stage(top_k.filter(f"_n_found = {k}").drop("_n_found")))
        if not k:
            break
        pending_probes = probes.join(results[-1].filter("rank = 1"), "probe_id", "anti")
        probes, metrics = stage_with_metrics(pending_probes, n_waiting=F.count("*"))
        n_pending = metrics["n_waiting"]
        radius = radius * growth_factor
        growth_factor = _WIDENING
    return reduce(DataFrame.unionByName, results)


def search_cones(
    probes: DataFrame,
    targets: DataFrame,
    radius: float | str,
    *,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
    nearest: int = 1,
    totals: Sequence[str] = (),
    rings: Sequence[float] = (),
    radii_per_cell: float = RADII_PER_CELL,
    leeway: int = 1,
) -> DataFrame:
    """Return rows covering each probe's nearest targets and totals, with both sides' columns and ``sep_arcsec``.

    Args:
        radius: Search radius in arcseconds, as a number or the name of a probe column.
        on: Additional non-null join keys, present on both sides.
        per: Non-null target columns to group by; each group is searched independently.
        nearest: Number of nearest targets within the radius that are always returned. Others may be included too.
        totals: Additive target columns, whose sum over a probe's rows equals their sum over its cone. Targets may be
            pre-aggregated into rows with a null ``target_id``; any also returned individually then has null totals.
        rings: Smaller radii, in ascending order, within which the sums must also be correct.
        radii_per_cell: Cell width in radii. Smaller cells hold fewer targets, but each probe searches more of them.
        leeway: Multiplier on the number of targets a cell may hold before it is treated as a hot key.
    """
    join = ManyToManyJoin(
        *assign_grid_cells(probes, targets, radius, on, radii_per_cell), "cell", leeway
    )
    sparse_results = filter_within_radius(join.calm_pairs())
    if not join.crowded:
        return sparse_results

    # Deduplicate identical cones so that each is searched once, under its lowest probe id.
    dense_probes, dense_targets = join.crowded_sides()
    cone_keys = list(
        dict.fromkeys(["probe_at", *on, *([radius] if isinstance(radius, str) else [])])
    )
    probe_aggs = F.min("probe_id").alias("probe_id"), F.expr(
        "count(*) > 1 AS _is_shared"
    )
    unique_cones, tree = run_concurrently(
        probes.sparkSession,
        [
            lambda: checkpoint(
                dense_probes.groupBy("cell", "reach", *cone_keys).agg(*probe_aggs)
            ),
            lambda: BoxTree(
                checkpoint(
                    _deduplicate_colocated_targets(
                        dense_targets, per, max(nearest, 1), totals
                    )
                ),
                per,
                totals,
            ),
        ],
    )
    results = [tree.nearest(unique_cones, nearest)] if nearest else []
    if totals:
        sums = tree.totals(unique_cones, [*rings, radius])
        results.append(
            sums.join(
                unique_cones.select("probe_id", "_is_shared", *cone_keys).distinct(),
                "probe_id",
            )
        )
    results = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    dense_results = _join_results_to_probes(
        results, dense_probes.select(probes.columns).distinct(), cone_keys
    )
    return sparse_results.unionByName(dense_results, allowMissingColumns=True)


def _join_results_to_probes(
    results: DataFrame, probes: DataFrame, cone_keys: Sequence[str]
) -> DataFrame:
    """Join each deduplicated cone's results back to every probe that shares the cone.

    The join is skipped for cones with a single probe, provided the probes have no extra columns to restore.
    """

    def join_to_probes(df: DataFrame) -> DataFrame:
        return lookup_join(probes, df.drop("probe_id", "_is_shared"), cone_keys)

    if set(probes.columns) - {"probe_id", *cone_keys}:
        return join_to_probes(results)
    results = checkpoint(results)
    return join_to_probes(results.filter("_is_shared")).unionByName(
        results.filter("NOT _is_shared").drop("_is_shared")
    )


def _deduplicate_colocated_targets(
    targets: DataFrame, per: Sequence[str], k: int, totals: Sequence[str]
) -> DataFrame:
    """Keep the ``k`` lowest ids per position, as only they can win a tie. The first holds the position's totals."""
    position_keys = ["cell", *per, "target_at"]
    deduplicated = top_per_group(
        targets.drop(*totals), position_keys, ["target_id"], k, "_copy"
    ).drop("_copy")
    if not totals:
        return deduplicated
    sums = targets.groupBy(position_keys).agg(
        F.min("target_id").alias("target_id"),
        *(F.sum(name).alias(name) for name in totals),
    )
    return deduplicated.join(sums, [*position_keys, "target_id"], "left")
