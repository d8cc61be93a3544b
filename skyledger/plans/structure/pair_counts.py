"""Approximate pair counts, for measuring source clustering at radii with too many pairs to enumerate.

For each radius, sources are sampled and hashed into buckets (the ``team`` column), and only pairs within a bucket
are counted. Every pair has the same known inclusion probability, so the scaled count is unbiased. The sampling rate
and bucket count are derived from the cell occupancy at that radius, so the estimate meets the target standard error
whether pairs are sparse, uniformly distributed, or concentrated in one cluster. Sparse pairs are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.formulas import number
from skyledger.functions.sky import ARCSEC_PER_RADIAN
from skyledger.operators.sky_grid import (
    as_targets,
    filter_within_radius,
    assign_grid_cells,
    swap_side,
)
from skyledger.sources.database import read_table
from skyledger.workspace import run_concurrently

_RESULT_SCHEMA = (
    "radius_arcsec INT, n_sources BIGINT, approx_pairs BIGINT, uniform_pairs DOUBLE"
)


class SamplingPlan(NamedTuple):
    """The source sampling rate and the number of hash buckets (``n_teams``) for one radius."""

    rate: float = 1.0
    n_teams: int = 1

    @classmethod
    def for_partners(
        cls, sum_d: float, sum_d_sq: float, standard_error: float
    ) -> SamplingPlan:
        """Build a sampling plan from the sum and sum of squares of the per-source neighbour counts, d.

        The estimate's relative variance is about ``4 sum(d^2) / (rate sum(d)^2) + 2 n_teams / (rate^2 sum(d))``,
        and each term is allocated half of the target variance.
        """
        if not sum_d:
            return cls()
        variance_budget = standard_error**2 / 2
        rate = min(
            1.0,
            max(
                4 * sum_d_sq / (variance_budget * sum_d**2),
                math.sqrt(2 / (variance_budget * sum_d)),
            ),
        )
        return cls(rate, max(1, int(variance_budget * rate**2 * sum_d / 2)))


def estimate_pairs(
    survey: DataFrame, radii_arcsec: Sequence[int], standard_error: float
) -> DataFrame:
    """Estimate the number of source pairs within each radius, along with the count expected for a uniform sky."""
    radii = sorted(set(radii_arcsec))
    points = as_targets(survey, "designation", "ra", "dec")
    n_sources, sampling_plans = _plan_sampling(points, radii, standard_error)
    tasks = [
        partial(
            _count_pairs, points, radius, sampling_plans.get(radius, SamplingPlan())
        )
        for radius in radii
    ]
    total_pairs = n_sources * (n_sources - 1) / 2
    columns = {
        "radius_arcsec": radii,
        "n_sources": [n_sources] * len(radii),
        "approx_pairs": list(
            accumulate(run_concurrently(survey.sparkSession, tasks), max)
        ),
        "uniform_pairs": [
            total_pairs * math.sin(radius / ARCSEC_PER_RADIAN / 2) ** 2
            for radius in radii
        ],
    }
    return survey.sparkSession.createDataFrame(pa.table(columns), _RESULT_SCHEMA)


def _plan_sampling(
    points: DataFrame, radii: list[int], standard_error: float
) -> tuple[int, dict[int, SamplingPlan]]:
    """Return the source count and a sampling plan for each radius.

    Neighbour counts are approximated by a lower bound: the other sources in a cubic cell whose diagonal is the radius.
    """
    cell_keys = (
        F.expr(
            f"floor(target_at.{axis} * {math.sqrt(3) * ARCSEC_PER_RADIAN} / radius) AS {axis}"
        )
        for axis in "xyz"
    )
    cell_counts = (
        points.withColumn("radius", F.explode(F.lit(radii)))
        .groupBy("radius", *cell_keys)
        .count()
    )
    sums = cell_counts.groupBy("radius").agg(
        F.sum("count"),
        F.expr("sum(count * (count - 1D))"),
        F.expr("sum(count * pow(count - 1, 2))"),
    )
    by_radius = sums.collect()
    sampling_plans = {
        radius: SamplingPlan.for_partners(sum_d, sum_d_sq, standard_error)
        for radius, _, sum_d, sum_d_sq in by_radius
    }
    return (by_radius[0][1] if by_radius else 0), sampling_plans


def _count_pairs(points: DataFrame, radius: int, thinning: SamplingPlan) -> int:
    """Estimate the pair count for one radius. Sampling bounds the matches at any density, so a plain join suffices."""
    uniform_hash = f"shiftrightunsigned(xxhash64(target_id, {radius}), 11) / {2**53}"
    bucket = f"pmod(xxhash64({radius}, target_id), {thinning.n_teams}) AS team"
    sample = points.filter(f"{uniform_hash} <= {number(thinning.rate)}").selectExpr(
        "*", bucket
    )
    probes, targets = assign_grid_cells(swap_side(sample), sample, radius, on=["team"])
    n_sampled_pairs = (
        filter_within_radius(probes.join(targets, "cell"))
        .filter("probe_id < target_id")
        .count()
    )
    return round(n_sampled_pairs * thinning.n_teams / thinning.rate**2)


def approx_pair_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    radii_arcsec: Sequence[int] = (36, 360, 3600, 36000),
    standard_error: float = 0.015,
) -> DataFrame:
    """Estimate source pair counts at radii from arcseconds to degrees, to measure clustering."""
    return estimate_pairs(
        read_table(spark, data_dir, "survey"), radii_arcsec, standard_error
    )
