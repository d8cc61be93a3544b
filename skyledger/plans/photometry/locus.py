"""The W1-W4 colour locus per magnitude bin, estimated by iterative sigma clipping.

Clipping takes dozens of iterations, so one scan per iteration is too expensive. The retained colours in a bin
always form an interval, so one scan builds a fine histogram of bounded size and the iterations run on that.
This is exact unless a clipping bound falls between two colours in the same bucket. In that case, the next scan
applies the bound to the rows and clipping resumes. Magnitudes with three decimal places need only one scan.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.photometry import BRIGHTEST, FAINTEST, are_valid_magnitudes
from skyledger.sources.database import read_table

BUCKETS_PER_MAGNITUDE = 2000
# Added to the clipping threshold so that floating-point error alone never rejects a colour.
EPSILON = 1e-9

_RESULT_SCHEMA = "w1_bin INT, n_sources BIGINT, n_kept BIGINT, mean_color DOUBLE, stddev_color DOUBLE, n_red BIGINT"
_CLIP_STATE_SCHEMA = "w1_bin INT, low DOUBLE, high DOUBLE, is_final BOOLEAN, n_kept BIGINT, mean DOUBLE, stddev DOUBLE"


def sigma_clip_colors(survey: DataFrame, n_deviations: float) -> DataFrame:
    """Compute sigma-clipped colour statistics and count red outliers for each integer W1 magnitude bin."""
    colors = survey.where(are_valid_magnitudes("w1mpro", "w4mpro")).selectExpr(
        "int(floor(w1mpro)) AS w1_bin", "w1mpro - w4mpro AS color"
    )
    # Valid magnitudes span 81 bins, so every collect and broadcast here is limited to 81 rows.
    pending_bins = [
        {"w1_bin": w1_bin, "low": -math.inf, "high": math.inf}
        for w1_bin in range(BRIGHTEST, FAINTEST + 1)
    ]
    converged_bins = []
    while pending_bins:
        remaining = _with_bin_values(colors, pending_bins).where(
            "color BETWEEN low AND high"
        )
        histograms = remaining.groupBy(
            "w1_bin", F.expr(f"rint(color * {BUCKETS_PER_MAGNITUDE}) AS slot")
        ).agg(
            F.count("*").alias("n"),
            F.avg("color").alias("mean"),
            F.var_pop("color").alias("variance"),
            F.min("color").alias("bluest"),
            F.max("color").alias("reddest"),
        )
        clip_results = histograms.groupBy("w1_bin").applyInPandas(
            lambda buckets: _sigma_clip_histogram(buckets, n_deviations),
            _CLIP_STATE_SCHEMA,
        )
        bin_states = [row.asDict() for row in clip_results.collect()]
        converged_bins += [state for state in bin_states if state["is_final"]]
        pending_bins = [state for state in bin_states if not state["is_final"]]

    if not converged_bins:
        return survey.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    return (
        _with_bin_values(colors, converged_bins)
        .groupBy("w1_bin")
        .agg(
            F.count("*").alias("n_sources"),
            F.max("n_kept").alias("n_kept"),
            F.max("mean").alias("mean_color"),
            F.max("stddev").alias("stddev_color"),
            F.expr("count_if(color > high) AS n_red"),
        )
    )


def _with_bin_values(colors: DataFrame, bin_states: list[dict]) -> DataFrame:
    return colors.join(
        F.broadcast(
            colors.sparkSession.createDataFrame(pa.Table.from_pylist(bin_states))
        ),
        "w1_bin",
    )


def _sigma_clip_histogram(buckets: pd.DataFrame, n_deviations: float) -> pd.DataFrame:
    """Clip one bin's histogram until it converges or a bound splits a bucket; return the bounds and statistics."""
    w1_bin = buckets["w1_bin"].iloc[0]
    buckets = buckets[["n", "mean", "variance", "bluest", "reddest"]].to_numpy()
    while True:
        counts, means, variances, min_colors, max_colors = buckets.T
        mean = np.average(means, weights=counts)
        stddev = math.sqrt(np.average(variances + (means - mean) ** 2, weights=counts))
        threshold = n_deviations * stddev + EPSILON
        low = max(mean - threshold, min_colors.min())
        high = min(mean + threshold, max_colors.max())
        inside = (min_colors >= low) & (max_colors <= high)
        outside = (max_colors < low) | (min_colors > high)
        if inside.all() or not (inside | outside).all():
            return pd.DataFrame(
                [(w1_bin, low, high, inside.all(), int(counts.sum()), mean, stddev)]
            )
        buckets = buckets[inside]


def clipped_color_locus(
    spark: SparkSession, data_dir: str, *, n_deviations: float = 2.5
) -> DataFrame:
    """Estimate the typical infrared colour and its scatter per magnitude bin, and count the red outliers."""
    if n_deviations < 1:
        raise ValueError("clipping at less than one deviation can drop every colour")
    return sigma_clip_colors(read_table(spark, data_dir, "survey"), n_deviations)
