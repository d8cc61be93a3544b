"""Principal component analysis and outlier detection in six-dimensional colour space."""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.formulas import offsets, sum_of_squares, weighted_sum
from skyledger.functions.photometry import (
    INFRARED_BANDS,
    IS_EXTENDED,
    are_valid_magnitudes,
)
from skyledger.operators.projection import with_column_once
from skyledger.sources.database import read_table

# Magnitude differences between adjacent bands: j_h, h_k, k_w1, w1_w2, w2_w3 and w3_w4.
COLORS = {
    f"{blue.name}_{red.name}": f"{blue.magnitude} - {red.magnitude}"
    for blue, red in pairwise(INFRARED_BANDS)
}


class Moments(NamedTuple):
    """The row count, mean and sample covariance of a set of colour vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    def mahalanobis(self) -> str:
        """Return SQL for a row's Mahalanobis distance from the mean, or ``NULL`` if the covariance is singular."""
        if self.n <= len(COLORS):
            return "NULL"
        variances, axes = np.linalg.eigh(self.covariance)
        # Treat a variance within the relative or absolute tolerance as floating-point noise.
        if variances[0] <= max(1e-12 * variances[-1], 1e-24):
            return "NULL"
        scores = (
            weighted_sum(axis, offsets(COLORS, self.mean))
            for axis in (axes / np.sqrt(variances)).T
        )
        return f"sqrt({sum_of_squares(scores)})"


def compute_source_colors(survey: DataFrame) -> DataFrame:
    """Return ``designation``, ``is_extended`` and the six colours for sources with valid magnitudes in every band."""
    return survey.filter(
        are_valid_magnitudes(*(band.magnitude for band in INFRARED_BANDS))
    ).selectExpr(
        "designation",
        f"({IS_EXTENDED}) IS TRUE AS is_extended",
        *(f"{color} AS {name}" for name, color in COLORS.items()),
    )


def compute_moments_by_flag(colors: DataFrame, flag: str) -> dict[bool, Moments]:
    """Compute colour moments grouped by the boolean SQL expression ``flag``, in a single scan."""
    pairs = combinations_with_replacement(COLORS, 2)
    group_stats = colors.groupBy(F.expr(f"{flag} AS flag")).agg(
        F.count("*"),
        F.expr(f"array({', '.join(f'avg({name})' for name in COLORS)})"),
        F.expr(f"array({', '.join(f'covar_samp({a}, {b})' for a, b in pairs)})"),
    )
    moments = {}
    for flag_value, n, mean, covariances in group_stats.collect():
        upper = np.zeros((len(COLORS), len(COLORS)))
        upper[np.triu_indices(len(COLORS))] = np.array(covariances, dtype=float)
        moments[flag_value] = Moments(n, np.array(mean), upper + np.triu(upper, 1).T)
    return moments


def compute_principal_components(colors: DataFrame) -> DataFrame:
    """Return the principal components by descending eigenvalue, each signed so its dominant loading is positive."""
    value_columns = ["eigenvalue", "variance_share", *COLORS]
    schema = "component_no INT, " + ", ".join(
        f"{name} DOUBLE" for name in value_columns
    )
    moments = compute_moments_by_flag(colors, "true").get(True)
    if moments is None or moments.n < 2:
        return colors.sparkSession.createDataFrame([], schema)

    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    eigenvalues = eigenvalues[::-1].clip(min=0)
    eigenvectors = eigenvectors[:, ::-1]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(COLORS))]
    )
    variance_ratios = (
        eigenvalues / eigenvalues.sum()
        if eigenvalues.any()
        else pa.nulls(len(eigenvalues), pa.float64())
    )
    table = pa.table(
        [
            np.arange(1, len(eigenvalues) + 1),
            eigenvalues,
            variance_ratios,
            *eigenvectors,
        ],
        names=["component_no", *value_columns],
    )
    return colors.sparkSession.createDataFrame(table, schema)


def find_color_outliers(colors: DataFrame, min_distance: float) -> DataFrame:
    """Return sources whose Mahalanobis distance from their class (point-like or extended) exceeds ``min_distance``."""
    sql_by_class = {
        is_extended: moments.mahalanobis()
        for is_extended, moments in compute_moments_by_flag(
            colors, "is_extended"
        ).items()
    }
    distance = F.expr(
        f"double(IF(is_extended, {sql_by_class.get(True, 'NULL')}, {sql_by_class.get(False, 'NULL')}))"
    )
    scored = with_column_once(colors, "mahalanobis", distance)
    return scored.filter(f"mahalanobis > {min_distance}").select(
        "designation", "is_extended", "mahalanobis"
    )


def color_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on source colours to reduce dimensionality for plots and model inputs."""
    return compute_principal_components(
        compute_source_colors(read_table(spark, data_dir, "survey"))
    )


def color_outliers(
    spark: SparkSession, data_dir: str, *, min_distance: float = 5.0
) -> DataFrame:
    """Find colour outliers within each source class, which may be rare objects or bad measurements."""
    return find_color_outliers(
        compute_source_colors(read_table(spark, data_dir, "survey")), min_distance
    )
