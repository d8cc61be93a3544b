"""Imputation of the near-infrared K magnitude from the four mid-infrared bands."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.formulas import clamp
from skyledger.functions.photometry import are_valid_magnitudes, usable_or_null
from skyledger.operators.cross_fitting import report_model_metrics, with_linear_score
from skyledger.sources.database import read_table

# Clamp inputs to the range of real stars so that outliers cannot distort the quadratic fit.
_INPUTS = (
    clamp("w1mpro - 10", -12, 10),
    clamp("w1mpro - w2mpro", -1, 3),
    clamp("w2mpro - w3mpro", -2, 6),
    clamp("w3mpro - w4mpro", -4, 6),
)
FEATURES = (
    *_INPUTS,
    *(f"{a} * {b}" for a, b in combinations_with_replacement(_INPUTS, 2)),
)


def predicted_k(survey: DataFrame, n_folds: int) -> DataFrame:
    """Return ``observed_k`` and the out-of-fold ``predicted_k`` per source, using a quadratic model of K-W1."""
    sources = survey.filter(
        are_valid_magnitudes("w1mpro", "w2mpro", "w3mpro", "w4mpro")
    ).withColumn("observed_k", usable_or_null("k_m_2mass"))
    scored = with_linear_score(
        sources.withColumn("label", F.expr("observed_k - w1mpro")),
        "designation",
        FEATURES,
        lambda: LinearRegression(solver="normal", regParam=1e-5),
        n_folds,
    )
    return scored.selectExpr(
        "designation", "observed_k", "w1mpro + linear_score AS predicted_k"
    )


def impute_k_magnitudes(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate K for every source with four valid mid-infrared bands, and report the RMSE on held-out sources."""
    predictions = predicted_k(read_table(spark, data_dir, "survey"), n_folds)
    metrics = predictions.selectExpr(
        "count(observed_k) AS n_held_out",
        "sqrt(avg(pow(predicted_k - observed_k, 2))) AS rms_error",
    )
    report_model_metrics(spark, metrics.first().asDict(), output_dir)
    return predictions
