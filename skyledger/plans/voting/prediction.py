"""Predict from catalogue features alone whether volunteers would label a source as good."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.formulas import clamp, number
from skyledger.functions.photometry import INFRARED_BANDS, usable_or_null
from skyledger.operators.cross_fitting import report_model_metrics, with_linear_score
from skyledger.plans.voting.tallies import MIN_CONSENSUS_VOTES, classify_by_majority
from skyledger.sources.database import read_tables
from skyledger.workspace import checkpoint_with_metrics

# Feature expression -> (typical value used for centring, maximum absolute deviation from it).
INPUTS = {
    "j_m_2mass - h_m_2mass": (0.3, 1.5),
    "h_m_2mass - k_m_2mass": (0.2, 1.5),
    "k_m_2mass - w1mpro": (0.2, 1.5),
    "w1mpro - w2mpro": (0.1, 1.5),
    "w2mpro - w3mpro": (0.3, 5),
    "w3mpro - w4mpro": (1.0, 4),
    "w1mpro": (9.5, 8),
    "ln(1 + abs(glat))": (2.7, 3),
    "ln(w4sigmpro)": (-3.5, 3),
}


def _deviation_sql(expr: str, centre: float, limit: float) -> str:
    """Build SQL that centres a feature, clamps it to +/- ``limit``, and imputes 0 for null or NaN."""
    return f"nvl({clamp(f'nanvl({expr}, NULL) - {number(centre)}', -limit, limit)}, 0)"


def score_sources(
    sed: DataFrame, consensus: DataFrame, n_folds: int
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return each source's ``id``, ``is_good`` and out-of-fold logistic regression ``score``, plus model metrics."""
    prepared = sed.withColumns(
        {band.magnitude: usable_or_null(band.magnitude) for band in INFRARED_BANDS}
    )
    inputs = {
        f"x{index}": _deviation_sql(expr, *INPUTS[expr])
        for index, expr in enumerate(INPUTS)
    }
    prepared = prepared.selectExpr(
        "id", "designation", *(f"{expr} AS {name}" for name, expr in inputs.items())
    )
    # Quadratic terms let the model penalize a colour that deviates in either direction.
    features = [*inputs, *(f"{name} * {name}" for name in inputs)]
    sources, metrics = checkpoint_with_metrics(
        prepared.join(
            consensus.selectExpr("designation", "is_good", "double(is_good) AS label"),
            "designation",
            "left",
        ),
        n_held_out=F.count("is_good"),
        n_good=F.count_if("is_good"),
    )
    scored = with_linear_score(
        sources,
        "id",
        features,
        lambda: LogisticRegression(regParam=0.01, tol=1e-4),
        n_folds,
    )
    scored = scored.withColumn("score", F.expr("1 / (1 + exp(-linear_score))"))

    has_both_classes = 0 < metrics["n_good"] < metrics["n_held_out"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = (
        evaluator.evaluate(scored.filter("label IS NOT NULL"))
        if has_both_classes
        else None
    )
    return scored.select("id", "is_good", "score"), {**metrics, "area_under_roc": auc}


def predict_good_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    min_votes: int = MIN_CONSENSUS_VOTES,
    n_folds: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a good-source classifier on majority-vote labels, score all sources, and report held-out metrics."""
    sed, subjects, classifications = read_tables(
        spark, data_dir, "sed", "subjects", "classifications"
    )
    scores, metrics = score_sources(
        sed, classify_by_majority(subjects, classifications, min_votes), n_folds
    )
    report_model_metrics(spark, metrics, output_dir)
    return scores
