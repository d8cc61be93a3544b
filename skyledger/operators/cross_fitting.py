"""Cross-fitting: score each row with a model trained on the other folds."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.formulas import value_at_index
from skyledger.sources.files import Folder
from skyledger.workspace import cached, new_folder_path, run_concurrently

log = logging.getLogger(__name__)

# Minimum training examples per feature. With fewer, the model would mostly fit noise.
_EXAMPLES_PER_FEATURE = 3


def with_linear_score(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    estimator_factory: Callable[[], Estimator],
    n_folds: int,
) -> DataFrame:
    """Add ``linear_score``, the out-of-fold linear predictor of a model trained on ``label``.

    Rows are assigned to folds by hashing ``key``. Rows with a null ``label`` are scored but not used for training.
    ``features`` are SQL expressions that must be finite. A fold with insufficient training data scores 0.
    """
    df = df.withColumns(
        {
            "_fold": F.expr(f"int(pmod(xxhash64({key}), {n_folds}))"),
            "_values": F.expr(
                f"array({', '.join(f'double({feature})' for feature in features)})"
            ),
        }
    )
    training_df = df.filter("label IS NOT NULL").select(
        "_fold", "label", array_to_vector(F.col("_values")).alias("features")
    )
    with cached(training_df):
        # Collects only one row per fold.
        fold_stats = (
            training_df.groupBy("_fold")
            .agg(F.count("*"), F.min("label"), F.max("label"))
            .collect()
        )

        def fit_excluding(fold: int) -> list[float]:
            stats = [row[1:] for row in fold_stats if row[0] != fold]
            n_examples = sum(n for n, _, _ in stats)
            labels = {label for _, *min_max in stats for label in min_max}
            if n_examples < _EXAMPLES_PER_FEATURE * len(features) or len(labels) < 2:
                return [0.0] * (len(features) + 1)
            model = estimator_factory().fit(training_df.filter(f"_fold != {fold}"))
            return [*model.coefficients.toArray(), model.intercept]

        weights = run_concurrently(
            df.sparkSession, [partial(fit_excluding, fold) for fold in range(n_folds)]
        )

    factors = [*(f"_values[{index}]" for index in range(len(features))), "1"]
    terms = (
        f"{value_at_index(coefs, '_fold')} * {factor}"
        for factor, coefs in zip(factors, zip(*weights))
    )
    return df.withColumn("linear_score", F.expr(" + ".join(terms))).drop(
        "_fold", "_values"
    )


def report_model_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], output_path: str | None
) -> None:
    """Log how a model did on held-out rows, and keep the figures as ``quality.json``."""
    output_folder = Folder(spark, output_path or new_folder_path(spark, "model"))
    output_folder.write_text("quality.json", json.dumps(metrics, indent=2) + "\n")
    log.info("held-out quality %s, written to %s", metrics, output_folder.uri)
