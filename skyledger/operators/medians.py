"""Exact medians for groups of any size.

Spark's ``median`` collects every distinct value of a group in one task. Clamping values to an interval that
contains the median preserves it while leaving few distinct values. For large groups, a quantile sketch narrows
that interval by a factor of a few hundred per pass before the exact aggregate runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import get_max_group_size, lookup_join
from skyledger.workspace import checkpoint_with_metrics

# Maximum number of distinct values per group sent to a single task.
VALUES_PER_TASK = 200_000
# Number of quantile buckets per interval. The sketch's rank error is a fifth of a bucket.
_N_QUANTILES = 1000


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    median_cols: Mapping[str, str],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with ``aggregates`` and the exact median for each ``name: column`` in ``median_cols``.

    The columns must hold finite numbers or null. ``df`` is read more than once; checkpoint it if it is expensive.
    """
    values = {name: F.col(column) for name, column in median_cols.items()}
    if get_max_group_size(df, keys) > VALUES_PER_TASK:
        # Wrap the keys in a struct to make the join null-safe.
        df = keyed_df = df.withColumn("_group", F.struct(*keys))
        for name, column in median_cols.items():
            intervals = _find_median_bounds(
                keyed_df.selectExpr("_group", f"double({column}) AS value").dropna()
            )
            df = lookup_join(
                df,
                intervals.selectExpr("_group", f"struct(low, high) AS _{name}"),
                ["_group"],
                "left",
            )
            values[name] = F.expr(
                f"nvl2({column}, least(greatest({column}, _{name}.low), _{name}.high), NULL)"
            )
    return df.groupBy(*keys).agg(
        *aggregates, *(F.median(value).alias(name) for name, value in values.items())
    )


def _find_median_bounds(values: DataFrame) -> DataFrame:
    """Find ``low`` and ``high`` bounds around each group's middle values, with few values strictly between them."""
    in_bounds = "value > low AND value < high"
    percentages = ", ".join(
        f"{index / _N_QUANTILES}D" for index in range(_N_QUANTILES + 1)
    )
    bounded = values.selectExpr("*", "double('-inf') AS low", "double('inf') AS high")
    while True:
        sketches = bounded.groupBy("_group", "low", "high").agg(
            F.expr("count(*) / 2 - count_if(value <= low) AS middle"),
            F.expr(f"count_if({in_bounds}) AS n_inside"),
            F.expr(
                f"percentile_approx(IF({in_bounds}, value, NULL), array({percentages}), {5 * _N_QUANTILES}) AS fences"
            ),
        )
        # Pad each bound by one bucket and two rows to cover the sketch's error and both middle values.
        low_idx = f"floor((middle - 2) / greatest(n_inside, 1) * {_N_QUANTILES}) - 1"
        high_idx = f"ceil((middle + 2) / greatest(n_inside, 1) * {_N_QUANTILES}) + 1"
        intervals, metrics = checkpoint_with_metrics(
            sketches.selectExpr(
                "_group",
                "n_inside",
                f"coalesce(get(fences, int(greatest(least({low_idx}, {_N_QUANTILES}), -1))), low) AS low",
                f"coalesce(get(fences, int(least(greatest({high_idx}, 0), {_N_QUANTILES + 1}))), high) AS high",
            ),
            widest=F.max("n_inside"),
        )
        if (metrics["widest"] or 0) * 5 / _N_QUANTILES <= VALUES_PER_TASK:
            return intervals
        bounded = lookup_join(values, intervals.drop("n_inside"), ["_group"])
