"""Magnitude and colour distributions across a data release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import band_low, is_finite
from skyledger.functions.photometry import (
    INFRARED_BANDS,
    IS_EXTENDED,
    are_valid_magnitudes,
)
from skyledger.operators.medians import compute_group_medians
from skyledger.sources.database import read_table

ZONE_DEGREES = 30


def aggregate_color_bins(survey: DataFrame) -> DataFrame:
    """Compute source counts and median W1 magnitude in bins of 0.125 mag in W1-W2 and 0.25 mag in W3-W4."""
    binned = survey.filter(
        are_valid_magnitudes("w1mpro", "w2mpro", "w3mpro", "w4mpro")
    ).selectExpr(
        "int(floor((w1mpro - w2mpro) * 8)) AS x_bin",
        "int(floor((w3mpro - w4mpro) * 4)) AS y_bin",
        "w1mpro",
        "ext_flg",
    )
    counts = F.count("*").alias("n_sources"), F.expr(
        f"count_if({IS_EXTENDED}) AS n_extended"
    )
    return compute_group_medians(
        binned, ["x_bin", "y_bin"], {"median_w1": "w1mpro"}, *counts
    )


def compute_magnitude_quantiles(
    survey: DataFrame, percents: Sequence[int], accuracy: int
) -> DataFrame:
    """Estimate magnitude percentiles per latitude zone and band, with rank error at most ``n_values / accuracy``."""
    magnitude_columns = [band.magnitude for band in INFRARED_BANDS]
    zoned = survey.filter("glat BETWEEN -90 AND 90").withColumn(
        "zone_low", band_low("glat", ZONE_DEGREES)
    )
    unpivoted = zoned.unpivot(
        "zone_low", magnitude_columns, "column_name", "value"
    ).filter(is_finite("value"))
    quantiles = unpivoted.groupBy("zone_low", "column_name").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(
            "value", [percent / 100 for percent in percents], accuracy
        ).alias("magnitude"),
        F.lit(list(percents)).alias("percent"),
    )
    exploded = quantiles.select(
        "zone_low",
        "column_name",
        "n_values",
        F.inline(F.arrays_zip("percent", "magnitude")),
    )
    return exploded.select(
        "zone_low", "column_name", "percent", "n_values", "magnitude"
    )


def color_color_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin a release by two infrared colours to show where stars, dusty stars and galaxies separate."""
    return aggregate_color_bins(read_table(spark, data_dir, "survey"))


def approx_magnitude_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate magnitude quantiles per band and latitude zone to assess a release's survey depth."""
    return compute_magnitude_quantiles(
        read_table(spark, data_dir, "survey"), percents, accuracy
    )
