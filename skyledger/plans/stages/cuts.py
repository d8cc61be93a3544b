"""Apply each group of selection cuts in isolation, returning the passing sources and the relevant columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import nan_to_null
from skyledger.functions.photometry import EXCESS_ERROR, IS_EXTENDED
from skyledger.plans.photometry.selection import (
    REMOVAL_BANDS,
    Thresholds,
    all_of,
    select_extended_by_band,
    assign_latitude_bands,
)
from skyledger.sources.database import read_table


def filter_color_excess(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return unsaturated sources that pass the colour excess cut."""
    return _filter_by_cuts(spark, data_dir, thresholds, "unsaturated", "red").select(
        "designation", "w1mpro", "w4mpro"
    )


def filter_significant_excess(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return sources whose colour excess is significant relative to its error."""
    return _filter_by_cuts(spark, data_dir, thresholds, "significant").select(
        "designation", "w1mpro", "w1sigmpro", "w4mpro", "w4sigmpro"
    )


def filter_quality(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return sources that pass the SNR, fit, detection and blending cuts and have one near-infrared counterpart."""
    cuts = (
        "w1_signal",
        "w4_signal",
        "well_fitted",
        "seen_often",
        "not_deblended",
        "single",
        "one_counterpart",
    )
    return _filter_by_cuts(spark, data_dir, thresholds, *cuts).select(
        "designation", "w1snr", "w4snr", "w4rchi2", "w4nm"
    )


def filter_artifact_flags(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return sources that are not flagged as an image artifact in W1 or W4."""
    return _filter_by_cuts(spark, data_dir, thresholds, "no_artifact").select(
        "designation", "cc_flags"
    )


def filter_isolated(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return sources with no known extended source nearby."""
    return _filter_by_cuts(spark, data_dir, thresholds, "isolated").select(
        "designation", nan_to_null("xscprox").alias("xscprox")
    )


def filter_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sources that are flagged as extended."""
    return (
        read_table(spark, data_dir, "survey")
        .filter(IS_EXTENDED)
        .select("designation", "ext_flg")
    )


def filter_latitude_band(
    spark: SparkSession,
    data_dir: str,
    *,
    bands: Sequence[tuple[int, int]] = REMOVAL_BANDS,
) -> DataFrame:
    """Return sources within the given galactic latitude bands, with their assigned band."""
    return assign_latitude_bands(read_table(spark, data_dir, "survey"), bands)


def quadrature_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error of each source's W1-W4 colour."""
    error = nan_to_null(F.expr(EXCESS_ERROR))
    return read_table(spark, data_dir, "survey").select(
        "designation", error.alias("excess_error")
    )


def build_removal_list(
    spark: SparkSession,
    data_dir: str,
    *,
    bands: Sequence[tuple[int, int]] = REMOVAL_BANDS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the names selected for all removal lists as one DataFrame, without writing any files."""
    return select_extended_by_band(
        read_table(spark, data_dir, "survey"), bands, thresholds
    ).select("designation")


def _filter_by_cuts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds, *cuts: str
) -> DataFrame:
    return read_table(spark, data_dir, "survey").filter(
        all_of([thresholds.cuts()[name] for name in cuts])
    )
