"""Selection of infrared excess sources, which are brighter at 22 micrometres than stellar emission predicts.

Point sources are dusty disk candidates. Extended sources are mostly galaxies and are added to the removal lists.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyledger.functions.numbers import band_low
from skyledger.functions.photometry import EXCESS_ERROR, IS_EXTENDED
from skyledger.schemas import SOURCE_COLUMNS, TABLES
from skyledger.sources.database import read_table
from skyledger.sources.name_lists import write_name_lists
from skyledger.workspace import checkpoint, new_folder_path

# Galactic latitude bands that have a removal list, as (low, high] intervals.
REMOVAL_BANDS = (
    (-60, -50),
    (-30, -25),
    (-25, -20),
    (-20, -15),
    (15, 20),
    (20, 25),
    (25, 30),
    (50, 60),
)

_DOUBLE_COLUMNS = [
    field.name for field in TABLES["survey"] if field.dataType == DoubleType()
]


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the infrared excess selection cuts."""

    brightest_w1: float = 3.5
    min_excess: float = 0.25
    min_significance: float = 5.0
    min_w1_snr: float = 10.0
    min_w4_snr: float = 10.0
    max_w4_chi2: float = 1.3
    w4_detections_above: int = 5
    deblending_flag: int = 0
    blend_size: int = 1
    near_infrared_counterparts: int = 1
    artifact_letters: str = "DHOP"
    min_extended_distance_arcsec: float = 30.0

    def cuts(self) -> dict[str, str]:
        """Return the SQL predicates keyed by cut name, in the order they are applied."""
        artifact_flags = ", ".join(map(repr, self.artifact_letters or " "))
        return {
            "unsaturated": f"w1mpro > {self.brightest_w1}",
            "red": f"w4mpro < w1mpro - {self.min_excess}",
            "significant": f"w1mpro > {self.min_significance} * {EXCESS_ERROR} + w4mpro",
            "w1_signal": f"w1snr >= {self.min_w1_snr}",
            "w4_signal": f"w4snr >= {self.min_w4_snr}",
            "well_fitted": f"w4rchi2 < {self.max_w4_chi2}",
            "seen_often": f"w4nm > {self.w4_detections_above}",
            "not_deblended": f"na = {self.deblending_flag}",
            "single": f"nb = {self.blend_size}",
            "one_counterpart": f"n_2mass = {self.near_infrared_counterparts}",
            "no_artifact": f"substr(cc_flags, 1, 1) NOT IN ({artifact_flags}) AND substr(cc_flags, 4, 1) NOT IN ({artifact_flags})",
            "isolated": f"xscprox IS NULL OR isnan(xscprox) OR xscprox > {self.min_extended_distance_arcsec}",
        }


def all_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with AND, making each reject NaN in columns where it has no ``isnan`` check of its own.

    Columns in the comparisons are left unwrapped to preserve Parquet predicate pushdown.
    """
    predicates = []
    for condition in conditions:
        unguarded_columns = [
            name
            for name in _DOUBLE_COLUMNS
            if re.search(rf"\b{name}\b", condition)
            and f"isnan({name})" not in condition
        ]
        predicates += [
            f"({condition})",
            *(f"NOT isnan({name})" for name in unguarded_columns),
        ]
    return " AND ".join(dict.fromkeys(predicates))


def select_excess_sources(
    survey: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the sources that pass every cut, both point-like and extended."""
    return survey.filter(all_of(list(thresholds.cuts().values())))


def assign_latitude_bands(
    sources: DataFrame, bands: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return ``designation``, ``band_low`` and ``band_high`` for sources within the given latitude bands."""
    band_structs = ", ".join(
        f"struct({low} AS band_low, {high} AS band_high)" for low, high in bands
    )
    in_any_band = " OR ".join(f"glat > {low} AND glat <= {high}" for low, high in bands)
    exploded = sources.filter(in_any_band).selectExpr(
        "designation", "glat", f"inline(array({band_structs}))"
    )
    return exploded.filter("glat > band_low AND glat <= band_high").drop("glat")


def select_extended_by_band(
    survey: DataFrame, bands: Sequence[tuple[int, int]], thresholds: Thresholds
) -> DataFrame:
    """Return the extended sources that pass every cut, with their latitude band."""
    return assign_latitude_bands(
        select_excess_sources(survey, thresholds).filter(IS_EXTENDED), bands
    )


def compute_cut_flow(survey: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """For each cut, count the rows that pass it, that pass it and all earlier cuts, and that fail only that cut.

    A single scan aggregates the table into counts per failure bitmask, with one bit per cut.
    """
    failure_mask = " + ".join(
        f"IF({all_of([condition])}, 0, {1 << index})"
        for index, condition in enumerate(conditions)
    )
    mask_counts = survey.groupBy(F.expr(f"{failure_mask} AS failed")).agg(
        F.count("*").alias("n")
    )
    # Add a zero-count row so that every cut appears in the result even when the table is empty.
    mask_counts = mask_counts.union(survey.sparkSession.sql("SELECT 0, 0L"))
    by_cut = mask_counts.selectExpr(
        "*", f"explode(sequence(1, {len(conditions)})) AS cut_no"
    )
    return (
        by_cut.withColumn("bit", F.expr("shiftleft(1, cut_no - 1)"))
        .groupBy("cut_no")
        .agg(
            F.expr("sum(IF(failed & bit = 0, n, 0)) AS n_pass"),
            F.expr("sum(IF(failed % (2 * bit) = 0, n, 0)) AS n_remaining"),
            F.expr("sum(IF(failed = bit, n, 0)) AS n_only_failure"),
        )
    )


def select_excess_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Select sources with a clean, significant excess and write them as CSV, partitioned by galactic latitude band."""
    selected = select_excess_sources(read_table(spark, data_dir, "survey"), thresholds)
    candidates = checkpoint(
        selected.select(
            *SOURCE_COLUMNS,
            F.expr(f"{IS_EXTENDED} AS is_extended"),
            band_low("glat", 5).alias("band_low"),
        )
    )
    candidates.drop("is_extended").hint("rebalance", "band_low").write.partitionBy(
        "band_low"
    ).csv(
        output_dir or new_folder_path(spark, "candidates"),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return candidates.selectExpr(
        "designation",
        "w1mpro - w4mpro AS excess",
        f"{EXCESS_ERROR} AS excess_error",
        "is_extended",
        "band_low",
    )


def build_removal_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bands: Sequence[tuple[int, int]] = REMOVAL_BANDS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write one list per latitude band of the extended sources that pass every cut, in the format load jobs expect."""
    extended_sources = checkpoint(
        select_extended_by_band(
            read_table(spark, data_dir, "survey"), bands, thresholds
        )
    )
    band_counts = extended_sources.groupBy("band_low", "band_high").agg(
        F.count("*").alias("rows_in_list")
    )
    removals = extended_sources.join(
        F.broadcast(band_counts), ["band_low", "band_high"]
    ).select(*extended_sources.columns, "rows_in_list")

    cuts = " AND ".join(
        f"({condition})" for condition in [*thresholds.cuts().values(), IS_EXTENDED]
    )
    removals_with_metadata = removals.withColumns(
        {
            "list_name": F.format_string("remove_%+dto%+d", "band_low", "band_high"),
            "conditions": F.format_string(
                "%s AND glat > %d AND glat <= %d", F.lit(cuts), "band_low", "band_high"
            ),
        }
    )
    write_name_lists(
        removals_with_metadata, output_dir or new_folder_path(spark, "removal-lists")
    )
    return removals


def selection_cut_flow(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Report each cut's individual and cumulative pass counts, and the number of sources that fail only that cut."""
    return compute_cut_flow(
        read_table(spark, data_dir, "survey"),
        [*thresholds.cuts().values(), IS_EXTENDED],
    )
