"""Cross-match variants for high proper motion stars and crowded fields, where nearest-neighbour matching fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.functions.numbers import is_finite
from skyledger.operators.cones import nearest_within
from skyledger.operators.pairing import match_closest_first
from skyledger.operators.projection import with_column_once
from skyledger.operators.sky_grid import is_within
from skyledger.plans.matching.counterparts import (
    MATCH_RADIUS_ARCSEC,
    as_matches,
    entries_as_targets,
    sources_as_probes,
)
from skyledger.sources.database import read_tables

SOURCE_EPOCH, CATALOG_EPOCH = 2010.5, 2000.0
CATALOGS_WITH_MOTION = ("hip", "urat")


def match_with_proper_motion(
    sed: DataFrame, entries: DataFrame, radius_arcsec: float, years: float
) -> DataFrame:
    """Match each source to its nearest entry per catalogue after applying ``years`` of proper motion to the entries.

    Entries missing either proper motion component keep their original position. ``is_recovered`` marks matches
    that were outside the radius before the correction.
    """
    propagated_position = sky.apply_tangent_offset(
        "raj2000", "dej2000", f"pmra * {years}", f"pmde * {years}"
    )
    stars = entries_as_targets(
        entries, "raj2000", "dej2000", "pmra", "pmde"
    ).withColumnRenamed("target_at", "unmoved_at")
    target_position = F.when(
        is_finite("pmra") & is_finite("pmde"), propagated_position
    ).otherwise(F.col("unmoved_at"))
    stars = with_column_once(stars, "target_at", target_position).select(
        "target_id", "cat_name", "unmoved_at", "target_at"
    )
    nearest = nearest_within(
        sources_as_probes(sed), stars, radius_arcsec, per=["cat_name"]
    )
    matches = as_matches(
        nearest.withColumn(
            "unmoved_arcsec", sky.separation_arcsec("probe_at", "unmoved_at")
        )
    )
    is_recovered = ~is_within("unmoved_arcsec", radius_arcsec)
    return matches.select(
        "file_id",
        "cat_name",
        "cat_id",
        "sep_arcsec",
        "unmoved_arcsec",
        is_recovered.alias("is_recovered"),
    )


def match_one_to_one(
    sed: DataFrame, entries: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Greedily match sources to entries, closest pair first, using each at most once per catalogue."""
    pairs = match_closest_first(
        sources_as_probes(sed),
        entries_as_targets(entries),
        radius_arcsec,
        per="cat_name",
    )
    return as_matches(pairs).select("cat_name", "file_id", "cat_id", "sep_arcsec")


def proper_motion_crossmatch(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    years: float = SOURCE_EPOCH - CATALOG_EPOCH,
) -> DataFrame:
    """Propagate catalogue positions to the source epoch before matching, to recover high proper motion stars."""
    sed, entries = read_tables(spark, data_dir, "sed", "catalog_entries")
    return match_with_proper_motion(
        sed,
        entries.filter(F.col("cat_name").isin(*CATALOGS_WITH_MOTION)),
        radius_arcsec,
        years,
    )


def one_to_one_matches(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = 5.0
) -> DataFrame:
    """Match sources to entries one-to-one within each catalogue, for crowded fields."""
    return match_one_to_one(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )
