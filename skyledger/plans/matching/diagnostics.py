"""Match quality diagnostics: competing matches, chance matches and systematic offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.operators.cones import count_within, search_cones
from skyledger.operators.medians import compute_group_medians
from skyledger.operators.skew import lookup_join
from skyledger.operators.sky_grid import as_probes, is_within, swap_side
from skyledger.plans.matching.counterparts import (
    MATCH_RADIUS_ARCSEC,
    as_matches,
    find_counterparts,
    entries_as_targets,
    sources_as_probes,
)
from skyledger.sources.database import read_tables
from skyledger.workspace import checkpoint

ZONE_DEGREES = 30


def find_competing_matches(
    sed_df: DataFrame, entries_df: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Return each source's nearest entry per catalogue, with candidate counts for both sides and a mutual match flag."""
    sources_df = sources_as_probes(sed_df)
    nearest_df = checkpoint(
        count_within(
            sources_df, entries_as_targets(entries_df), radius_arcsec, per=["cat_name"]
        )
    )
    entry_probes_df = swap_side(nearest_df.select("target_id", "target_at").distinct())
    reverse_matches_df = count_within(
        entry_probes_df, swap_side(sources_df), radius_arcsec
    ).selectExpr(
        "probe_id AS cat_id", "target_id AS nearest_source", "n_within AS n_sources"
    )
    return lookup_join(
        as_matches(nearest_df), reverse_matches_df, ["cat_id"]
    ).selectExpr(
        "file_id",
        "cat_name",
        "cat_id",
        "sep_arcsec",
        "n_within AS n_entries",
        "n_sources",
        "file_id = nearest_source AS is_mutual",
    )


def count_matches_by_radius(
    sed_df: DataFrame,
    entries_df: DataFrame,
    radii_arcsec: Sequence[int],
    shift_arcsec: float,
) -> DataFrame:
    """Count matched sources per catalogue and radius, before and after shifting positions towards the equator.

    Matches at the shifted positions estimate the number of chance matches.
    """
    valid_df = sed_df.filter(sky.is_valid_position("ra", "dec"))
    positions_df = valid_df.selectExpr(
        "id",
        "ra",
        f"stack(2, false, double(dec), true, dec + IF(dec >= 0, -1, 1) * {shift_arcsec} / 3600D) AS (shifted, dec)",
    )
    probes_df = as_probes(positions_df, "struct(id, shifted)", "ra", "dec")
    matches_df = search_cones(
        probes_df, entries_as_targets(entries_df), max(radii_arcsec), per=["cat_name"]
    )
    radius = F.explode(F.lit(list(radii_arcsec)))
    counts_df = (
        matches_df.groupBy("cat_name", "probe_id.id", "probe_id.shifted")
        .agg(F.min("sep_arcsec").alias("sep_arcsec"))
        .withColumn("radius_arcsec", radius)
        .filter(is_within("sep_arcsec", "radius_arcsec"))
        .groupBy("cat_name", "radius_arcsec")
        .agg(
            F.expr("count_if(NOT shifted) AS n_matched"),
            F.expr("count_if(shifted) AS n_displaced"),
        )
    )
    catalog_radii_df = (
        entries_df.select("cat_name").distinct().withColumn("radius_arcsec", radius)
    )
    catalog_radii_df = catalog_radii_df.withColumn(
        "n_sources", valid_df.agg(F.count("*")).scalar()
    )
    return catalog_radii_df.join(
        counts_df, ["cat_name", "radius_arcsec"], "left"
    ).fillna(0)


def compute_offsets_by_zone(
    sed_df: DataFrame, entries_df: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Compute the median east and north counterpart offsets, in arcseconds, per catalogue and declination zone."""
    matches_df = find_counterparts(
        sed_df,
        entries_df,
        radius_arcsec,
        of_source=["ra", "dec"],
        of_entry=["raj2000", "dej2000"],
    )
    offsets_df = matches_df.selectExpr(
        "cat_name",
        f"int(least(floor(dec / {ZONE_DEGREES}) * {ZONE_DEGREES}, {90 - ZONE_DEGREES})) AS zone_low",
        "(raj2000 - ra - 360 * floor((raj2000 - ra + 180) / 360)) * cos(radians(dec)) * 3600 AS east",
        "(dej2000 - dec) * 3600 AS north",
        "sep_arcsec",
    )
    median_cols = {
        "median_east": "east",
        "median_north": "north",
        "median_sep": "sep_arcsec",
    }
    return compute_group_medians(
        checkpoint(offsets_df),
        ["cat_name", "zone_low"],
        median_cols,
        F.count("*").alias("n_matches"),
    )


def mutual_best_matches(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = 3.0
) -> DataFrame:
    """Flag ambiguous matches: entries that have multiple candidate sources or are closer to another source."""
    return find_competing_matches(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )


def match_radius_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    radii_arcsec: Sequence[int] = (1, 2, 3, 5, 10),
    shift_arcsec: float = 30.0,
) -> DataFrame:
    """Compare observed and chance match counts at several radii to help choose a match radius."""
    return count_matches_by_radius(
        *read_tables(spark, data_dir, "sed", "catalog_entries"),
        radii_arcsec,
        shift_arcsec,
    )


def astrometric_offsets(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Measure systematic position offsets between the sources and each catalogue, by declination zone."""
    return compute_offsets_by_zone(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )
