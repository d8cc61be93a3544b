"""Positional searches: fixed- and variable-radius cone searches, nearest stars and recovery of misspelt names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.functions.numbers import is_finite
from skyledger.functions.text import strip
from skyledger.operators.cones import (
    count_within,
    k_nearest,
    nearest_within,
    pairs_within,
)
from skyledger.operators.integrity import orphans
from skyledger.operators.ranking import number_within
from skyledger.operators.sky_grid import as_probes, as_targets
from skyledger.plans.matching.counterparts import (
    MATCH_RADIUS_ARCSEC,
    as_matches,
    entries_as_targets,
    sources_as_probes,
)
from skyledger.sources.database import read_tables
from skyledger.workspace import checkpoint


def rank_pairs_by_separation(
    sed_df: DataFrame, entries_df: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Return all source-entry pairs within the radius, ranked by separation per source and catalogue."""
    pairs_df = as_matches(
        pairs_within(
            sources_as_probes(sed_df), entries_as_targets(entries_df), radius_arcsec
        )
    )
    ranked_df = number_within(
        pairs_df, ["file_id", "cat_name"], ["sep_arcsec", "cat_id"], "place"
    )
    return ranked_df.selectExpr(
        "file_id", "cat_id", "cat_name", "sep_arcsec", "int(place) AS match_rank"
    )


def run_cone_searches(requests_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return a validity flag, the entry count and the nearest entry for each cone search request."""
    is_valid = (
        sky.is_valid_position("ra", "dec")
        & F.expr("cat_name IS NOT NULL AND radius_arcsec >= 0")
        & is_finite("radius_arcsec")
    )
    requests_df = requests_df.withColumn("is_valid", F.coalesce(is_valid, F.lit(False)))
    probes_df = as_probes(
        requests_df.filter("is_valid"),
        "request_id",
        "ra",
        "dec",
        "cat_name",
        "radius_arcsec",
    )
    results_df = count_within(
        probes_df, entries_as_targets(entries_df), "radius_arcsec", on=["cat_name"]
    )
    return requests_df.join(
        results_df.withColumnRenamed("probe_id", "request_id"), "request_id", "left"
    ).selectExpr(
        "request_id",
        "is_valid",
        "IF(is_valid, coalesce(n_within, 0), NULL) AS n_entries",
        "target_id AS nearest_cat_id",
        "sep_arcsec AS nearest_arcsec",
    )


def find_nearest_entries(sed_df: DataFrame, entries_df: DataFrame, k: int) -> DataFrame:
    """Return each source's ``k`` nearest entries, with no distance limit."""
    nearest_df = k_nearest(
        sources_as_probes(sed_df), entries_as_targets(entries_df).drop("cat_name"), k
    )
    return nearest_df.selectExpr(
        "probe_id AS id", "rank AS neighbor_rank", "target_id AS cat_id", "sep_arcsec"
    )


def match_orphan_names(
    subjects_df: DataFrame, sed_df: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Match each orphaned subject ``wise_id`` to the source nearest to the position encoded in that name."""
    orphans_df = checkpoint(
        orphans(subjects_df, "wise_id", sed_df, "designation")
        .withColumn("name", F.regexp_replace(strip("key_value"), r"\Aj", "J"))
        .select(
            F.col("key_value").alias("wise_id"),
            "n_rows",
            sky.parse_name_position("name").alias("spelt"),
        )
    )
    probes_df = as_probes(orphans_df, "wise_id", "spelt.ra", "spelt.dec")
    nearest_df = nearest_within(
        probes_df, as_targets(sed_df, "id", "ra", "dec"), radius_arcsec
    )
    return orphans_df.join(
        nearest_df.withColumnRenamed("probe_id", "wise_id"), "wise_id", "left"
    ).selectExpr(
        "wise_id",
        "n_rows",
        "IF(spelt IS NULL, 'unreadable', IF(target_id IS NULL, 'not_found', 'recovered')) AS outcome",
        "target_id AS source_id",
        "sep_arcsec",
    )


def cone_pairs(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """List every catalogue entry within the match radius of every source, with its separation and rank."""
    return rank_pairs_by_separation(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )


def batch_cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a table of cone search requests, with radii ranging from zero to the whole sky."""
    return run_cone_searches(
        *read_tables(spark, data_dir, "cone_requests", "catalog_entries")
    )


def nearest_bright_stars(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Find each source's nearest bright stars, as calibrators or possible causes of glare."""
    sed_df, entries_df = read_tables(spark, data_dir, "sed", "catalog_entries")
    return find_nearest_entries(sed_df, entries_df.filter("cat_name = 'hip'"), k)


def recover_orphan_subjects(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = 5.0
) -> DataFrame:
    """Match subjects with an unknown source name to stored sources using the position encoded in the name."""
    return match_orphan_names(
        *read_tables(spark, data_dir, "subjects", "sed"), radius_arcsec
    )
