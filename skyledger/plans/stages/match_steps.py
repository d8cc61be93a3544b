"""Individual cross-match stages and dry runs that do not persist their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.sky import separation_arcsec
from skyledger.operators.cones import pairs_within
from skyledger.operators.sky_grid import as_targets
from skyledger.plans.matching.counterparts import (
    MATCH_RADIUS_ARCSEC,
    as_matches,
    find_counterparts,
    entries_as_targets,
    sources_as_probes,
    clean_measurement_columns,
)
from skyledger.plans.matching.match_tables import (
    build_match_rows,
    find_matches,
    find_unmatched_sources,
)
from skyledger.schemas import CATALOGS, get_measurement_columns
from skyledger.sources.database import Database, read_table, read_tables


def project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources that have a valid position and are therefore eligible for matching."""
    return sources_as_probes(
        read_table(spark, data_dir, "sed"), "ra", "dec"
    ).selectExpr("probe_id AS id", "ra", "dec")


def skip_resolved(
    spark: SparkSession, data_dir: str, *, catalog: str = "urat"
) -> DataFrame:
    """Return the sources with no stored match in ``catalog``, which the next run will try to match."""
    return find_unmatched_sources(*read_tables(spark, data_dir, "sed", catalog)).select(
        "id", "ra", "dec"
    )


def angular_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the angular separation between each stored source and its position in the current archive release."""
    sed, survey = read_tables(spark, data_dir, "sed", "survey")
    joined = sources_as_probes(sed, "designation").join(
        as_targets(survey, "designation", "ra", "dec", "designation"), "designation"
    )
    return joined.select(
        "designation", separation_arcsec("probe_at", "target_at").alias("sep_arcsec")
    )


def cone_join(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return all (source, catalogue entry) pairs within the match radius."""
    sed, entries = read_tables(spark, data_dir, "sed", "catalog_entries")
    return as_matches(
        pairs_within(sources_as_probes(sed), entries_as_targets(entries), radius_arcsec)
    )


def best_match(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return the nearest entry within the match radius for each source and catalogue."""
    return find_counterparts(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )


def project_match_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned measurements that matching would store for all catalogues, as one DataFrame."""
    matches = find_counterparts(
        *read_tables(spark, data_dir, "sed", "catalog_entries"),
        of_entry=get_measurement_columns(*CATALOGS),
    )
    return matches.select("file_id", "cat_name", *clean_measurement_columns(*CATALOGS))


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the already resolved, newly matched and unmatched sources per catalogue in a dry run."""
    database = Database.working_copy(spark, data_dir, ["sed"], if_present=CATALOGS)
    _, outcomes = find_matches(
        database, read_table(spark, data_dir, "catalog_entries"), list(CATALOGS)
    )
    return outcomes.groupBy("cat_name", "outcome").agg(
        F.count("*").alias("n_sources"), F.sum("n_matches").alias("n_matches")
    )


def enrich_hip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parallax, proper motion and magnitude of each source's bright-star counterpart in ``hip``."""
    return _preview_catalog_matches(spark, data_dir, "hip")


def enrich_urat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proper motion and five optical magnitudes of each ``urat`` counterpart, ignoring stored matches."""
    return _preview_catalog_matches(spark, data_dir, "urat")


def enrich_ais(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ultraviolet magnitudes of each source's counterpart in ``ais``."""
    return _preview_catalog_matches(spark, data_dir, "ais")


def enrich_hip_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blue and visual magnitudes of each source's counterpart in ``hip_main``."""
    return _preview_catalog_matches(spark, data_dir, "hip_main")


def enrich_iphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the red, near-infrared and H-alpha magnitudes of each source's counterpart in ``iphas``."""
    return _preview_catalog_matches(spark, data_dir, "iphas")


def _preview_catalog_matches(
    spark: SparkSession, data_dir: str, catalog: str
) -> DataFrame:
    return build_match_rows(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), catalog
    )
