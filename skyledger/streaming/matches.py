"""Cross-match newly published sources against external catalogues as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cones import nearest_within
from skyledger.operators.sky_grid import as_probes, assign_grid_cells
from skyledger.plans.matching.counterparts import (
    MATCH_RADIUS_ARCSEC,
    entries_as_targets,
)
from skyledger.sources.database import Database, LoadId, read_table, fingerprint_tables
from skyledger.streaming.runner import StreamOptions, open_stream, run_batches
from skyledger.streaming.tables import StreamTable

ARRIVAL_MATCHES_SCHEMA = (
    "designation STRING, cat_name STRING, cat_id BIGINT, sep_arcsec DOUBLE"
)
_ENTRIES_BY_REGION_SCHEMA = "target_id BIGINT, target_at STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>, cat_name STRING, cell BIGINT"
# Minimum search radius used to size the grid that entries are stored by; gives cells about a degree across.
_REGION_RADIUS_ARCSEC = 600.0


def match_arrivals(
    sources: DataFrame,
    entries: DataFrame,
    database: Database,
    radius_arcsec: float,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append the nearest entry per catalogue for each incoming source. Matching is stateless.

    ``entries`` must be a full table. A copy organized by sky region is rebuilt whenever its files change, so each
    batch reads only the regions around its own sources.
    """
    matches_table = StreamTable(database, "arrival_matches", ARRIVAL_MATCHES_SCHEMA)
    entries_by_region = StreamTable(
        database, "entries_by_region", _ENTRIES_BY_REGION_SCHEMA, "cell"
    )
    probe_stream = as_probes(sources, "designation", "ra", "dec")
    targets = entries_as_targets(entries)
    region_radius = max(radius_arcsec, _REGION_RADIUS_ARCSEC)
    fingerprint = fingerprint_tables(entries, options=region_radius)
    entries_by_region.mirror(
        lambda: assign_grid_cells(probe_stream, targets, region_radius)[1], fingerprint
    )

    def process_batch(probes: DataFrame, load_id: LoadId) -> None:
        candidates = entries_by_region.read(
            near=assign_grid_cells(probes, targets, region_radius)[0]
        ).drop("cell")
        nearest = nearest_within(probes, candidates, radius_arcsec, per=["cat_name"])
        matches_table.append(
            nearest.selectExpr(
                "probe_id AS designation",
                "cat_name",
                "target_id AS cat_id",
                "sep_arcsec",
            ),
            load_id,
        )

    run_batches(probe_stream, database, "arrival_matches", process_batch, pace)
    return matches_table.read()


def stream_crossmatch_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Cross-match a release's sources against the catalogues as the archive publishes them."""
    sources = open_stream(spark, data_dir, "survey", pace)
    entries = read_table(spark, data_dir, "catalog_entries")
    return match_arrivals(
        sources, entries, Database(spark, database_dir), radius_arcsec, pace
    )
