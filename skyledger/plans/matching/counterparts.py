"""Find each source's counterpart in an external catalogue: the nearest entry within the match radius."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from skyledger.functions.numbers import clean_measurement
from skyledger.operators.cones import nearest_within
from skyledger.operators.sky_grid import as_probes, as_targets
from skyledger.schemas import get_measurement_columns

MATCH_RADIUS_ARCSEC = 1.0


def sources_as_probes(sed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert sources with a valid position to probes (cone centres)."""
    return as_probes(sed_df, "id", "ra", "dec", *extra_cols)


def entries_as_targets(entries_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert catalogue entries with a valid position to targets, keeping ``cat_name``."""
    return as_targets(
        entries_df, "cat_id", "raj2000", "dej2000", "cat_name", *extra_cols
    )


def as_matches(results_df: DataFrame) -> DataFrame:
    """Map search results to the match table column names: ``file_id`` for the source and ``cat_id`` for the entry."""
    return results_df.withColumnsRenamed(
        {"probe_id": "file_id", "target_id": "cat_id"}
    ).drop("probe_at", "target_at")


def find_counterparts(
    sed_df: DataFrame,
    entries_df: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    *,
    of_source: Sequence[str] = (),
    of_entry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the nearest match per source and catalogue: ``file_id``, ``cat_name``, ``cat_id`` and ``sep_arcsec``.

    ``of_source`` and ``of_entry`` list extra columns to pass through. Ties are broken by the lowest ``cat_id``, and
    an entry can match multiple sources. Unmatched sources are omitted.
    """
    probes_df = sources_as_probes(sed_df, *of_source)
    targets_df = entries_as_targets(entries_df, *of_entry)
    return as_matches(
        nearest_within(probes_df, targets_df, radius_arcsec, per=["cat_name"])
    )


def clean_measurement_columns(*catalogs: str) -> list[Column]:
    """Return the given catalogues' measurement columns, cleaned for storage in the match tables."""
    return [
        clean_measurement(name).alias(name)
        for name in get_measurement_columns(*catalogs)
    ]
