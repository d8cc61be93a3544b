"""A 3D grid index over unit vectors that turns an angular distance join into an equi-join.

A search has two sides. *Probes* are cone centres, with a unique ``probe_id`` and a unit vector ``probe_at``.
*Targets* are the points being searched, with a unique ``target_id`` and a unit vector ``target_at``. Other
columns are passed through. Each target is assigned to one cell and each probe is replicated to the cells its
cone overlaps (at most eight), so joining on the cell produces each candidate pair exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import sky

# Cells are about this many radii wide, so a probe overlaps two or three, and never narrower than MIN_CELL_ARCSEC.
RADII_PER_CELL = 6
MIN_CELL_ARCSEC = 16
# Well below measurement precision but above floating-point error, so pairs exactly on the boundary are included.
TOLERANCE_ARCSEC = 1e-9


def as_probes(
    df: DataFrame, key: str, lon: str, lat: str, *extra_cols: Column | str
) -> DataFrame:
    """Convert rows with a valid position to probes (cone centres)."""
    return _as_points(df, "probe", key, lon, lat, extra_cols)


def as_targets(
    df: DataFrame, key: str, lon: str, lat: str, *extra_cols: Column | str
) -> DataFrame:
    """Convert rows with a valid position to cone search targets."""
    return _as_points(df, "target", key, lon, lat, extra_cols)


def _as_points(
    df: DataFrame,
    side: str,
    key: str,
    lon: str,
    lat: str,
    extra_cols: Sequence[Column | str],
) -> DataFrame:
    return df.filter(sky.is_valid_position(lon, lat)).select(
        F.expr(key).alias(f"{side}_id"),
        sky.to_unit_vector(lon, lat).alias(f"{side}_at"),
        *extra_cols,
    )


def swap_side(df: DataFrame) -> DataFrame:
    """Convert probes to targets, or vice versa, by renaming the ID and position columns."""
    rename_map = {
        "probe_id": "target_id",
        "probe_at": "target_at",
        "target_id": "probe_id",
        "target_at": "probe_at",
    }
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))


def is_within(separation: str, radius: float | str) -> Column:
    """Check whether ``separation`` is at most ``radius``, both in arcseconds."""
    return F.expr(f"{separation} <= {radius} + {TOLERANCE_ARCSEC}")


def squared_chord_of(radius: float | str) -> str:
    """Build SQL for the maximum squared chord length within a radius. Comparing chords avoids per-pair trigonometry."""
    chord = f"2 * sin(({radius} + {TOLERANCE_ARCSEC}) / {2 * sky.ARCSEC_PER_RADIAN})"
    return f"IF({radius} < {sky.HALF_TURN_ARCSEC}, pow({chord}, 2), double('inf'))"


def assign_grid_cells(
    probes_df: DataFrame,
    targets_df: DataFrame,
    radius: float | str,
    on: Sequence[str] = (),
    radii_per_cell: float = RADII_PER_CELL,
) -> tuple[DataFrame, DataFrame]:
    """Return probes and targets keyed by grid ``cell``, with each probe's radius as a squared chord in ``reach``.

    ``radius`` is in arcseconds: a number or the name of a probe column. Probes with very different radii use
    different cell sizes, and targets are replicated once per size in use (at most ten). The ``on`` columns must be
    present and non-null on both sides; they are hashed into ``cell`` and act as additional join keys.
    """
    capped_radius = f"least(double({radius}), {sky.HALF_TURN_ARCSEC})"
    if isinstance(radius, str):
        grid_level = f"ceil(log(4, greatest({radii_per_cell / 2} * {capped_radius} / {MIN_CELL_ARCSEC}, 1)))"
        probe_cells_df = probes_df.withColumn(
            "_side",
            F.expr(
                f"{MIN_CELL_ARCSEC} * pow(4, {grid_level}) / {sky.ARCSEC_PER_RADIAN}"
            ),
        )
        cell_sizes = [
            row[0] for row in probe_cells_df.select("_side").distinct().collect()
        ]
        target_cells_df = targets_df.withColumn(
            "_side", F.explode(F.lit(cell_sizes or [1.0]))
        )
    elif 0 <= radius < math.inf:
        cell_size = F.lit(
            max(MIN_CELL_ARCSEC, radii_per_cell * radius) / sky.ARCSEC_PER_RADIAN
        )
        probe_cells_df, target_cells_df = probes_df.withColumn(
            "_side", cell_size
        ), targets_df.withColumn("_side", cell_size)
    else:
        raise ValueError(
            f"the radius must be a finite number of arcseconds, not negative: {radius}"
        )

    # Arc length is an upper bound on chord length; the margin covers the tolerance and rounding error.
    arc_length = f"({capped_radius} + 1e-6) / {sky.ARCSEC_PER_RADIAN}"
    probe_cells_df = probe_cells_df.withColumn(
        "reach", F.expr(squared_chord_of(radius))
    )
    for axis in "xyz":
        cell_range = f"sequence(floor((probe_at.{axis} - {arc_length}) / _side), floor((probe_at.{axis} + {arc_length}) / _side))"
        probe_cells_df = probe_cells_df.selectExpr(
            "*", f"explode({cell_range}) AS _{axis}"
        )

    # Hash collisions between distant cells only add candidate pairs, which the exact distance filter removes.
    shared_keys = ", ".join([*on, "_side"])
    cell_coords = ", ".join(f"floor(target_at.{axis} / _side)" for axis in "xyz")
    return (
        probe_cells_df.selectExpr(
            *probes_df.columns, "reach", f"xxhash64({shared_keys}, _x, _y, _z) AS cell"
        ),
        target_cells_df.selectExpr(
            *(name for name in targets_df.columns if name not in on),
            f"xxhash64({shared_keys}, {cell_coords}) AS cell",
        ),
    )


def filter_within_radius(candidates_df: DataFrame) -> DataFrame:
    """Filter probe-target pairs to those within the probe's ``reach`` and add ``sep_arcsec``."""
    matched_df = candidates_df.filter(
        f"{sky.squared_chord('probe_at', 'target_at')} <= reach"
    )
    return matched_df.withColumn(
        "sep_arcsec", sky.separation_arcsec("probe_at", "target_at")
    ).drop("cell", "reach")
