"""Bounding-box tree for searching dense cells without comparing every probe with every target.

The targets in these cells are sorted along a Z-order curve and grouped into bounding boxes, which are recursively
grouped into larger boxes. Each level is a DataFrame. Probes traverse the levels through joins, pruning boxes that
cannot affect the result, so the search stays tractable even with a third of all rows in one cluster.

Distances are squared chord lengths. Box bounds use the same arithmetic as pair distances, so they hold exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sky import squared_chord
from skyledger.operators.projection import break_codegen_stage, with_column_once
from skyledger.operators.ranking import number_rows
from skyledger.operators.skew import LookupTable, get_shuffle_partitions
from skyledger.operators.sky_grid import filter_within_radius, squared_chord_of

# Maximum number of children (targets or lower-level boxes) per box.
FAN_OUT = 16

_MIN_BOX_DISTANCE_SQL = " + ".join(
    f"pow(greatest(low.{v} - probe_at.{v}, probe_at.{v} - high.{v}, 0), 2)"
    for v in "xyz"
)
_MAX_BOX_DISTANCE_SQL = " + ".join(
    f"pow(greatest(probe_at.{v} - low.{v}, high.{v} - probe_at.{v}), 2)" for v in "xyz"
)
_TARGET_DISTANCE_SQL = squared_chord("probe_at", "target_at")


class BoxTree:
    """Bounding-box hierarchy over the targets, with one tree for each cell and value of the ``per`` columns."""

    def __init__(self, targets: DataFrame, per: Sequence[str], totals: Sequence[str]):
        self._per, self._totals = list(per), list(totals)
        with_sort_keys = targets.selectExpr(
            "*",
            f"xxhash64({', '.join(['cell', *per])}) AS tree",
            f"{_z_order_key_sql()} AS curve",
        )
        numbered = number_rows(
            with_sort_keys, ["tree", "curve", "target_at", "target_id"], "place"
        )
        self._targets = LookupTable(
            numbered.selectExpr(
                *targets.columns, "tree", f"place DIV {FAN_OUT} AS parent"
            )
        )

        children = self._targets.rows.selectExpr(
            "*",
            "target_at AS low",
            "target_at AS high",
            "struct(target_id AS id, target_at AS at) AS example",
            "1L AS size",
        )
        self._levels: list[LookupTable] = []
        # Build bottom-up until a level has no full box. Each tree then has at most two boxes at that top level.
        while not self._levels or self._levels[0].measured["fullest"] == FAN_OUT ** len(
            self._levels
        ):
            self._levels.insert(
                0, LookupTable(self._boxes_around(children), fullest=F.max("size"))
            )
            children = self._levels[0].rows

    def _boxes_around(self, children: DataFrame) -> DataFrame:
        corners = (
            F.expr(
                f"struct({', '.join(f'{agg_fn}({corner}.{axis}) AS {axis}' for axis in 'xyz')}) AS {corner}"
            )
            for agg_fn, corner in (("min", "low"), ("max", "high"))
        )
        sums = (F.sum(name).alias(name) for name in ["size", *self._totals])
        boxes = children.groupBy("cell", *self._per, "tree", F.expr("parent AS box"))
        return boxes.agg(*corners, F.min("example").alias("example"), *sums).selectExpr(
            "*", f"box DIV {FAN_OUT} AS parent"
        )

    def _open(self, frontier: DataFrame, level: LookupTable) -> DataFrame:
        """Descend one level, joining each probe row to its cell's top-level boxes or its current box's children."""
        if level is self._levels[0]:
            # Partition by probe so that levels small enough to broadcast need no further shuffle.
            probes = (
                frontier.repartition(get_shuffle_partitions(frontier), "probe_id")
                if level.is_small
                else frontier
            )
            return level.join(probes, ["cell"])
        return frontier.join(level.side.drop("cell", *self._per), ["tree", "parent"])

    def nearest(self, frontier: DataFrame, k: int) -> DataFrame:
        """Return candidate pairs within ``reach`` that include each probe's ``k`` nearest, breaking ties by lowest id.

        A box's ``example`` is its target with the lowest id. The ``k`` nearest examples give an upper bound on the
        distance. Boxes beyond that bound, or exactly at it with only higher ids, are pruned.
        """
        passthrough_cols = [*frontier.drop("cell", "reach").columns, *self._per]
        probe_window = Window.partitionBy("probe_id", *self._per).orderBy(
            "to_example", "example_id"
        )
        bound = F.nth_value(
            F.expr("struct(to_example AS distance, example_id AS id)"), k
        )
        bound = bound.over(
            probe_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        distances = (
            f"{_MIN_BOX_DISTANCE_SQL} AS closest",
            f"{squared_chord('probe_at', 'example.at')} AS to_example",
        )
        for level in self._levels:
            frontier = (
                self._open(frontier, level)
                .selectExpr(
                    *passthrough_cols,
                    "reach",
                    "tree",
                    "box AS parent",
                    "example.id AS example_id",
                    *distances,
                )
                .filter("closest <= reach")
                .withColumn("bound", bound)
                .filter(_within_bound_sql("closest", "example_id"))
                .selectExpr(
                    *passthrough_cols,
                    "least(reach, bound.distance) AS reach",
                    "tree",
                    "parent",
                    "bound",
                )
            )
        pairs = self._open(frontier, self._targets).filter(
            _within_bound_sql(_TARGET_DISTANCE_SQL, "target_id")
        )
        return filter_within_radius(pairs).drop(
            "tree", "parent", "bound", *self._totals
        )

    def totals(self, frontier: DataFrame, radii: Sequence[float | str]) -> DataFrame:
        """Sum over each probe's targets, grouped by the smallest of ``radii`` that contains them (``sep_arcsec``).

        A box entirely within one ring uses its pre-aggregated sums, so only boxes that straddle a radius are expanded.
        """
        limits = [*map(squared_chord_of, radii[:-1]), "reach"]

        def ring_sql(distance: str) -> str:
            cases = (
                f"WHEN {distance} <= {limit} THEN {index}"
                for index, limit in enumerate(limits)
            )
            return f"CASE {' '.join(cases)} ELSE {len(limits)} END"

        # A ring index of -1 marks a box that straddles a radius.
        box_ring = F.expr(
            f"IF({ring_sql('closest')} = {ring_sql('farthest')}, {ring_sql('closest')}, -1)"
        )
        passthrough_cols = [*frontier.drop("cell").columns, *self._per]
        level_results = []
        for level in self._levels:
            boxes = self._open(break_codegen_stage(frontier), level)
            boxes = boxes.selectExpr(
                "*",
                f"{_MIN_BOX_DISTANCE_SQL} AS closest",
                f"{_MAX_BOX_DISTANCE_SQL} AS farthest",
            )
            level_results.append(with_column_once(boxes, "ring", box_ring))
            frontier = (
                level_results[-1]
                .filter("ring < 0")
                .selectExpr(*passthrough_cols, "tree", "box AS parent")
            )
        pairs = self._open(break_codegen_stage(frontier), self._targets).selectExpr(
            "*", f"{_TARGET_DISTANCE_SQL} AS apart"
        )
        level_results.append(with_column_once(pairs, "ring", F.expr(ring_sql("apart"))))

        radius_cols = [radius for radius in radii if isinstance(radius, str)]
        group_cols = ["probe_id", *self._per, *radius_cols, "ring"]
        sums = (
            reduce(
                DataFrame.union,
                (df.select(*group_cols, *self._totals) for df in level_results),
            )
            .filter(f"ring BETWEEN 0 AND {len(limits) - 1}")
            .groupBy(*group_cols)
            .agg(*(F.sum(name).alias(name) for name in self._totals))
        )
        radius_sql = (
            f"array({', '.join(f'double({radius})' for radius in radii)})[ring]"
        )
        return sums.selectExpr(
            "probe_id", *self._per, *self._totals, f"{radius_sql} AS sep_arcsec"
        )


def _within_bound_sql(distance: str, min_id: str) -> str:
    return f"bound IS NULL OR struct({distance} AS distance, {min_id} AS id) <= bound"


def _z_order_key_sql() -> str:
    """Build SQL for a target's Z-order key, 42 bits per axis. Parsing binary as octal spaces the bits three apart."""

    def interleave_bits(shift: int) -> str:
        digits = (
            f"bin(shiftright(bigint((target_at.{axis} + 1) * {2**41 - 1}), {shift}) % {2**21})"
            for axis in "xyz"
        )
        return " + ".join(
            f"shiftleft(bigint(conv({bits}, 8, 10)), {offset})"
            for offset, bits in enumerate(digits)
        )

    return f"struct({interleave_bits(21)} AS coarse, {interleave_bits(0)} AS fine)"
