"""Greedy one-to-one matching of probes to targets, closest pairs first.

Processing all candidate pairs in order is sequential. However, mutual nearest neighbours are always matched,
so those pairs can be accepted in any order and in parallel.

At typical densities the candidate pairs are materialized, and one pass resolves nearly all of them. The remaining
points, or all points if the data is skewed, are partitioned into tiles with an overlap margin. Each task follows
nearest-neighbour chains within its tile without materializing pairs. Matches that depend on points beyond the
margin are deferred to the next pass, which shifts the tile grid.

If a tile has too many points for one task, a distributed pass first matches *sites*: groups of unmatched points
from one side at the same position. The task then receives only the points with the closest nearest neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.formulas import number
from skyledger.functions.sky import ARCSEC_PER_RADIAN
from skyledger.operators.cones import NEAREST_FIRST_ORDER, search_cones
from skyledger.operators.many_to_many import ManyToManyJoin
from skyledger.operators.ranking import WINDOW_ROWS, number_within, top_per_group
from skyledger.operators.skew import get_max_group_size, lookup_join
from skyledger.operators.sky_grid import (
    filter_within_radius,
    assign_grid_cells,
    squared_chord_of,
)
from skyledger.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    stage,
    stage_with_metrics,
)

# Approximate maximum number of points that one task matches at a time.
TILE_POINTS = 50_000
# Tile width, in radii. The overlap margin is two radii wide.
TILE_RADII = 32

_PAIR_COLUMNS = ["class", "probe_id", "target_id", "sep_arcsec"]
_POINT_KEY = ["class", "is_probe", "id"]
_ENDPOINT_EXPRS = [
    "class",
    "stack(2, true, probe_id, false, target_id) AS (is_probe, id)",
]
_SITE_KEY = ["class", "is_probe", "at"]


def match_closest_first(
    probes: DataFrame, targets: DataFrame, radius: float, per: str
) -> DataFrame:
    """Greedily match pairs within ``radius``, in order of separation, ``probe_id`` and ``target_id``.

    A pair is accepted unless its probe or target is already matched. Each value of the target column ``per``
    is matched independently. Both id columns must have the same type.
    """
    targets = targets.selectExpr(f"{per} AS class", "target_at", "target_id")
    passes = _iter_matching_passes(
        probes.select("probe_id", "probe_at"), targets, radius
    )
    return reduce(DataFrame.unionByName, passes).withColumnRenamed("class", per)


def _iter_matching_passes(
    probes: DataFrame, targets: DataFrame, radius: float
) -> Iterator[DataFrame]:
    """Yield the pairs matched in each pass."""
    candidates = _list_candidates(probes, targets, radius)
    if candidates is None:
        probes = (
            search_cones(probes, targets, radius, per=["class"])
            .select("class", *probes.columns)
            .distinct()
        )
    else:
        matches, unresolved = _split_mutual_nearest(candidates)
        yield matches
        probes = (
            unresolved.select("class", "probe_id").distinct().join(probes, "probe_id")
        )
        targets = targets.join(unresolved, ["class", "target_id"], "semi")

    unmatched = probes.selectExpr(
        "class", "true AS is_probe", "probe_at AS at", "probe_id AS id"
    )
    unmatched = unmatched.union(
        targets.selectExpr("class", "false", "target_at", "target_id")
    )
    for pass_no in count():
        unmatched, metrics = stage_with_metrics(
            unmatched.select(*_POINT_KEY, "at"), n_free=F.count("*")
        )
        if not metrics["n_free"]:
            return
        tiles = _assign_tiles(unmatched, radius, pass_no)
        if get_max_group_size(tiles, ["class", "tile"]) > TILE_POINTS:
            matches, unmatched = _pair_sites(unmatched, radius)
            yield matches
            tiles = _shrink_dense_tile_radius(_assign_tiles(unmatched, radius, pass_no))
        schema = unmatched.selectExpr(
            "class", "id AS probe_id", "id AS target_id", "0D AS sep_arcsec"
        ).schema.toNullable()
        resolved = stage(
            tiles.groupBy("class", "tile").applyInArrow(_pair_tile, schema)
        )
        yield resolved.dropna()
        unmatched = unmatched.join(
            resolved.selectExpr(*_ENDPOINT_EXPRS), _POINT_KEY, "anti"
        )


def _list_candidates(
    probes: DataFrame, targets: DataFrame, radius: float
) -> DataFrame | None:
    """Return all pairs within ``radius``, or None if the join is skewed or a point has too many pairs for one task."""
    join = ManyToManyJoin(*assign_grid_cells(probes, targets, radius), "cell")
    if join.crowded:
        return None
    candidates = checkpoint(
        filter_within_radius(join.calm_pairs()).select(_PAIR_COLUMNS)
    )
    return (
        candidates
        if get_max_group_size(candidates.selectExpr(*_ENDPOINT_EXPRS), _POINT_KEY)
        <= WINDOW_ROWS
        else None
    )


def _split_mutual_nearest(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Given all candidates, return the mutual nearest pairs and the pairs with both endpoints still unmatched."""
    probe_window = Window.partitionBy("class", "probe_id")
    target_window = Window.partitionBy("class", "target_id")
    flagged = stage(
        candidates.withColumn(
            "probe_rank",
            F.row_number().over(probe_window.orderBy("sep_arcsec", "target_id")),
        )
        .withColumn(
            "target_rank",
            F.row_number().over(target_window.orderBy("sep_arcsec", "probe_id")),
        )
        .selectExpr(*_PAIR_COLUMNS, "probe_rank = 1 AND target_rank = 1 AS is_accepted")
        .withColumn("target_taken", F.max("is_accepted").over(target_window))
        .filter("is_accepted OR NOT target_taken")
        .withColumn("probe_taken", F.max("is_accepted").over(probe_window))
        .filter("is_accepted OR NOT probe_taken")
    )
    return flagged.filter("is_accepted").select(_PAIR_COLUMNS), flagged.filter(
        "NOT is_accepted"
    ).select(_PAIR_COLUMNS)


def _assign_tiles(unmatched: DataFrame, radius: float, pass_no: int) -> DataFrame:
    """Replicate each point to every ``tile`` that contains it, margin included.

    ``is_sure`` marks points whose candidate matches are all guaranteed to be in that tile too.
    """
    radius_rad = (radius + 1e-6) / ARCSEC_PER_RADIAN
    coords = {
        axis: f"(at.{axis} / {number(TILE_RADII * radius_rad)} + {number(0.382 * (pass_no + 1))})"
        for axis in "xyz"
    }
    tiles, margin = unmatched, number(1 / TILE_RADII)
    for axis, coord in coords.items():
        tile_range = (
            f"sequence(floor({coord} - 2 * {margin}), floor({coord} + 2 * {margin}))"
        )
        tiles = tiles.selectExpr("*", f"explode({tile_range}) AS {axis}")
    centre_offsets = ", ".join(
        f"abs({coord} - {axis} - 0.5)" for axis, coord in coords.items()
    )
    return tiles.selectExpr(
        *unmatched.columns,
        "struct(x, y, z) AS tile",
        " AND ".join(f"floor({coord}) = {axis}" for axis, coord in coords.items())
        + " AS is_home",
        f"greatest({centre_offsets}) <= 0.5 + {margin} AS is_sure",
        f"{squared_chord_of(radius)} AS reach",
        "true AS is_complete",
    )


def _shrink_dense_tile_radius(tiles: DataFrame) -> DataFrame:
    """Reduce the search radius in oversized tiles until few enough points have a candidate match within it."""
    quantiles = F.percentile_approx(
        "nearest", [2.0**-exponent for exponent in range(40)]
    ).alias("halves")
    limits = (
        tiles.groupBy("class", "tile")
        .agg(F.count("*").alias("n"), quantiles)
        .filter(f"n > {TILE_POINTS}")
    )
    limits = limits.selectExpr(
        "class", "tile", f"halves[ceil(log2(n / {TILE_POINTS}))] AS limit"
    )
    reach_sql = f"nvl2(limit, {squared_chord_of('greatest(limit - 1e-6, 0)')}, reach)"
    return (
        lookup_join(tiles, limits, ["class", "tile"], "left")
        .filter("limit IS NULL OR nearest < limit")
        .withColumns({"reach": F.expr(reach_sql), "is_complete": F.isnull("limit")})
    )


def _pair_tile(points: pa.Table) -> pa.Table:
    """Return a tile's confirmed matches, plus a row with one null id for each point confirmed to have no match.

    A nearest-neighbour chain from any point ends at a mutual nearest pair. If a point may have a closer neighbour
    beyond the margin, the whole chain is left unresolved, as is any later chain that reaches it.
    """
    points = points.sort_by([("is_probe", "descending"), ("id", "ascending")])
    is_probe, is_home, is_resolvable = (
        points[name].to_numpy() for name in ("is_probe", "is_home", "is_sure")
    )
    coords = np.array([axis.to_numpy() for axis in points["at"].flatten()])
    n_probes = int(is_probe.sum())
    max_distance = points["reach"][0].as_py()
    is_complete = points["is_complete"][0].as_py()

    resolved = []
    for start in np.flatnonzero(is_home).tolist():
        chain = [start] if is_resolvable[start] else []
        while chain:
            point = chain[-1]
            offset, candidates = (
                (n_probes, coords[:, n_probes:])
                if is_probe[point]
                else (0, coords[:, :n_probes])
            )
            distances = sum(
                (axis - coord) ** 2 for axis, coord in zip(candidates, coords[:, point])
            )
            min_distance = distances.min(initial=np.inf)
            if min_distance > min(max_distance, 4):
                endpoints = [chain.pop()]
                if is_complete and is_home[point]:
                    resolved.append(
                        (point, None, None) if is_probe[point] else (None, point, None)
                    )
            elif not is_resolvable[neighbour := offset + int(distances.argmin())]:
                is_resolvable[chain] = False
                break
            elif neighbour in chain[-2:]:
                endpoints = sorted([chain.pop(), chain.pop()])
                if is_home[endpoints[0]]:
                    resolved.append(
                        (
                            *endpoints,
                            np.arcsin(np.sqrt(min_distance) / 2)
                            * 2
                            * ARCSEC_PER_RADIAN,
                        )
                    )
            else:
                chain.append(neighbour)
                continue
            coords[:, endpoints], is_resolvable[endpoints] = np.inf, False

    probe_indices, target_indices, separations = (
        zip(*resolved) if resolved else ((), (), ())
    )
    return pa.table(
        {
            "class": pa.repeat(points["class"][0], len(resolved)),
            "probe_id": points["id"].take(pa.array(probe_indices, pa.int64())),
            "target_id": points["id"].take(pa.array(target_indices, pa.int64())),
            "sep_arcsec": pa.array(separations, pa.float64()),
        }
    )


def _pair_sites(unmatched: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Run one site-matching pass, returning the matches and the remaining points that had a ``nearest`` candidate."""
    nearest_sites = checkpoint(_find_nearest_sites(unmatched, radius))
    matches = _pair_mutual_nearest_sites(nearest_sites, unmatched)
    matchable = lookup_join(
        unmatched,
        nearest_sites.selectExpr(*_SITE_KEY, "sep_arcsec AS nearest"),
        _SITE_KEY,
    )
    return matches, checkpoint(
        matchable.join(matches.selectExpr(*_ENDPOINT_EXPRS), _POINT_KEY, "anti")
    )


def _find_nearest_sites(unmatched: DataFrame, radius: float) -> DataFrame:
    """Find each site's nearest site on the other side within ``radius``, if any, and flag ties.

    A site is identified by the lowest id among its points.
    """
    sites = checkpoint(
        unmatched.groupBy(_SITE_KEY).agg(
            F.min("id").alias("id"), F.count("*").alias("n_points")
        )
    )
    probes = sites.selectExpr(
        "struct(class, is_probe, id) AS probe_id",
        "at AS probe_at",
        "n_points",
        "class",
        "NOT is_probe AS side",
    )
    targets = sites.selectExpr(
        "id AS target_id", "at AS target_at", "class", "is_probe AS side"
    )
    candidates = search_cones(probes, targets, radius, on=["class", "side"], nearest=2)
    return (
        top_per_group(candidates, ["probe_id"], NEAREST_FIRST_ORDER, 2)
        .groupBy("probe_id", "probe_at", "n_points")
        .agg(
            F.expr("min_by(target_id, rank) AS choice"),
            F.expr("min(sep_arcsec) AS sep_arcsec"),
            F.expr("count(*) = 2 AND min(sep_arcsec) = max(sep_arcsec) AS is_tie"),
        )
        .selectExpr(
            "probe_id.*", "probe_at AS at", "n_points", "choice", "sep_arcsec", "is_tie"
        )
    )


def _pair_mutual_nearest_sites(
    nearest_sites: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Match the points of sites that are mutual nearest neighbours.

    Points are matched in id order until one site is exhausted, all in this pass. If either site has another
    equally near neighbour, that neighbour's ids may interleave, so only the first pair can be confirmed.
    """
    pair_keys = F.expr("IF(is_probe, id, choice) AS probe_id"), F.expr(
        "IF(is_probe, choice, id) AS target_id"
    )
    mutual_sites, metrics = checkpoint_with_metrics(
        nearest_sites.groupBy("class", *pair_keys)
        .agg(
            F.min("sep_arcsec").alias("sep_arcsec"),
            F.expr("min(IF(is_tie, 1, n_points)) AS n_pairs"),
            F.expr("collect_list(struct(is_probe, at)) AS ends"),
        )
        .filter("size(ends) = 2"),
        most=F.max("n_pairs"),
    )
    single_matches = mutual_sites.filter("n_pairs = 1").select(_PAIR_COLUMNS)
    if (metrics["most"] or 0) <= 1:
        return single_matches

    endpoints = mutual_sites.filter("n_pairs > 1").selectExpr(
        "class", "inline(ends)", "probe_id AS couple", "n_pairs", "sep_arcsec"
    )
    ranked = number_within(
        lookup_join(unmatched, endpoints, _SITE_KEY),
        ["class", "couple", "is_probe"],
        ["id"],
        "place",
    )
    multi_matches = (
        ranked.filter("place <= n_pairs")
        .groupBy("class", "couple", "place", "sep_arcsec")
        .agg(
            F.expr("max(IF(is_probe, id, NULL)) AS probe_id"),
            F.expr("max(IF(is_probe, NULL, id)) AS target_id"),
        )
    )
    return checkpoint(single_matches.union(multi_matches.select(_PAIR_COLUMNS)))
