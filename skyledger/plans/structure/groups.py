"""Spatial grouping of sources: unresolved blends and dense clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.components import cluster_within_radius
from skyledger.operators.cones import nearest_within, search_cones
from skyledger.operators.skew import lookup_join
from skyledger.operators.sky_grid import as_targets, swap_side
from skyledger.sources.database import read_table
from skyledger.workspace import checkpoint


def find_blends(survey: DataFrame, link_arcsec: float) -> DataFrame:
    """Label each source with the minimum designation and size of its connected component, which may be a singleton."""
    points = as_targets(survey, "designation", "ra", "dec")
    members = cluster_within_radius(points, link_arcsec).selectExpr(
        "target_id AS designation", "group"
    )
    groups = members.groupBy("group").agg(
        F.min("designation").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["group"]).drop("group")


def find_dense_clusters(
    survey: DataFrame, radius_arcsec: float, min_neighbours: int
) -> DataFrame:
    """Run deterministic DBSCAN on the sphere, assigning each border source to its nearest core source's cluster.

    A source is ``core`` if it has at least ``min_neighbours`` within the radius, including itself. The search only
    needs that many matches, so the check costs no more in a dense cluster than outside it.
    """
    points = as_targets(survey, "designation", "ra", "dec")
    matches = search_cones(
        swap_side(points), points, radius_arcsec, nearest=min_neighbours
    )
    points = checkpoint(
        swap_side(
            matches.groupBy("probe_id", "probe_at").agg(F.count("*").alias("n_found"))
        )
    )
    is_core = F.col("n_found") >= min_neighbours

    cores = cluster_within_radius(points.filter(is_core).drop("n_found"), radius_arcsec)
    border_candidates = swap_side(
        points.filter(~is_core).filter("n_found > 1").drop("n_found")
    )
    borders = nearest_within(border_candidates, cores, radius_arcsec).selectExpr(
        "probe_id", "'border'", "group"
    )
    members = checkpoint(
        cores.selectExpr("target_id AS designation", "'core' AS role", "group").union(
            borders
        )
    )
    clusters = members.groupBy("group").agg(
        F.expr("min(IF(role = 'core', designation, NULL)) AS cluster_name"),
        F.count("*").alias("cluster_size"),
    )
    clustered = lookup_join(members, clusters, ["group"]).drop("group")
    return (
        points.selectExpr("target_id AS designation")
        .join(clustered, "designation", "left")
        .fillna({"role": "field"})
    )


def group_blended_sources(
    spark: SparkSession, data_dir: str, *, link_arcsec: float = 6.0
) -> DataFrame:
    """Group sources transitively linked within the telescope's resolution, such as blends and rows of artifacts."""
    return find_blends(read_table(spark, data_dir, "survey"), link_arcsec)


def find_sky_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_arcsec: float = 30.0,
    min_neighbours: int = 5,
) -> DataFrame:
    """Find dense groups of sources, such as young star clusters, and distinguish them from field sources."""
    return find_dense_clusters(
        read_table(spark, data_dir, "survey"), radius_arcsec, min_neighbours
    )
