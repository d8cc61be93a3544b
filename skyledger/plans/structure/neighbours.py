"""Neighbour searches for flux contamination and comoving star pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.functions.numbers import is_finite
from skyledger.functions.photometry import relative_flux, usable_or_null
from skyledger.operators.cones import pairs_within, search_cones
from skyledger.operators.many_to_many import ManyToManyJoin
from skyledger.operators.skew import lookup_join
from skyledger.operators.sky_grid import as_probes, as_targets, is_within, swap_side
from skyledger.sources.database import read_table, read_tables
from skyledger.workspace import checkpoint

# Search radii in arcseconds: the telescope's beam at 22 micrometres, and the area shown in a source's image.
BEAM_ARCSEC = 12
SURROUNDINGS_ARCSEC = 30
# Fluxes within one magnitude class differ by at most a factor of 100.
MAGNITUDES_PER_CLASS = 5

# Pairs below the minimum separation are duplicates of one star; those above the maximum are mostly chance alignments.
CLOSEST_PAIR_ARCSEC = 2.0
WIDEST_PAIR_ARCSEC = 60.0
MIN_MOTION_MAS_YEAR = 30
MAX_MOTION_DIFFERENCE_SIGMAS = 3


def compute_crowding(sed: DataFrame, survey: DataFrame) -> DataFrame:
    """Compute each source's neighbour counts at both radii, nearest neighbour, and relative W4 flux contamination.

    Self-matches in the survey are excluded. In a crowded field the search may include the source's own row in a
    pre-aggregated box without returning its ID, so its contribution is subtracted afterwards. Fluxes are summed
    per magnitude class so that this subtraction does not lose much fainter neighbours to rounding error.
    """
    flux = relative_flux(usable_or_null("w4mpro"))
    mag_class = F.nvl(
        F.floor(usable_or_null("w4mpro") / MAGNITUDES_PER_CLASS), F.lit(0)
    ).alias("class")
    targets = as_targets(
        survey,
        "designation",
        "ra",
        "dec",
        F.expr("1L AS n"),
        flux.alias("flux"),
        mag_class,
    )
    self_rows = targets.selectExpr(
        "target_id AS designation",
        "target_at",
        "flux AS own_flux",
        "class AS own_class",
    )
    sources = as_probes(
        sed, "id", "ra", "dec", "designation", flux.alias("source_flux")
    )
    self_sep_arcsec = F.when(
        F.isnotnull("target_at"), sky.separation_arcsec("probe_at", "target_at")
    )
    sources = checkpoint(
        sources.join(self_rows, "designation", "left")
        .withColumn("own_arcsec", self_sep_arcsec)
        .drop("target_at")
    )

    probes = sources.select("probe_id", "probe_at", "designation", "own_class")
    matches = search_cones(
        probes,
        targets,
        SURROUNDINGS_ARCSEC,
        per=["class"],
        nearest=2,
        totals=["n", "flux"],
        rings=[BEAM_ARCSEC],
    ).withColumns(
        {
            "is_own": F.expr("(target_id = designation) IS TRUE"),
            "in_beam": is_within("sep_arcsec", BEAM_ARCSEC),
        }
    )
    totals = matches.groupBy("probe_id").agg(
        F.expr("sum(n) FILTER (WHERE NOT is_own) AS n_around"),
        F.expr("sum(n) FILTER (WHERE NOT is_own AND in_beam) AS n_in_beam"),
        F.expr(
            "sum(flux) FILTER (WHERE NOT is_own AND in_beam AND class = own_class) AS like_flux"
        ),
        F.expr(
            "sum(flux) FILTER (WHERE in_beam AND class IS DISTINCT FROM own_class) AS unlike_flux"
        ),
        F.expr(
            "min(struct(sep_arcsec, target_id)) FILTER (WHERE target_id != designation) AS nearest"
        ),
        F.expr("NOT bool_or(is_own AND n IS NOT NULL) AS own_unseen"),
    )
    same_class_flux = (
        "greatest(nvl(like_flux, 0) - IF(hidden_in_beam, nvl(own_flux, 0), 0), 0)"
    )
    return (
        sources.join(totals, "probe_id", "left")
        .withColumns(
            {
                "hidden_around": F.col("own_unseen")
                & is_within("own_arcsec", SURROUNDINGS_ARCSEC),
                "hidden_in_beam": F.col("own_unseen")
                & is_within("own_arcsec", BEAM_ARCSEC),
            }
        )
        .selectExpr(
            "probe_id AS id",
            f"nvl(n_in_beam, 0) - IF(hidden_in_beam, 1, 0) AS n_within_{BEAM_ARCSEC}",
            f"nvl(n_around, 0) - IF(hidden_around, 1, 0) AS n_within_{SURROUNDINGS_ARCSEC}",
            "nearest.target_id AS nearest_designation",
            "nearest.sep_arcsec AS nearest_arcsec",
            f"({same_class_flux} + nvl(unlike_flux, 0)) / source_flux AS w4_contamination",
        )
    )


def find_comoving_pairs(entries: DataFrame) -> DataFrame:
    """Find pairs of high-proper-motion stars within the separation limits whose motions agree within their errors.

    Distinct positions are paired first and then joined back to their stars. This avoids comparing stars at the
    same position, which can never form a pair.
    """
    high_pm = entries.filter(
        is_finite("pmra") & is_finite("pmde") & is_finite("e_pm")
    ).filter(f"e_pm > 0 AND pmra * pmra + pmde * pmde >= {MIN_MOTION_MAS_YEAR**2}")
    star = F.struct("cat_id", "pmra", "pmde", "e_pm").alias("star")
    stars = checkpoint(
        as_targets(high_pm, "struct(raj2000, dej2000)", "raj2000", "dej2000", star)
    )
    positions = stars.drop("star").distinct()
    position_pairs = (
        pairs_within(swap_side(positions), positions, WIDEST_PAIR_ARCSEC)
        .filter(
            F.expr("probe_id < target_id")
            & ~is_within("sep_arcsec", CLOSEST_PAIR_ARCSEC)
        )
        .select("probe_id", "target_id", "sep_arcsec")
    )

    with_star_a = lookup_join(
        stars.selectExpr("target_id AS probe_id", "star AS a"),
        position_pairs,
        ["probe_id"],
    )
    pairs = ManyToManyJoin(
        with_star_a, stars.selectExpr("target_id", "star AS b"), "target_id"
    ).all_pairs()
    pm_diff_sq = (
        "(a.pmra - b.pmra) * (a.pmra - b.pmra) + (a.pmde - b.pmde) * (a.pmde - b.pmde)"
    )
    max_pm_diff_sq = (
        f"{MAX_MOTION_DIFFERENCE_SIGMAS**2} * (a.e_pm * a.e_pm + b.e_pm * b.e_pm)"
    )
    return pairs.filter(f"{pm_diff_sq} <= {max_pm_diff_sq}").selectExpr(
        "least(a.cat_id, b.cat_id) AS cat_id_a",
        "greatest(a.cat_id, b.cat_id) AS cat_id_b",
        "sep_arcsec",
        f"sqrt({pm_diff_sq}) AS pm_difference",
    )


def source_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored source's neighbours and measure the flux contamination that could mimic an infrared excess."""
    return compute_crowding(*read_tables(spark, data_dir, "sed", "survey"))


def comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close pairs of stars with common proper motion: wide binaries, or members of the same young group."""
    return find_comoving_pairs(
        read_table(spark, data_dir, "catalog_entries").filter("cat_name = 'urat'")
    )
