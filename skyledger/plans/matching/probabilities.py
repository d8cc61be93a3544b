"""Estimate the probability that each nearby entry is a source's true counterpart (Sutherland and Saunders, 1992).

The prior probability that a source has a counterpart in a catalogue depends on its brightness. Background
entries are distributed randomly at the local density. An entry's odds are therefore::

    prior odds(source's brightness) * f(separation) / local density * q(entry's - source's magnitude) / n(magnitude)

where n is the catalogue's magnitude distribution. The prior, f and q are histograms, fitted per catalogue
without labels by expectation-maximisation (EM).
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.formulas import clamp, value_at_index
from skyledger.functions.photometry import usable_or_null
from skyledger.operators.cones import pairs_within, search_cones
from skyledger.operators.skew import lookup_join
from skyledger.operators.sky_grid import is_within
from skyledger.plans.matching.counterparts import entries_as_targets, sources_as_probes
from skyledger.sources.database import read_tables
from skyledger.workspace import checkpoint

log = logging.getLogger(__name__)

# The band in each catalogue that is compared with a source's W1 magnitude. Entries from other catalogues fall
# back to the first usable value among these columns.
PRIMARY_MAGNITUDE_COLUMNS = {
    "hip": "hpmag",
    "urat": "vmag",
    "ais": "nuv",
    "hip_main": "vtmag",
    "iphas": "r",
}
# Local density is measured in the annulus between the search radius and this multiple of it.
DENSITY_RADII = 12
# Separations are binned into rings that widen outwards; magnitude and colour bins are one magnitude wide.
N_RINGS = 12
N_BINS = 26
BLUEST_COLOR = -6


@dataclass(frozen=True)
class MatchModel:
    """Counterpart priors and separation and colour distributions, indexed by catalogue (rows) and bin (columns)."""

    prior: np.ndarray
    rings: np.ndarray
    colors: np.ndarray

    @classmethod
    def starting_guess(cls, n_catalogs: int) -> MatchModel:
        """Return the initial model: a 0.5 prior, uniform colours and separations weighted towards the inner rings."""
        ring_weights = np.exp(-np.linspace(0, 4, N_RINGS))
        ones = np.ones((n_catalogs, 1))
        return cls(
            ones * np.full(N_BINS, 0.5),
            ones * ring_weights / ring_weights.sum(),
            ones * np.full(N_BINS, 1 / N_BINS),
        )

    def odds(self, candidate: str) -> str:
        """Build SQL for the odds that the ``candidate`` struct is the counterpart, relative to no counterpart."""
        color_likelihood = _catalog_lookup_sql(self.colors, f"{candidate}.color_bin")
        return (
            f"{_catalog_lookup_sql(self.prior / (1 - self.prior), 'source_bin')} * {_catalog_lookup_sql(self.rings, f'{candidate}.ring')}"
            f" * nvl({color_likelihood}, 1) / {candidate}.by_chance"
        )


def compute_counterpart_probabilities(
    sed_df: DataFrame,
    entries_df: DataFrame,
    radius_arcsec: float,
    max_iterations: int = 20,
) -> DataFrame:
    """Return each source-entry pair within the radius with its ``probability`` and ``no_match_probability``."""
    sources_df = sources_as_probes(sed_df, usable_or_null("w1mpro").alias("w1"))
    sources_df = sources_df.withColumn(
        "source_bin", F.nvl(_magnitude_bin("w1"), F.lit(N_BINS - 1))
    )
    input_catalogs = {
        row.cat_name for row in entries_df.select("cat_name").distinct().collect()
    }
    catalogs = [
        *PRIMARY_MAGNITUDE_COLUMNS,
        *sorted(input_catalogs - set(PRIMARY_MAGNITUDE_COLUMNS)),
    ]
    catalog_index = F.array_position(F.lit(catalogs), F.col("cat_name")).cast("int") - 1
    bands = list(map(usable_or_null, PRIMARY_MAGNITUDE_COLUMNS.values()))
    magnitude = F.get(
        F.array(*bands, F.coalesce(*bands)), F.least(catalog_index, F.lit(len(bands)))
    )
    targets_df = entries_as_targets(
        entries_df, catalog_index.alias("catalog"), magnitude.alias("magnitude")
    )
    candidates_df = checkpoint(
        _candidates(sources_df, targets_df, len(catalogs), radius_arcsec)
    )

    sources_per_bin = _histogram(
        sources_df.selectExpr("0 AS catalog", "source_bin AS bin"), 1
    )
    model = _fit_match_model(
        candidates_df, sources_per_bin, len(catalogs), max_iterations
    )
    scored_df = candidates_df.withColumn("odds", F.expr(model.odds("traits")))
    total_odds_df = scored_df.groupBy("probe_id", "catalog").agg(
        (F.sum("odds") + 1).alias("total")
    )
    return lookup_join(scored_df, total_odds_df, ["probe_id", "catalog"]).selectExpr(
        "probe_id AS file_id",
        "cat_name",
        "target_id AS cat_id",
        "sep_arcsec",
        "magnitude",
        "density * 3600 AS entries_per_square_arcmin",
        "odds / total AS probability",
        "1 / total AS no_match_probability",
    )


def _count_background_entries(
    sources_df: DataFrame,
    targets_df: DataFrame,
    inner_radius: float,
    outer_radius: float,
) -> DataFrame:
    """Count the entries between two radii as ``n``, per source and catalogue."""
    probes_df = sources_df.select("probe_id", "probe_at")
    weighted_targets_df = targets_df.selectExpr(
        "target_id", "target_at", "catalog", "1L AS n"
    )
    neighbors_df = search_cones(
        probes_df,
        weighted_targets_df,
        outer_radius,
        per=["catalog"],
        nearest=0,
        totals=["n"],
        rings=[inner_radius],
    )
    return (
        neighbors_df.filter(~is_within("sep_arcsec", inner_radius))
        .groupBy("probe_id", "catalog")
        .agg(F.sum("n").alias("n"))
    )


def _candidates(
    sources_df: DataFrame, targets_df: DataFrame, n_catalogs: int, radius_arcsec: float
) -> DataFrame:
    """Return pairs within the radius with ``traits``: ring, colour bin and expected background count (``by_chance``)."""
    outer_radius = DENSITY_RADII * radius_arcsec
    pairs_df = pairs_within(sources_df, targets_df, radius_arcsec)
    background_df = _count_background_entries(
        sources_df, targets_df, radius_arcsec, outer_radius
    )
    pairs_df = lookup_join(
        pairs_df, background_df, ["probe_id", "catalog"], "left"
    ).withColumns(
        {
            "density": F.expr(
                f"(nvl(n, 0) + 0.5D) / {math.pi * (outer_radius**2 - radius_arcsec**2)}"
            ),
            "ring": F.expr(
                f"int(least(sqrt(sep_arcsec / {radius_arcsec}) * {N_RINGS}, {N_RINGS - 1}))"
            ),
            "entry_bin": _magnitude_bin("magnitude"),
            "color_bin": _magnitude_bin(f"magnitude - w1 - {BLUEST_COLOR}"),
        }
    )

    magnitude_probs = _smoothed_distributions(
        _histogram(
            targets_df.select(
                "catalog", _magnitude_bin("magnitude").alias("bin")
            ).dropna(),
            n_catalogs,
        )
    )
    ring_area = f"{math.pi * radius_arcsec**2} * (pow((ring + 1) / {N_RINGS}, 4) - pow(ring / {N_RINGS}, 4))"
    expected_background = f"density * {ring_area} * nvl2(color_bin, {_catalog_lookup_sql(magnitude_probs, 'entry_bin')}, 1)"
    return pairs_df.selectExpr(
        "probe_id",
        "source_bin",
        "catalog",
        "cat_name",
        "target_id",
        "sep_arcsec",
        "magnitude",
        "density",
        f"struct(ring, color_bin, {expected_background} AS by_chance) AS traits",
    )


def _fit_match_model(
    candidates_df: DataFrame,
    sources_per_bin: np.ndarray,
    n_catalogs: int,
    max_iterations: int,
) -> MatchModel:
    """Fit the model with EM until the expected number of counterparts converges.

    Candidates are collected into one row per source and catalogue; those with identical features are aggregated
    to bound the row size. Each iteration then avoids shuffling candidates and collects only histograms.
    """
    feature_counts_df = candidates_df.groupBy(
        "probe_id", "catalog", "source_bin", "traits"
    ).count()
    grouped_df = checkpoint(
        feature_counts_df.groupBy("probe_id", "catalog", "source_bin").agg(
            F.expr("collect_list(struct(traits, count)) AS kinds")
        )
    )
    model = MatchModel.starting_guess(n_catalogs)
    previous_total = 0.0
    for _ in range(max_iterations):
        scored_df = grouped_df.selectExpr(
            "*",
            f"transform(kinds, kind -> kind.count * {model.odds('kind.traits')}) AS odds",
        )
        scored_df = scored_df.selectExpr(
            "catalog",
            "source_bin",
            "aggregate(odds, 1D, (sum, own) -> sum + own) AS total",
            "inline(arrays_zip(kinds, odds))",
        )
        bins_sql = "posexplode(array(source_bin, kinds.traits.ring, kinds.traits.color_bin)) AS (histogram, bin)"
        expected_counts = np.zeros((3, n_catalogs, N_BINS))
        binned_df = scored_df.selectExpr(
            "catalog", "odds / total AS probability", bins_sql
        ).dropna()
        for *index, value in (
            binned_df.groupBy("histogram", "catalog", "bin")
            .sum("probability")
            .collect()
        ):
            expected_counts[tuple(index)] = value

        by_source, by_ring, by_color = expected_counts
        model = MatchModel(
            (by_source + 0.5) / (sources_per_bin + 1),
            _smoothed_distributions(by_ring[:, :N_RINGS]),
            _smoothed_distributions(by_color),
        )
        if abs(by_source.sum() - previous_total) <= 0.002 * previous_total:
            break
        previous_total = by_source.sum()
    else:
        log.warning(
            "the model of counterparts has not converged in %d passes", max_iterations
        )
    return model


def _magnitude_bin(magnitude: str) -> Column:
    return F.expr(f"int({clamp(magnitude, 0, N_BINS - 1)})")


def _histogram(df: DataFrame, n_catalogs: int) -> np.ndarray:
    """Count rows by ``catalog`` and ``bin``."""
    counts = np.zeros((n_catalogs, N_BINS))
    for catalog, index, count in df.groupBy("catalog", "bin").count().collect():
        counts[catalog, index] = count
    return counts


def _smoothed_distributions(counts: np.ndarray) -> np.ndarray:
    """Normalise each row to a distribution, with additive smoothing to avoid zero probabilities."""
    smoothed = counts + 0.1
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _catalog_lookup_sql(table: np.ndarray, index: str) -> str:
    """Build SQL that looks up ``table[catalog, index]`` for the current row's ``catalog``."""
    return value_at_index(table.flat, f"catalog * {table.shape[1]} + {index}")


def match_probabilities(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = 5.0
) -> DataFrame:
    """Estimate each nearby entry's counterpart probability from separation, brightness and local density."""
    return compute_counterpart_probabilities(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )
