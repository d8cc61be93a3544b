"""Star-only and star-plus-dust blackbody fits for each source.

Sources are independent, so each task fits its own partition, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.photometry import (
    BRIGHTEST,
    CATALOG_BANDS,
    FAINTEST,
    INFRARED_BANDS,
    Band,
)
from skyledger.operators.projection import ensure_min_parallelism, with_column_once
from skyledger.plans.matching.counterparts import MATCH_RADIUS_ARCSEC
from skyledger.plans.photometry.brightness import with_counterpart_columns
from skyledger.sources.database import read_table, read_tables
from skyledger.workspace import checkpoint

# hc/k in micrometre kelvins.
RADIATION_CONSTANT = 14387.77
COOLEST_STAR, HOTTEST_STAR = 1000.0, 30000.0
# Dust emission is negligible up to this wavelength, in micrometres.
STARLIGHT_LIMIT_UM = 5.0
MIN_STELLAR_BANDS = 3
SMALLEST_ERROR, LARGEST_ERROR = 0.001, 10.0

STELLAR_BANDS = tuple(
    band for band in INFRARED_BANDS if band.wavelength_um < STARLIGHT_LIMIT_UM
)
ALL_BANDS = (
    *(band for bands in CATALOG_BANDS.values() for band in bands),
    *INFRARED_BANDS,
)

# Search grid for the joint fit: dust temperatures and multipliers of the star-only temperature.
DUST_KELVIN = np.geomspace(40, 1500, 40)
STAR_FACTORS = np.geomspace(0.92, 1.2, 15)
# Chi-square reduction required for a dust detection: three sigma for two parameters.
DETECTION_CHI2 = 11.8
# Small enough for the grids to fit in the CPU cache.
_GRID_CHUNK_ROWS = 128

_DUST_FIT_SCHEMA = """
    id BIGINT, n_bands INT, star_kelvin DOUBLE, star_kelvin_error DOUBLE, reduced_chi2 DOUBLE, delta_chi2 DOUBLE,
    dust_kelvin DOUBLE, dust_kelvin_error DOUBLE, fractional_luminosity DOUBLE, fractional_luminosity_error DOUBLE"""


def compute_star_fits(sed: DataFrame) -> DataFrame:
    """Fit the temperature and predict the dust-free W4 magnitude of each source with enough stellar bands."""
    photometry = _to_photometry_arrays(
        ensure_min_parallelism(sed), STELLAR_BANDS
    ).filter(f"n_bands >= {MIN_STELLAR_BANDS}")
    return photometry.mapInArrow(
        _fit_stars, "id BIGINT, n_bands INT, kelvin DOUBLE, w4_model DOUBLE"
    )


def compute_dust_fits(
    sed: DataFrame, entries: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Fit star and dust temperatures and the dust-to-star luminosity ratio for each source with enough bands.

    Estimates and errors come from the likelihood-weighted mean and standard deviation over a model grid, computed
    in log space. The dust columns are null unless ``has_dust`` is true.
    """
    columns = {
        name: [column for band in bands for column in (band.magnitude, band.error)]
        for name, bands in CATALOG_BANDS.items()
    }
    photometry = _to_photometry_arrays(
        with_counterpart_columns(sed, entries, columns, radius_arcsec), ALL_BANDS
    )
    eligible_sources = checkpoint(
        photometry.filter(f"n_stellar >= {MIN_STELLAR_BANDS} AND n_bands > n_stellar")
    )
    fits = (
        ensure_min_parallelism(eligible_sources)
        .mapInArrow(_fit_dust, _DUST_FIT_SCHEMA)
        .withColumn("has_dust", F.col("delta_chi2") > DETECTION_CHI2)
    )
    dust_columns = [
        name for name in fits.columns if name.startswith(("dust_", "fractional_"))
    ]
    return fits.withColumns(
        {name: F.when(F.col("has_dust"), F.col(name)) for name in dust_columns}
    )


def _to_photometry_arrays(sources: DataFrame, bands: Sequence[Band]) -> DataFrame:
    """Build ``magnitudes`` and ``errors`` arrays, with null errors for invalid bands. Stellar bands must come first."""
    is_valid = f"magnitude BETWEEN {BRIGHTEST} AND {FAINTEST} AND error BETWEEN {SMALLEST_ERROR} AND {LARGEST_ERROR}"
    raw_errors = f"array({', '.join(band.error for band in bands)})"
    errors = f"zip_with(magnitudes, {raw_errors}, (magnitude, error) -> IF({is_valid}, error, NULL))"
    photometry = with_column_once(
        sources.withColumn("magnitudes", F.array(*(band.magnitude for band in bands))),
        "errors",
        F.expr(errors),
    )
    n_stellar = sum(band.wavelength_um < STARLIGHT_LIMIT_UM for band in bands)
    return photometry.selectExpr(
        "id",
        "size(array_compact(errors)) AS n_bands",
        f"size(array_compact(slice(errors, 1, {n_stellar}))) AS n_stellar",
        "magnitudes",
        "errors",
    )


def blackbody_flux(kelvin: np.ndarray, bands: Sequence[Band]) -> np.ndarray:
    """Return the blackbody flux in each band relative to its zero point, up to a common scale factor."""
    wavelength, zero_point = np.array(
        [(band.wavelength_um, band.zero_point_jy) for band in bands]
    ).T
    exponent = RADIATION_CONSTANT / (wavelength * kelvin[..., None])
    return 1 / (zero_point * wavelength**3 * np.expm1(exponent.clip(max=300)))


def _to_photometry_matrices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return (source, band) magnitude and error matrices. Invalid bands get infinite error, hence zero weight."""
    magnitudes, errors = (
        batch[name].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        for name in ("magnitudes", "errors")
    )
    return np.where(np.isnan(errors), 0, magnitudes), np.where(
        np.isnan(errors), np.inf, errors
    )


def _fit_temperature(
    magnitudes: np.ndarray, errors: np.ndarray, bands: Sequence[Band], n_halvings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's least-squares temperature and magnitude offset by grid search followed by bisection."""
    weights = errors**-2.0
    weights /= weights.sum(axis=1, keepdims=True)
    wavelength = np.array([band.wavelength_um for band in bands])

    grid = 1 / np.linspace(1 / COOLEST_STAR, 1 / HOTTEST_STAR, 64)
    templates = -2.5 * np.log10(blackbody_flux(grid, bands))
    centered = magnitudes - (weights * magnitudes).sum(axis=1, keepdims=True)
    best_index = (
        weights @ (templates**2).T
        - (weights @ templates.T) ** 2
        - 2 * (weights * centered) @ templates.T
    ).argmin(axis=1)
    low = grid[(best_index - 1).clip(min=0)]
    high = grid[(best_index + 1).clip(max=len(grid) - 1)]
    for _ in range(n_halvings):
        kelvin = (low + high) / 2
        residuals = magnitudes + 2.5 * np.log10(blackbody_flux(kelvin, bands))
        offset = (weights * residuals).sum(axis=1)
        exponent = RADIATION_CONSTANT / (wavelength * kelvin[:, None])
        too_hot = (
            weights * (residuals - offset[:, None]) * exponent / -np.expm1(-exponent)
        ).sum(axis=1) > 0
        low = np.where(too_hot, low, kelvin)
        high = np.where(too_hot, kelvin, high)
    return kelvin, offset


def _fit_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kelvin, offset = _fit_temperature(
            *_to_photometry_matrices(batch), STELLAR_BANDS, n_halvings=40
        )
        w4_model = offset - 2.5 * np.log10(
            blackbody_flux(kelvin, INFRARED_BANDS[-1:])[:, 0]
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bands": batch["n_bands"],
                "kelvin": kelvin,
                "w4_model": w4_model,
            }
        )


def _fit_dust(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wavelength = np.array([band.wavelength_um for band in ALL_BANDS])
    # Typical deviation of real stars from a blackbody, in magnitudes. It is largest in the ultraviolet.
    model_error = np.select([wavelength < 0.3, wavelength < 1], [0.5, 0.1], 0.03)
    for batch in batches:
        for start in range(0, batch.num_rows, _GRID_CHUNK_ROWS):
            chunk = batch.slice(start, _GRID_CHUNK_ROWS)
            magnitudes, errors = _to_photometry_matrices(chunk)
            errors = np.hypot(errors, model_error)
            stellar_errors = np.where(wavelength < STARLIGHT_LIMIT_UM, errors, np.inf)
            star_only_kelvin, _ = _fit_temperature(
                magnitudes, stellar_errors, ALL_BANDS, n_halvings=7
            )
            fit = _fit_grid(
                magnitudes, errors, star_only_kelvin[:, None] * STAR_FACTORS
            )
            yield pa.record_batch(
                {"id": chunk["id"], "n_bands": chunk["n_bands"], **fit}
            )


def _fit_grid(
    magnitudes: np.ndarray, errors: np.ndarray, star_kelvin: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit over a (source, star, dust) temperature grid weighted by likelihood, solving amplitudes in closed form."""
    observed = 2.5 / (np.log(10) * errors)
    scale = (observed * 10 ** (0.4 * magnitudes))[:, None, :]
    star = blackbody_flux(star_kelvin, ALL_BANDS) * scale
    dust = blackbody_flux(DUST_KELVIN, ALL_BANDS) * scale
    star_norm = np.linalg.norm(star, axis=2)[:, :, None]
    dust_norm = np.linalg.norm(dust, axis=2)[:, None, :]
    dust = dust.transpose(0, 2, 1)
    star_proj = star @ observed[:, :, None] / star_norm
    dust_proj = observed[:, None, :] @ dust / dust_norm
    overlap = (star @ dust / (star_norm * dust_norm)).clip(max=1 - 1e-9)

    # Constrain both amplitudes to be non-negative.
    dust_error = (1 - overlap**2) ** -0.5
    dust_amp = ((dust_proj - overlap * star_proj) * dust_error**2).clip(min=1e-9)
    star_amp = (star_proj - overlap * dust_amp).clip(min=1e-9)
    total_sum_squares = (observed**2).sum(axis=1)
    chi2 = (
        total_sum_squares[:, None, None]
        + star_amp * (star_amp - 2 * star_proj)
        + dust_amp * (dust_amp - 2 * dust_proj)
    )
    chi2 += 2 * overlap * star_amp * dust_amp
    min_chi2 = chi2.min(axis=(1, 2))
    reduced_chi2 = min_chi2.clip(min=0) / (np.isfinite(errors).sum(axis=1) - 4).clip(
        min=1
    )

    # A poor fit implies underestimated errors, so inflate them until the reduced chi-square is at most 1.
    inflation = reduced_chi2.clip(min=1)
    weights = np.exp((min_chi2[:, None, None] - chi2) / (2 * inflation[:, None, None]))
    weights /= weights.sum(axis=(1, 2), keepdims=True)

    luminosity = (
        dust_amp
        / star_amp
        * (DUST_KELVIN**4 / dust_norm)
        * (star_norm / star_kelvin[:, :, None] ** 4)
    )
    amplitude_variance = (weights * (dust_error / dust_amp).clip(max=1) ** 2).sum(
        axis=(1, 2)
    ) * inflation
    return {
        **_weighted_log_estimate(
            "star_kelvin",
            star_kelvin,
            weights.sum(axis=2),
            _discretization_variance(STAR_FACTORS),
        ),
        "reduced_chi2": reduced_chi2,
        "delta_chi2": (
            total_sum_squares - (star_proj**2).max(axis=(1, 2)) - min_chi2
        ).clip(min=0)
        / inflation,
        **_weighted_log_estimate(
            "dust_kelvin",
            DUST_KELVIN,
            weights.sum(axis=1),
            _discretization_variance(DUST_KELVIN),
        ),
        **_weighted_log_estimate(
            "fractional_luminosity", luminosity, weights, amplitude_variance
        ),
    }


def _weighted_log_estimate(
    name: str, values: np.ndarray, weights: np.ndarray, extra_variance: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each source's weighted geometric mean of the grid values, with its error propagated from log space."""
    log_values = np.log(values)
    grid_axes = tuple(range(1, weights.ndim))
    weighted_logs = weights * log_values
    mean = weighted_logs.sum(axis=grid_axes)
    variance = ((weighted_logs * log_values).sum(axis=grid_axes) - mean**2).clip(
        min=0
    ) + extra_variance
    return {name: np.exp(mean), f"{name}_error": np.exp(mean) * np.sqrt(variance)}


def _discretization_variance(grid: np.ndarray) -> np.ndarray:
    """Return the log-space variance introduced by a geometric grid's step size."""
    return np.log(grid[1] / grid[0]) ** 2 / 12


def fit_star_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blackbody to each source's short-wavelength bands to estimate temperature and dust-free W4 magnitude."""
    return compute_star_fits(read_table(spark, data_dir, "sed"))


def fit_dust_models(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Fit a star-plus-dust model to all bands to estimate each source's dust temperature, luminosity and errors."""
    return compute_dust_fits(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )
