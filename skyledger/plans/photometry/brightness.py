"""Multiband magnitudes, fluxes and absolute magnitudes for each source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import finite_or_null, is_finite
from skyledger.functions.photometry import (
    CATALOG_BANDS,
    INFRARED_BANDS,
    are_valid_magnitudes,
    relative_flux,
)
from skyledger.plans.matching.counterparts import MATCH_RADIUS_ARCSEC, find_counterparts
from skyledger.schemas import DECIMALS
from skyledger.sources.database import read_table, read_tables

# One astronomical unit per year, in km/s.
KM_S_PER_AU_YEAR = 4.74047


def with_counterpart_columns(
    sed: DataFrame,
    entries: DataFrame,
    columns: Mapping[str, Sequence[str]],
    radius_arcsec: float,
) -> DataFrame:
    """Left-join each catalogue's counterpart ``columns`` to the sources, with the match count in ``n_catalogs``."""
    selected_entries = entries.filter(F.col("cat_name").isin(*columns))
    matches = find_counterparts(
        sed,
        selected_entries,
        radius_arcsec,
        of_entry=[name for names in columns.values() for name in names],
    )
    pivoted = matches.groupBy(F.col("file_id").alias("id")).agg(
        F.expr("int(count(*)) AS n_catalogs"),
        *(
            F.expr(f"max(IF(cat_name = '{catalog}', {name}, NULL)) AS {name}")
            for catalog in columns
            for name in columns[catalog]
        ),
    )
    return sed.join(pivoted, "id", "left").fillna({"n_catalogs": 0})


def join_magnitudes(
    sed: DataFrame, entries: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Return one row per source with its twenty magnitudes. Non-finite or unmatched values are null."""
    catalog_columns = {
        catalog: [band.magnitude for band in bands]
        for catalog, bands in CATALOG_BANDS.items()
    }
    magnitude_columns = [
        *(name for names in catalog_columns.values() for name in names),
        *(band.magnitude for band in INFRARED_BANDS),
    ]
    magnitudes = with_counterpart_columns(
        sed, entries, catalog_columns, radius_arcsec
    ).select(
        "id",
        "designation",
        *(
            F.round(finite_or_null(name), DECIMALS).alias(name)
            for name in magnitude_columns
        ),
        "n_catalogs",
    )
    n_bands = " + ".join(f"int({name} IS NOT NULL)" for name in magnitude_columns)
    return magnitudes.selectExpr(
        "id", "designation", *magnitude_columns, f"{n_bands} AS n_bands", "n_catalogs"
    )


def compute_fluxes(sed: DataFrame) -> DataFrame:
    """Return one row per source and valid infrared band, with its wavelength, and flux and flux error in jansky."""
    stack_args = ", ".join(
        f"'{band.name}', {band.wavelength_um}D, {band.zero_point_jy}D, {band.magnitude}, {band.error}"
        for band in INFRARED_BANDS
    )
    unpivoted = sed.selectExpr(
        "id",
        f"stack({len(INFRARED_BANDS)}, {stack_args}) AS (band, wavelength_um, zero_point, magnitude, error)",
    )
    flux_error = F.when(
        is_finite("error") & (F.col("error") >= 0),
        F.expr("0.4 * ln(10) * flux_jy * error"),
    )
    return (
        unpivoted.filter(are_valid_magnitudes("magnitude"))
        .withColumn("flux_jy", F.col("zero_point") * relative_flux(F.col("magnitude")))
        .select(
            "id", "band", "wavelength_um", "flux_jy", flux_error.alias("flux_error_jy")
        )
    )


def compute_physical_properties(
    sed: DataFrame, entries: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Compute distance, absolute K magnitude, colour and speed for sources whose counterpart has positive parallax."""
    entry_columns = ["plx", "pmra", "pmde", "hpmag"]
    matches = find_counterparts(
        sed,
        entries.filter("cat_name = 'hip'"),
        radius_arcsec,
        of_source=["k_m_2mass"],
        of_entry=entry_columns,
    )
    return (
        matches.withColumns(
            {name: finite_or_null(name) for name in [*entry_columns, "k_m_2mass"]}
        )
        .filter("plx > 0")
        .selectExpr(
            "file_id AS id",
            "cat_id",
            "1000 / plx AS distance_pc",
            "k_m_2mass + 5 * log10(plx) - 10 AS absolute_k",
            "hpmag - k_m_2mass AS color",
            f"{KM_S_PER_AU_YEAR} * hypot(pmra, pmde) / plx AS speed_km_s",
        )
    )


def assemble_multiband_photometry(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Build a wide table of ultraviolet to infrared magnitudes, with one row per source."""
    return join_magnitudes(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )


def band_fluxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each source's seven magnitudes into a long table of wavelengths and fluxes, for plotting and fitting."""
    return compute_fluxes(read_table(spark, data_dir, "sed"))


def distances_and_luminosities(
    spark: SparkSession, data_dir: str, *, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Derive distance, absolute magnitude and speed from parallaxes, to separate nearby dwarfs from distant giants."""
    return compute_physical_properties(
        *read_tables(spark, data_dir, "sed", "catalog_entries"), radius_arcsec
    )
