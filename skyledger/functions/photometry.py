"""Photometric band definitions and column expressions for magnitudes and fluxes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything outside this range is a sentinel value, not a measured magnitude.
BRIGHTEST, FAINTEST = -30, 50

# SQL for the standard error of the infrared excess (W1-W4) and for the extended-source predicate.
EXCESS_ERROR = "sqrt(w1sigmpro * w1sigmpro + w4sigmpro * w4sigmpro)"
IS_EXTENDED = "ext_flg > 0"


class Band(NamedTuple):
    """A photometric band with its magnitude and error column names, wavelength and zero-point flux."""

    name: str
    magnitude: str
    error: str
    wavelength_um: float
    zero_point_jy: float


# Bands in the source table, ordered by increasing wavelength.
INFRARED_BANDS = (
    Band("j", "j_m_2mass", "j_msig_2mass", 1.24, 1594.0),
    Band("h", "h_m_2mass", "h_msig_2mass", 1.66, 1024.0),
    Band("k", "k_m_2mass", "k_msig_2mass", 2.16, 666.7),
    Band("w1", "w1mpro", "w1sigmpro", 3.35, 309.5),
    Band("w2", "w2mpro", "w2sigmpro", 4.6, 171.8),
    Band("w3", "w3mpro", "w3sigmpro", 11.6, 31.67),
    Band("w4", "w4mpro", "w4sigmpro", 22.1, 8.363),
)

# Bands in the external catalogues. Those with a zero point of 3631 Jy use the AB system; the rest use Vega.
CATALOG_BANDS = {
    "ais": (
        Band("fuv", "fuv", "e_fuv", 0.153, 3631.0),
        Band("nuv", "nuv", "e_nuv", 0.231, 3631.0),
    ),
    "hip_main": (
        Band("bt", "btmag", "e_btmag", 0.42, 3943.0),
        Band("vt", "vtmag", "e_vtmag", 0.532, 3761.0),
    ),
    "hip": (Band("hp", "hpmag", "e_hpmag", 0.53, 3748.0),),
    "urat": (
        Band("b", "bmag", "e_bmag", 0.438, 4063.0),
        Band("v", "vmag", "e_vmag", 0.545, 3636.0),
        Band("g", "gmag", "e_gmag", 0.477, 3631.0),
        Band("r", "rmag", "e_rmag", 0.623, 3631.0),
        Band("i", "imag", "e_imag", 0.763, 3631.0),
    ),
    "iphas": (
        Band("r_vega", "r", "rerr", 0.624, 3173.0),
        Band("i_vega", "i", "ierr", 0.774, 2493.0),
        Band("h_alpha", "ha", "haerr", 0.657, 2609.0),
    ),
}


def are_valid_magnitudes(*magnitude_cols: str) -> Column:
    """Check whether all the given magnitude columns are within the valid range. NaN is out of range."""
    return F.expr(
        " AND ".join(
            f"{name} BETWEEN {BRIGHTEST} AND {FAINTEST}" for name in magnitude_cols
        )
    )


def usable_or_null(magnitude: str) -> Column:
    """Return the magnitude if it is valid, otherwise null."""
    return F.when(are_valid_magnitudes(magnitude), F.col(magnitude))


def relative_flux(magnitude: Column) -> Column:
    """Convert a magnitude to flux in units of the band's zero point."""
    return F.pow(10.0, magnitude * -0.4)
