"""Geometry on the celestial sphere.

Directions are unit vectors, ``struct<x, y, z>``, which avoids special cases at the poles and at longitude
0/360. These functions take column names or SQL expressions to keep the formulas close to standard notation.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.formulas import weighted_sum

ARCSEC_PER_RADIAN = 180 * 3600 / math.pi
HALF_TURN_ARCSEC = 180 * 3600.0

# Orientation of the galactic frame relative to equatorial J2000, in degrees.
GALACTIC_POLE_RA = 192.85948
GALACTIC_POLE_DEC = 27.12825
CELESTIAL_POLE_GLON = 122.93192

# Source name patterns (Jhhmmss.ss+ddmmss.s). The first checks only the format; the second also checks field ranges.
NAME_FORMAT_PATTERN = r"\AJ\d{6}\.\d\d[+-]\d{6}\.\d\z"
VALID_NAME_PATTERN = (
    r"\AJ([01]\d|2[0-3])[0-5]\d[0-5]\d\.\d\d[+-][0-8]\d[0-5]\d[0-5]\d\.\d\z"
)


def is_valid_position(lon: str, lat: str) -> Column:
    """Check whether longitude and latitude, in degrees, are in range. Return false for NaN and null."""
    return F.expr(
        f"{lon} IS NOT NULL AND {lat} IS NOT NULL AND {lon} BETWEEN 0 AND 360 AND {lat} BETWEEN -90 AND 90"
    )


def to_unit_vector(lon: str, lat: str) -> Column:
    """Convert a position to a unit vector. Longitudes 0 and 360 give equal vectors, as do all longitudes at a pole."""
    lon_rad = f"radians(IF({lon} = 360 OR abs({lat}) = 90, 0, {lon}))"
    lat_rad = f"radians({lat})"
    return F.expr(
        f"struct(cos({lat_rad}) * cos({lon_rad}) AS x, cos({lat_rad}) * sin({lon_rad}) AS y, sin({lat_rad}) AS z)"
    )


def squared_chord(a: str, b: str) -> str:
    """Return SQL for the squared Euclidean distance between two unit vectors."""
    return " + ".join(
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in "xyz"
    )


def separation_arcsec(a: str, b: str) -> Column:
    """Return the angular separation of two non-null unit vectors. Accurate for small angles, unlike ``acos``."""
    return F.expr(
        f"asin(least(sqrt({squared_chord(a, b)}) / 2, 1)) * {2 * ARCSEC_PER_RADIAN}"
    )


def apply_tangent_offset(ra: str, dec: str, east_mas: str, north_mas: str) -> Column:
    """Apply a tangent-plane offset in milliarcseconds to a position and return the resulting unit vector."""
    a, d = f"radians({ra})", f"radians({dec})"
    east = f"radians(({east_mas}) / 3.6e6)"
    north = f"radians(({north_mas}) / 3.6e6)"
    norm = f"sqrt(1 + {east} * {east} + {north} * {north})"
    return F.expr(f"""struct(
        (cos({d}) * cos({a}) - {east} * sin({a}) - {north} * sin({d}) * cos({a})) / {norm} AS x,
        (cos({d}) * sin({a}) + {east} * cos({a}) - {north} * sin({d}) * sin({a})) / {norm} AS y,
        (sin({d}) + {north} * cos({d})) / {norm} AS z)""")


def to_galactic(equatorial: str) -> Column:
    """Rotate an equatorial unit vector into the galactic frame."""
    ra, dec, glon = np.radians(
        [GALACTIC_POLE_RA, GALACTIC_POLE_DEC, CELESTIAL_POLE_GLON]
    )
    pole = np.array([np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)])
    north_tangent = (np.array([0, 0, 1]) - pole[2] * pole) / np.cos(dec)
    centre = np.cos(glon) * north_tangent - np.sin(glon) * np.cross(pole, north_tangent)
    axes = {"x": centre, "y": np.cross(pole, centre), "z": pole}
    components = [f"{equatorial}.{name}" for name in axes]
    return F.struct(
        *(
            F.expr(weighted_sum(axis, components)).alias(name)
            for name, axis in axes.items()
        )
    )


def parse_name_position(name: str) -> Column:
    """Parse a source name into ``struct<ra, dec>``, returning null if the name is invalid."""

    def parse_sexagesimal(start: int, seconds_width: int) -> str:
        return (
            f"(double(substr({name}, {start}, 2)) + double(substr({name}, {start + 2}, 2)) / 60"
            f" + double(substr({name}, {start + 4}, {seconds_width})) / 3600)"
        )

    sign = f"IF(substr({name}, 11, 1) = '-', -1, 1)"
    position = F.expr(
        f"struct(15 * {parse_sexagesimal(2, 5)} AS ra, {sign} * {parse_sexagesimal(12, 4)} AS dec)"
    )
    return F.when(F.expr(name).rlike(VALID_NAME_PATTERN), position)
