"""Column expressions for parsing and cleaning measurements.

Spark sorts NaN above every number, so ``NaN > 3.5`` is true. Clean a value before comparing it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.schemas import COORDINATE_TYPE, DECIMALS

# Sentinel strings that represent missing values in source files.
NULL_MARKERS = ("", "nan", "NaN", "masked", "--", "\\N")

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ALREADY_ROUNDED_PATTERN = rf"\A-?\d{{1,8}}\.\d{{0,{DECIMALS}}}\z"


def missing_to_null(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def clean_measurement(value: Column | str) -> Column:
    """Round a double to the stored precision (seven decimals, ties away from zero) and replace NaN with null."""
    return F.round(nan_to_null(value), DECIMALS)


def parse_number(text: Column) -> Column:
    """Parse decimal notation as a finite double, or return null. A plain cast would also accept ``1d`` or ``inf``."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_number_or_infinity(text: Column) -> Column:
    """Like :func:`parse_number`, but also accept ``inf`` and ``infinity`` (case-insensitive, optionally signed)."""
    return F.when(
        text.rlike(rf"{_NUMBER_PATTERN}|\A[+-]?(?i:inf|infinity)\z"),
        text.try_cast("double"),
    )


def parse_coordinate(text: Column) -> Column:
    """Parse text as ``COORDINATE_TYPE``, returning null if it is non-numeric or overflows the type."""
    return _parse_decimal(text, COORDINATE_TYPE)


def parse_measurement(text: Column) -> Column:
    """Parse a measurement at the stored precision, returning null if it is non-numeric or overflows a double."""
    rounded = F.coalesce(
        _parse_decimal(text, DecimalType(24, DECIMALS)).cast("double"),
        parse_number(text),
    )
    return F.when(
        text.rlike(_ALREADY_ROUNDED_PATTERN), text.try_cast("double")
    ).otherwise(rounded)


def _parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Cast text directly to decimal for exact rounding. Screen out extreme exponents, which the cast would expand."""
    abs_value = F.abs(parse_number(text))
    underflows = abs_value < 10.0 ** -(decimal_type.scale + 1)
    in_range = abs_value <= 10.0 ** (decimal_type.precision - decimal_type.scale)
    return F.when(underflows, "0").when(in_range, text).try_cast(decimal_type)


def band_low(latitude: Column | str, width: int) -> Column:
    """Return the lower bound of a latitude's band ``(low, low + width]``, where ``low`` is a multiple of ``width``."""
    return (F.ceil(F.try_divide(latitude, F.lit(float(width)))) * width - width).cast(
        "int"
    )
