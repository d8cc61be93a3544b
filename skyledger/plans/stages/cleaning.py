"""Apply each cleaning rule in isolation to its target columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import numbers
from skyledger.functions.html import is_url, text_cell
from skyledger.functions.text import strip
from skyledger.plans.matching.counterparts import clean_measurement_columns
from skyledger.plans.stages.reading import scan_catalog_files
from skyledger.schemas import CATALOGS, COORDINATES, PHOTOMETRY, SOURCE_COLUMNS
from skyledger.sources.database import read_table

IMAGE_COLUMNS = ("im_2massj", "im_2massk")


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source files and replace missing-value sentinels with null."""
    raw_sources = scan_catalog_files(spark, data_dir)
    return raw_sources.withColumns(
        {name: numbers.missing_to_null(F.col(name)) for name in SOURCE_COLUMNS}
    )


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source line's numeric fields as they would be stored. Missing or invalid values become null."""
    coordinates = (
        numbers.parse_coordinate(F.col(name)).alias(name) for name in COORDINATES
    )
    photometry = (
        numbers.parse_measurement(F.col(name)).alias(name) for name in PHOTOMETRY
    )
    return scan_catalog_files(spark, data_dir).select(
        "file_name", "line_no", *coordinates, *photometry, "reason"
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in a release's magnitudes and errors, preserving infinities."""
    return read_table(spark, data_dir, "survey").select(
        "designation", *(numbers.nan_to_null(name).alias(name) for name in PHOTOMETRY)
    )


def round_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each catalogue entry's measurements to seven decimal places, as in the match tables."""
    return read_table(spark, data_dir, "catalog_entries").select(
        "cat_id", "cat_name", *clean_measurement_columns(*CATALOGS)
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each subject's image URLs."""
    return read_table(spark, data_dir, "subjects").select(
        "id", *(strip(name).alias(name) for name in IMAGE_COLUMNS)
    )


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image values that are recognised as URLs and therefore rendered as thumbnails."""
    return (
        read_table(spark, data_dir, "subjects")
        .unpivot("id", list(IMAGE_COLUMNS), "image", "url")
        .filter(is_url("url"))
    )


def url_to_thumbnail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each subject's image columns as the HTML used in published pages."""
    return read_table(spark, data_dir, "subjects").select(
        "id", *(text_cell(F.col(name)).alias(name) for name in IMAGE_COLUMNS)
    )
