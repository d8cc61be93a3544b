"""Inspect how a delivery is read and parsed before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import CATALOGS, SOURCE_COLUMNS, SUBJECT_COLUMNS
from skyledger.sources import exports, source_files
from skyledger.sources.delivery import Delivery
from skyledger.sources.name_lists import parse_listed_names
from skyledger.sources.source_files import LOAD_ORDER


def scan_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source line's raw fields mapped by header name, with any extra fields and structural error."""
    raw_columns = (
        F.expr(f"get(cells, places[{index}] - 1) AS {name}")
        for index, name in enumerate(SOURCE_COLUMNS)
    )
    return source_files.bind_by_header(
        Delivery(spark, data_dir).lines("source_lines")
    ).select(
        *LOAD_ORDER,
        *raw_columns,
        source_files.other_cells().alias("other_cells"),
        F.expr(f"CASE {source_files.STRUCTURE_ERROR_CASES} END AS reason"),
    )


def project_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid source lines, cleaned and typed, with their load order columns."""
    parsed = source_files.parse_by_header(
        Delivery(spark, data_dir).lines("source_lines")
    )
    return parsed.filter("reason IS NULL").select(*LOAD_ORDER, *SOURCE_COLUMNS)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all source files by column name, allowing different column layouts and keeping duplicate designations."""
    return project_sources(spark, data_dir).select(*SOURCE_COLUMNS)


def load_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source lines by column position and return the valid rows."""
    parsed = source_files.parse_by_position(
        Delivery(spark, data_dir).lines("source_lines")
    )
    return parsed.filter("reason IS NULL").select(*LOAD_ORDER, *SOURCE_COLUMNS)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line that a positional load keeps for each designation after deduplication."""
    parsed = source_files.parse_by_position(
        Delivery(spark, data_dir).lines("source_lines")
    )
    return source_files.deduplicate_by_designation(parsed).select(
        "designation", *LOAD_ORDER
    )


def scan_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names on the removal and watch lists."""
    delivery = Delivery(spark, data_dir)
    return parse_listed_names(delivery.removal_lines().union(delivery.watch_lines()))


def scan_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width tables into typed source rows, with any extra fields and rejection reason."""
    parsed = source_files.parse_by_header(
        Delivery(spark, data_dir).list_lines(), "fixed_width", allow_others=True
    )
    return parsed.select(*LOAD_ORDER, *SOURCE_COLUMNS, "other_cells", "reason")


def scan_external_catalog(
    spark: SparkSession, data_dir: str, *, catalogs: Sequence[str] = tuple(CATALOGS)
) -> DataFrame:
    """Read external catalogues from their table or extracts, selecting only those catalogues' columns."""
    return Delivery(spark, data_dir).catalog_entries(*catalogs)


def scan_subjects_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the subject export with its parsed fields and any rejection reason."""
    return _read_subjects(spark, data_dir).select(
        "line_no", *SUBJECT_COLUMNS, "updated_at", "reason", "field"
    )


def flatten_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the subject export into rows for the subjects table."""
    return exports.to_subject_rows(_read_subjects(spark, data_dir))


def optional_json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three optional fields of each well-formed subject, with null for missing values."""
    return (
        _read_subjects(spark, data_dir)
        .filter(exports.WELL_FORMED)
        .select("line_no", "wise_id", "im_2massj", "im_2massk")
    )


def scan_classifications_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the classification export with its document id and any rejection reason."""
    return _read_classifications(spark, data_dir).select(
        "line_no", "doc_id", "reason", "field"
    )


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and creation time of each well-formed classification."""
    return (
        _read_classifications(spark, data_dir)
        .filter(exports.WELL_FORMED)
        .select("line_no", "doc_id", "user_name", "created_at")
    )


def first_array_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject each well-formed classification is attributed to, which is the first in its array."""
    return (
        _read_classifications(spark, data_dir)
        .filter(exports.WELL_FORMED)
        .select("line_no", "ddid")
    )


def filter_has_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotations that contain the label key. These count as labels even if the value is null."""
    return (
        _read_classifications(spark, data_dir)
        .filter(exports.WELL_FORMED)
        .selectExpr("line_no", "inline(labels)")
    )


def explode_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the classification export into rows for the classifications table."""
    return exports.to_label_rows(_read_classifications(spark, data_dir))


def _read_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_subjects(Delivery(spark, data_dir).lines("subject_lines"))


def _read_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_classifications(
        Delivery(spark, data_dir).lines("classification_lines")
    )
