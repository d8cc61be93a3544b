"""Publish the report as HTML, either from the stored tables or end to end from a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.html import text_cell
from skyledger.operators.ranking import number_rows
from skyledger.plans.loading.whole_database import load_delivery
from skyledger.plans.reporting.report import (
    FROM_SUBJECT,
    REPORT_COLUMNS,
    composite_report,
)
from skyledger.sources.database import Database
from skyledger.sources.delivery import Delivery, FilePatterns
from skyledger.sources.html_pages import ROWS_PER_PAGE, write_html_pages
from skyledger.workspace import checkpoint, new_folder_path

TITLE = "Labelled infrared sources"


def publish_report(
    report: DataFrame,
    output_dir: str | None = None,
    title: str = TITLE,
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Write the report as HTML pages sorted by designation, and return its rows with their ``row_no``."""
    # Checkpoint because sorting samples its input first, which would otherwise run the report's joins twice.
    numbered = number_rows(checkpoint(report), ["designation"], "row_no")
    output_dir = output_dir or new_folder_path(report.sparkSession, "report")
    write_html_pages(numbered, REPORT_COLUMNS, output_dir, title, rows_per_page)
    return numbered


def export_report_html(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    title: str = TITLE,
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Publish the report as HTML pages with linked thumbnails, and return the row numbers and rendered text cells."""
    published = publish_report(
        composite_report(spark, data_dir), output_dir, title, rows_per_page
    )
    text_columns = {"classification": "classification", **FROM_SUBJECT}
    cells = (
        text_cell(F.col(heading)).alias(f"{name}_cell")
        for heading, name in text_columns.items()
    )
    return published.select("designation", "row_no", *cells).drop("ddid_cell")


def report_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    output_dir: str | None = None,
    patterns: FilePatterns = FilePatterns(),
) -> DataFrame:
    """Load a delivery, then build, publish and return the report."""
    database = Database(spark, database_dir)
    load_delivery(Delivery(spark, data_dir, patterns), database, ["urat"])
    return publish_report(composite_report(spark, database.path), output_dir).select(
        *REPORT_COLUMNS
    )
