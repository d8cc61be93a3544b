"""Individual join and aggregation stages of the report pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.ranking import number_rows
from skyledger.operators.skew import lookup_join
from skyledger.plans.reporting.report import (
    FROM_MATCH,
    FROM_SUBJECT,
    REPORT_COLUMNS,
    composite_report,
    earliest_matches,
    labelled_names,
)
from skyledger.plans.voting.tallies import count_subject_votes, filter_valid_votes
from skyledger.sources.database import read_table, read_tables
from skyledger.sources.html_pages import write_html_pages
from skyledger.workspace import new_folder_path


def filter_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifications that assign a label to a subject and so count as valid votes."""
    return filter_valid_votes(read_table(spark, data_dir, "classifications"))


def join_sources_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join subjects to stored sources on designation."""
    sed, subjects = read_tables(spark, data_dir, "sed", "subjects")
    keyed_subjects = subjects.selectExpr(
        "wise_id AS designation", "id AS subject_id", "ddid", "state"
    )
    return lookup_join(
        keyed_subjects,
        sed.selectExpr("designation", "id AS source_id"),
        ["designation"],
    )


def join_subjects_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each subject row to its vote count per label."""
    subjects, classifications = read_tables(
        spark, data_dir, "subjects", "classifications"
    )
    return lookup_join(
        subjects.selectExpr("ddid", "id AS subject_id", "wise_id"),
        count_subject_votes(classifications),
        ["ddid"],
    )


def left_join_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each source with the proper motion and optical magnitudes of its stored match, or nulls if unmatched."""
    sed, urat = read_tables(spark, data_dir, "sed", "urat")
    return sed.select("id", "designation").join(
        earliest_matches(urat, *FROM_MATCH), "id", "left"
    )


def concat_distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concatenated labels for each labelled designation, whether or not the source is stored."""
    return labelled_names(
        *read_tables(spark, data_dir, "subjects", "classifications")
    ).select("designation", "classification")


def group_representative_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the representative subject row that the report uses for each labelled designation."""
    return labelled_names(
        *read_tables(spark, data_dir, "subjects", "classifications")
    ).select("designation", *FROM_SUBJECT)


def project_report(
    spark: SparkSession, data_dir: str, *, columns: tuple[str, ...] = REPORT_COLUMNS
) -> DataFrame:
    """Select ``columns`` from the report. Spark prunes the reads and joins that they do not need."""
    return composite_report(spark, data_dir).select(*columns)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sorted by designation, matching the published order."""
    return composite_report(spark, data_dir).orderBy("designation")


def write_html_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "subjects",
    output_dir: str | None = None,
) -> DataFrame:
    """Write a stored table as HTML pages sorted by id, and return the row count of each written page."""
    df = read_table(spark, data_dir, table)
    page_paths = write_html_pages(
        number_rows(df, ["id"], "row_no"),
        df.columns,
        output_dir or new_folder_path(spark, table),
        table,
    )
    is_data_row = F.col("value").startswith("<tr><td>")
    return (
        spark.read.text(page_paths)
        .groupBy(F.col("_metadata.file_name").alias("page"))
        .agg(F.count_if(is_data_row).alias("n_rows"))
    )
