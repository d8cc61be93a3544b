"""Validate a delivery without loading it into the database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.sky import NAME_FORMAT_PATTERN
from skyledger.operators.integrity import with_flag
from skyledger.sources import exports, source_files
from skyledger.sources.database import read_table, read_tables
from skyledger.sources.delivery import Delivery, FilePatterns
from skyledger.sources.name_lists import (
    parse_declared_row_counts,
    parse_distinct_names,
    parse_listed_names,
)
from skyledger.workspace import cached, new_folder_path, write_and_read


def rejected_documents(
    subject_lines: DataFrame, classification_lines: DataFrame
) -> DataFrame:
    """Return the lines of both JSON exports that a load would reject, with the reason and the invalid field."""

    def select_rejected(parsed: DataFrame, table_name: str) -> DataFrame:
        lines = exports.select_rejected_lines(parsed)
        return lines.select(
            F.lit(table_name).alias("table_name"), "line_no", "line", "reason", "field"
        )

    return select_rejected(
        exports.parse_subjects(subject_lines), "subject_lines"
    ).union(
        select_rejected(
            exports.parse_classifications(classification_lines), "classification_lines"
        )
    )


def audit_lists(
    removal_lines: DataFrame, watch_lines: DataFrame, sed: DataFrame
) -> DataFrame:
    """Return the declared and actual name counts for each list.

    Also count the names that are malformed, appear on another removal list, or exist in ``sed``.
    """
    lines = removal_lines.union(watch_lines)
    # A name is on another removal list if its min or max removal file name differs from the current file name.
    removals = (
        parse_listed_names(removal_lines)
        .groupBy("designation")
        .agg(
            F.min("file_name").alias("first_list"),
            F.max("file_name").alias("last_list"),
        )
    )
    names = (
        parse_listed_names(lines)
        .groupBy("file_name", "designation")
        .count()
        .join(removals, "designation", "left")
    )
    counts = (
        with_flag(names, sed.select("designation"), "is_stored")
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("n_names"),
            F.count("*").alias("n_distinct"),
            F.count_if(~F.col("designation").rlike(NAME_FORMAT_PATTERN)).alias(
                "n_malformed"
            ),
            F.expr(
                "count_if(first_list != file_name OR last_list != file_name) AS n_listed_elsewhere"
            ),
            F.count_if("is_stored").alias("n_stored"),
        )
    )
    return (
        parse_declared_row_counts(lines)
        .join(counts, "file_name", "left")
        .fillna(0, counts.columns[1:])
        .selectExpr(
            "file_name",
            "declared_rows",
            "n_names",
            "n_distinct",
            "declared_rows = n_names AS count_ok",
            "n_malformed",
            "n_listed_elsewhere",
            "n_stored",
        )
    )


def look_up_names(
    watch_lines: DataFrame, removal_lines: DataFrame, sed: DataFrame, matches: DataFrame
) -> DataFrame:
    """Left join watch list names to stored sources, flagging those that have a match or are on a removal list."""
    names = (
        parse_listed_names(watch_lines)
        .groupBy("designation")
        .agg(F.count("*").alias("n_mentions"))
    )
    watched = sed.select("designation", "id", "ra", "dec", "w1mpro", "w4mpro").join(
        names, "designation", "semi"
    )
    watched = with_flag(watched, matches.selectExpr("file_id AS id"), "has_match")
    enriched = names.join(watched, "designation", "left").fillna({"has_match": False})
    return with_flag(enriched, parse_distinct_names(removal_lines), "is_listed")


def validate_source_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    patterns: FilePatterns = FilePatterns(),
) -> DataFrame:
    """Write and return the source file lines that a header-based load would reject, with the reasons."""
    with cached(
        source_files.parse_by_header(
            Delivery(spark, data_dir, patterns).lines("source_lines")
        )
    ) as parsed:
        written = write_and_read(
            source_files.rejected_lines(parsed),
            output_dir or new_folder_path(spark, "rejected-sources"),
        )
    return written.selectExpr("file_name", "line_no", "reason", "field AS column_name")


def validate_json_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    patterns: FilePatterns = FilePatterns(),
) -> DataFrame:
    """Write and return the export lines that are malformed, lack required keys or exceed a column's length limit."""
    delivery = Delivery(spark, data_dir, patterns)
    rejected = rejected_documents(
        delivery.lines("subject_lines"), delivery.lines("classification_lines")
    )
    written = write_and_read(
        rejected, output_dir or new_folder_path(spark, "rejected-documents")
    )
    return written.drop("line")


def audit_name_lists(
    spark: SparkSession, data_dir: str, *, patterns: FilePatterns = FilePatterns()
) -> DataFrame:
    """Check each name list against its own header, the name format, the removal lists and the stored sources."""
    delivery = Delivery(spark, data_dir, patterns)
    return audit_lists(
        delivery.removal_lines(),
        delivery.watch_lines(),
        read_table(spark, data_dir, "sed"),
    )


def lookup_sources_by_name(
    spark: SparkSession, data_dir: str, *, patterns: FilePatterns = FilePatterns()
) -> DataFrame:
    """Look up every name on the watch lists in the stored tables and the removal lists."""
    delivery = Delivery(spark, data_dir, patterns)
    return look_up_names(
        delivery.watch_lines(),
        delivery.removal_lines(),
        *read_tables(spark, data_dir, "sed", "urat"),
    )
