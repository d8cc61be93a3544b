"""Parsers for the labelling site's JSON Lines exports: subjects and volunteer classifications.

Both support batch and streaming input. They preserve all input rows and columns, and add the parsed fields, a
rejection ``reason`` (``not_json``, ``bad_shape``, ``too_long`` or null) and the ``field`` that failed validation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import utc_time
from skyledger.operators.projection import ensure_min_parallelism, with_column_once
from skyledger.schemas import MAX_LENGTHS, SUBJECT_COLUMNS
from skyledger.sources.json_lines import string_or_null, value_text, with_document

SUBJECT_SCHEMA = """
    _id: STRUCT<`$oid`: VARIANT>,
    state: VARIANT,
    updated_at: STRING,
    metadata: STRUCT<wise_id: STRING>,
    location: STRUCT<`2massj`: STRING, `2massk`: STRING>"""

CLASSIFICATION_SCHEMA = """
    _id: STRUCT<`$oid`: VARIANT>,
    created_at: STRING,
    user_name: STRING,
    subject_ids: ARRAY<STRUCT<`$oid`: VARIANT>>,
    annotations: ARRAY<STRUCT<classified_as: VARIANT>>"""

ACCEPTED = "reason IS NULL"
# Jobs that do not write to length-limited tables also accept lines that only fail the length checks.
WELL_FORMED = "reason IS NULL OR reason = 'too_long'"


def parse_subjects(lines_df: DataFrame) -> DataFrame:
    """Parse subject export lines, adding the five subject columns and ``updated_at``."""
    line = F.col("line")
    documents_df = with_document(ensure_min_parallelism(lines_df), SUBJECT_SCHEMA)
    flat_df = documents_df.withColumns(
        {
            "ddid": string_or_null(F.col("doc._id.`$oid`")),
            "wise_id": F.col("doc.metadata.wise_id"),
            "state": value_text(F.col("doc.state"), line, "state"),
            "im_2massj": F.col("doc.location.2massj"),
            "im_2massk": F.col("doc.location.2massk"),
            "updated_at": utc_time(F.col("doc.updated_at")),
        }
    )
    null_checks = {
        "_id": "ddid IS NULL",
        **{key: f"doc.{key} IS NULL" for key in ("state", "metadata", "location")},
    }
    return _with_rejection_reason(
        flat_df,
        null_checks,
        {name: f"length({name}) > {MAX_LENGTHS[name]}" for name in SUBJECT_COLUMNS},
    )


def parse_classifications(lines_df: DataFrame) -> DataFrame:
    """Parse classification export lines, adding ``doc_id``, ``created_at``, ``user_name``, ``ddid`` and ``labels``.

    Each document is attributed to its first subject only. ``labels`` has one ``(annotation_no, classified_as)``
    struct per annotation with a ``classified_as`` key, even if its value is null.
    """
    line = F.col("line")

    def parse_label(annotation: Column, index: Column) -> Column:
        value = annotation["classified_as"]
        text = value_text(value, line, "annotations", index, "classified_as")
        return F.when(
            value.isNotNull(),
            F.struct((index + 1).alias("annotation_no"), text.alias("classified_as")),
        )

    documents_df = with_document(
        ensure_min_parallelism(lines_df), CLASSIFICATION_SCHEMA
    )
    flat_df = documents_df.withColumns(
        {
            "doc_id": string_or_null(F.col("doc._id.`$oid`")),
            "created_at": utc_time(F.col("doc.created_at")),
            "user_name": F.col("doc.user_name"),
            "ddid": string_or_null(F.expr("get(doc.subject_ids, 0).`$oid`")),
            "labels": F.filter(
                F.transform("doc.annotations", parse_label),
                lambda label: label.isNotNull(),
            ),
        }
    )
    null_checks = {
        "subject_ids": "ddid IS NULL",
        "annotations": "doc.annotations IS NULL OR exists(doc.annotations, annotation -> annotation IS NULL)",
    }
    length_checks = {
        "ddid": f"length(ddid) > {MAX_LENGTHS['ddid']}",
        "classified_as": f"exists(labels, label -> length(label.classified_as) > {MAX_LENGTHS['classified_as']})",
    }
    return _with_rejection_reason(flat_df, null_checks, length_checks)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines of either export that failed validation."""
    return parsed_df.filter(f"NOT {ACCEPTED}")


def to_subject_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one ``subjects`` row per accepted line."""
    return parsed_df.filter(ACCEPTED).select(*SUBJECT_COLUMNS)


def to_label_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted lines into one ``classifications`` row per label."""
    return parsed_df.filter(ACCEPTED).selectExpr(
        "ddid", "explode(labels.classified_as) AS classified_as"
    )


def select_user_votes(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_no``, ``ddid``, ``user_name`` and the first non-null label of well-formed lines with all four."""
    first_label = "get(filter(labels.classified_as, label -> label IS NOT NULL), 0) AS classified_as"
    return (
        parsed_df.filter(WELL_FORMED)
        .selectExpr("line_no", "ddid", "user_name", first_label)
        .dropna()
    )


def _with_rejection_reason(
    df: DataFrame, null_checks: Mapping[str, str], length_checks: Mapping[str, str]
) -> DataFrame:
    """Add each line's first validation error. Both mappings map a field name to its SQL failure condition."""
    rules = [
        ("doc IS NULL", "'not_json'", "NULL"),
        *(
            (condition, "'bad_shape'", repr(field))
            for field, condition in null_checks.items()
        ),
        *(
            (condition, "'too_long'", repr(field))
            for field, condition in length_checks.items()
        ),
    ]
    when_clauses = (
        f"WHEN {condition} THEN struct({reason} AS reason, {field} AS field)"
        for condition, reason, field in rules
    )
    validated_df = with_column_once(
        df, "fault", F.expr(f"CASE {' '.join(when_clauses)} END")
    )
    return validated_df.select("*", "fault.*").drop("doc", "fault")
