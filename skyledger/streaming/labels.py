"""Streaming jobs that ingest labels, join them to their sources, and update the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.skew import lookup_join, salted_join
from skyledger.plans.voting.tallies import filter_valid_votes
from skyledger.schemas import REJECTED_LINES_SCHEMA
from skyledger.sources import exports
from skyledger.sources.database import Database, LoadId, read_tables, fingerprint_tables
from skyledger.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    open_stream,
    run_batches,
    run_updates,
)
from skyledger.streaming.tables import StreamTable, UpsertTable
from skyledger.workspace import cached, checkpoint

DOCUMENT_LABELS_SCHEMA = "doc_id STRING, annotation_no INT, line_no BIGINT, ddid STRING, classified_as STRING"
LINKED_LABELS_SCHEMA = "line_no BIGINT, annotation_no INT, wise_id STRING, ddid STRING, classified_as STRING"
SOURCE_LABELS_SCHEMA = "source_id BIGINT, designation STRING, labels ARRAY<STRING>, n_votes BIGINT, last_label_id BIGINT"
_SEEN_LABELS_SCHEMA = (
    "line_no BIGINT, annotation_no INT, ddid STRING, classified_as STRING"
)
_SEEN_LINKS_SCHEMA = "ddid STRING, wise_id STRING"


def append_deduplicated_labels(
    lines: DataFrame, database: Database, pace: StreamOptions = StreamOptions()
) -> DataFrame:
    """Append the labels of each document's first accepted line, and quarantine the rejected lines."""
    labels_table = StreamTable(database, "document_labels", DOCUMENT_LABELS_SCHEMA)
    quarantine_table = StreamTable(
        database, "rejected_document_labels", REJECTED_LINES_SCHEMA.toDDL()
    )

    parsed = exports.parse_classifications(lines).withColumns(
        {
            "reason": F.expr("coalesce(reason, nvl2(doc_id, NULL, 'bad_shape'))"),
            "field": F.expr("nvl2(reason, field, nvl2(doc_id, NULL, '_id'))"),
        }
    )
    # Key rejected lines by line number, so they pass deduplication without suppressing a valid line with the same id.
    keyed = parsed.selectExpr(
        "nvl2(reason, NULL, doc_id) AS doc_id",
        "nvl2(reason, line_no, NULL) AS rejected_no",
        "line_no",
        "nvl2(reason, NULL, struct(ddid, labels)) AS document",
        "nvl2(reason, struct(line, reason, field), NULL) AS rejected",
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        rejected = batch.filter("rejected_no IS NOT NULL")
        quarantine_table.append(
            rejected.selectExpr(
                "'classification_lines' AS file_name", "line_no", "rejected.*"
            ),
            load_id,
        )
        labels_table.append(
            batch.selectExpr(
                "doc_id", "line_no", "document.ddid", "inline(document.labels)"
            ),
            load_id,
        )

    run_updates(
        deduplicate_stream(keyed, ["doc_id", "rejected_no"]),
        database,
        "document_labels",
        process_batch,
        pace,
    )
    return labels_table.read()


def join_labels_to_sources(
    classification_lines: DataFrame,
    subject_lines: DataFrame,
    database: Database,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join each label to every source name ever linked to its subject, regardless of arrival order.

    Either side may be arbitrarily late, so both are retained indefinitely. They are stored as tables rather than
    as stream-stream join state, which would put all labels of a hot subject key in one partition.
    """
    linked_labels = StreamTable(database, "linked_labels", LINKED_LABELS_SCHEMA)
    seen_labels = StreamTable(
        database, "linked_labels_seen", _SEEN_LABELS_SCHEMA, "ddid"
    )
    seen_links = StreamTable(
        database, "linked_subjects_seen", _SEEN_LINKS_SCHEMA, "ddid"
    )

    labels = exports.parse_classifications(classification_lines).filter(
        exports.WELL_FORMED
    )
    labels = labels.selectExpr("line_no", "ddid", "inline(labels)").filter(
        "classified_as IS NOT NULL"
    )
    links = (
        exports.parse_subjects(subject_lines)
        .filter(exports.WELL_FORMED)
        .select("ddid", "wise_id")
        .dropna()
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        with cached(batch):
            new_labels = batch.filter("wise_id IS NULL").select(seen_labels.columns)
            known_links = seen_links.read(near=batch)
            new_links = batch.select(seen_links.columns).dropna().subtract(known_links)
            # Write the result first, so a retry that recomputes it never finds this batch in the two state tables.
            if not linked_labels.has(load_id):
                joined = lookup_join(
                    new_labels, known_links.unionByName(new_links), ["ddid"]
                )
                if not seen_labels.is_new():
                    joined = joined.unionByName(
                        lookup_join(
                            seen_labels.read(near=new_links), new_links, ["ddid"]
                        )
                    )
                linked_labels.append(joined, load_id)
            seen_labels.append(new_labels, load_id)
            seen_links.append(new_links, load_id)

    run_batches(
        labels.unionByName(links, allowMissingColumns=True),
        database,
        "linked_labels",
        process_batch,
        pace,
    )
    return linked_labels.read()


def sources_by_subject(
    sed: DataFrame, subjects: DataFrame, database: Database
) -> StreamTable:
    """Return the subject-to-source lookup table, rebuilding it when either input table's files have changed."""
    table = StreamTable(
        database,
        "sources_by_subject",
        "ddid STRING, source_id BIGINT, designation STRING",
        "ddid",
    )
    links = subjects.selectExpr("ddid", "wise_id AS designation").dropna()
    sources = sed.selectExpr("id AS source_id", "designation")
    table.mirror(
        lambda: salted_join(
            links.distinct(), sources, ["designation"], keyed_like=links
        ),
        fingerprint_tables(sed, subjects),
    )
    return table


def track_source_labels(
    classifications: DataFrame,
    sources: StreamTable,
    database: Database,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each stored source's distinct labels, vote count and last vote, upserting only the affected sources."""
    table = UpsertTable(
        database, "source_labels", SOURCE_LABELS_SCHEMA, ["source_id", "designation"]
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        vote_counts = checkpoint(
            filter_valid_votes(batch)
            .groupBy("ddid", "classified_as")
            .agg(F.count("*").alias("n_votes"), F.max("id").alias("last_id"))
        )
        deltas = (
            lookup_join(sources.read(near=vote_counts), vote_counts, ["ddid"])
            .groupBy(table.keys)
            .agg(
                F.collect_set("classified_as").alias("new_labels"),
                F.sum("n_votes").alias("new_votes"),
                F.max("last_id").alias("last_new_id"),
            )
        )
        deltas = checkpoint(deltas)
        updates = deltas.join(
            table.read(among=deltas.select(table.keys)), table.keys, "left"
        ).selectExpr(
            *table.keys,
            "sort_array(array_union(nvl(labels, array()), new_labels)) AS labels",
            "nvl(n_votes, 0) + new_votes AS n_votes",
            "greatest(last_label_id, last_new_id) AS last_label_id",
        )
        table.upsert(updates, load_id)

    run_batches(classifications, database, "source_labels", process_batch, pace)
    return table.read().selectExpr(
        "designation",
        "array_join(labels, ';') AS classification",
        "n_votes",
        "last_label_id",
    )


def stream_ingest_classifications(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest classifications as they arrive, deduplicating redelivered documents."""
    return append_deduplicated_labels(
        open_stream(spark, data_dir, "classification_lines", pace),
        Database(spark, database_dir),
        pace,
    )


def stream_link_labels_to_subjects(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join the two export streams, linking each label to its source name even if it arrives before its subject."""
    streams = (
        open_stream(spark, data_dir, name, pace)
        for name in ("classification_lines", "subject_lines")
    )
    return join_labels_to_sources(*streams, Database(spark, database_dir), pace)


def stream_report_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update the report's label lists incrementally as labels arrive, without rebuilding the report."""
    database = Database(spark, database_dir)
    sources = sources_by_subject(
        *read_tables(spark, data_dir, "sed", "subjects"), database
    )
    return track_source_labels(
        open_stream(spark, data_dir, "classifications", pace), sources, database, pace
    )
