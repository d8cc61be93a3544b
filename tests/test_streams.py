"""Test that streaming output tables match the plain SQL results regardless of batch boundaries and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from skyledger.sources.database import Database, LoadId
from skyledger.streaming import tables
from skyledger.streaming.activity import stream_volunteer_sessions
from skyledger.streaming.inbox import ingest_inbox_exports
from skyledger.streaming.labels import stream_ingest_classifications
from skyledger.streaming.matches import stream_crossmatch_sources
from skyledger.streaming.runner import StreamOptions
from skyledger.streaming.subjects import stream_subject_states
from tests.odd_tables import make_classification_line, make_subject_line
from tests.support import (
    make_arrow_table,
    make_export_line_rows,
    collect_sorted_tuples,
    write_tables,
)

# Maps each job to its streaming inputs and the tables it writes in every micro-batch.
STREAMS = {
    "stream_ingest_classifications": (["classification_lines"], ["document_labels"]),
    "stream_subject_states": (["subject_lines"], ["subject_states_changes"]),
    "stream_report_labels": (["classifications"], ["source_labels_changes"]),
    "stream_crossmatch_sources": (["survey"], ["arrival_matches"]),
    "stream_hourly_activity": (
        ["classification_lines"],
        ["hourly_activity_changes", "hourly_members"],
    ),
    "stream_volunteer_sessions": (
        ["classification_lines"],
        ["volunteer_looks", "volunteer_sessions_changes"],
    ),
    "stream_subject_retirement": (
        ["classification_lines"],
        ["retirements", "retirement_votes"],
    ),
    "stream_link_labels_to_subjects": (
        ["classification_lines", "subject_lines"],
        ["linked_labels_seen", "linked_subjects_seen"],
    ),
}


def write_stream_file(arrow_table, data_dir, table_name, file_no):
    """Add a Parquet file to a streaming source directory. Files are processed in modification time order."""
    path = data_dir / f"{table_name}.parquet" / f"{file_no}.parquet"
    path.parent.mkdir(exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(arrow_table, staging_path)
    os.utime(staging_path, (10**9 + file_no, 10**9 + file_no))
    staging_path.rename(path)


def test_late_document_merges_two_sessions(spark, tmp_path):
    def run_batch(batch_no, *times):
        lines = [
            make_classification_line(
                event_time, f"s{batch_no}", at=f"2021-03-01T{event_time}:00Z"
            )
            for event_time in times
        ]
        write_stream_file(
            make_arrow_table(
                "classification_lines", make_export_line_rows(lines, 10 * batch_no)
            ),
            tmp_path,
            "classification_lines",
            batch_no,
        )
        sessions = stream_volunteer_sessions(
            spark, str(tmp_path), database_dir=str(tmp_path / "database")
        )
        return collect_sorted_tuples(
            sessions.selectExpr(
                "date_format(session_start, 'HH:mm')", "n_documents", "n_subjects"
            )
        )

    assert run_batch(0, "08:00", "09:45", "10:00", "11:00") == [
        ("08:00", 1, 1),
        ("09:45", 2, 1),
        ("11:00", 1, 1),
    ]
    assert run_batch(1, "10:30", "08:00") == [("08:00", 1, 1), ("09:45", 4, 2)]


def test_rejected_line_is_quarantined_and_excluded_from_deduplication(spark, tmp_path):
    batches = (
        [
            make_classification_line("a", "s", "x" * 21),
            "cut {",
            make_classification_line(None, "s"),
        ],
        [make_classification_line("a", "s", "good")],
    )
    for batch_no, lines in enumerate(batches):
        write_stream_file(
            make_arrow_table(
                "classification_lines", make_export_line_rows(lines, 10 * batch_no)
            ),
            tmp_path,
            "classification_lines",
            batch_no,
        )
    database = Database(spark, tmp_path / "database")
    stored = stream_ingest_classifications(
        spark,
        str(tmp_path),
        database_dir=database.path,
        pace=StreamOptions(files_per_batch=1),
    )
    assert collect_sorted_tuples(stored) == [("a", 1, 10, "s", "good")]
    assert collect_sorted_tuples(
        database.quarantine("document_labels").read(), "line_no", "reason", "field"
    ) == [
        (0, "too_long", "classified_as"),
        (1, "not_json", None),
        (2, "bad_shape", "_id"),
    ]


def test_export_files_are_ingested_once_in_arrival_order(spark, tmp_path):
    inbox = tmp_path / "in box"
    data_dir = str(tmp_path / "data")
    inbox.mkdir()

    def ingest_file(file_name, *documents):
        (inbox / file_name).write_text(
            "".join(
                make_classification_line(doc_id, "s", label) + "\n"
                for doc_id, label in documents
            )
        )
        ingest_inbox_exports(spark, str(inbox), data_dir)
        stored = stream_ingest_classifications(
            spark, data_dir, database_dir=str(tmp_path / "database")
        )
        return collect_sorted_tuples(stored, "line_no", "doc_id", "classified_as")

    first_file_rows = [(1, "a", "good"), (2, "b", "good")]
    assert (
        ingest_file(
            "classifications [z].json", ("a", "good"), ("b", "good"), ("a", "empty")
        )
        == first_file_rows
    )
    assert ingest_file("classifications_a.json", ("b", "empty"), ("c", "empty")) == [
        *first_file_rows,
        (5, "c", "empty"),
    ]


def test_stream_with_trigger_interval_processes_files_until_stopped(spark, tmp_path):
    def write_subject_file(file_no, state):
        write_stream_file(
            make_arrow_table(
                "subject_lines",
                make_export_line_rows([make_subject_line("s", state)], file_no),
            ),
            tmp_path,
            "subject_lines",
            file_no,
        )

    write_subject_file(0, "active")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_subject_states,
            spark,
            str(tmp_path),
            pace=StreamOptions(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_subject_file(1, "complete")
                # Wait twice: the first call may return after a directory listing that started before the file existed.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
        assert collect_sorted_tuples(future.result(), "state", "n_lines") == [
            ("complete", 2)
        ]


def test_upserts_are_correct_after_replay_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = tables.UpsertTable(
        Database(spark, tmp_path), "numbers", "key BIGINT, value BIGINT", ["key"]
    )
    for batch_no in (0, 1, 2, 1, 3, 4):
        batch_df = spark.range(batch_no, batch_no + 2).selectExpr(
            "id AS key", f"{batch_no}L AS value"
        )
        table.upsert(
            batch_df,
            LoadId("test", batch_no),
            deleted_keys=spark.range(1).toDF("key") if batch_no == 2 else None,
        )
    assert collect_sorted_tuples(table.read()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_small_batch_prunes_scan_and_part_count_stays_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    table = tables.StreamTable(
        Database(spark, tmp_path), "numbers", "key BIGINT", "key"
    )
    table.append(spark.range(2_000_000, numPartitions=1).toDF("key"), LoadId("test", 0))
    initial_part_path = table.stored.paths()[0]
    for batch_no in range(1, 10):
        table.append(spark.range(7, 8).toDF("key"), LoadId("test", batch_no))
        assert (
            len(table.stored.paths()) <= 4
            and table.stored.paths()[0] == initial_part_path
        )

    pruned_df = table.read(near=spark.range(7, 9).toDF("key"))
    keys = [row.key for row in pruned_df.collect()]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (keys.count(7), keys.count(8)) == (10, 1) and scan.metrics().apply(
        "numOutputRows"
    ).value() < 100_000


def test_stream_detects_catalog_changes(spark, tmp_path):
    def run_batch(batch_no):
        write_tables(
            tmp_path,
            catalog_entries=[
                {"cat_id": batch_no, "cat_name": "hip", "raj2000": 1.0, "dej2000": 1.0}
            ],
        )
        write_stream_file(
            make_arrow_table(
                "survey", [{"designation": f"J{batch_no}", "ra": 1, "dec": 1}]
            ),
            tmp_path,
            "survey",
            batch_no,
        )
        matches = stream_crossmatch_sources(
            spark, str(tmp_path), database_dir=str(tmp_path / "database")
        )
        return collect_sorted_tuples(matches, "designation", "cat_id")

    assert run_batch(0) == [("J0", 0)] and run_batch(1) == [("J0", 0), ("J1", 1)]
