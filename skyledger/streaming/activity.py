"""Streaming aggregations of volunteer activity: hourly counts and sessions.

Both use the event time of each classification. Some arrive weeks late and must still be counted, so there is
no watermark: a late document updates the rows it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import LookupTable, lookup_join
from skyledger.sources import exports
from skyledger.sources.database import Database, LoadId
from skyledger.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    open_stream,
    run_updates,
)
from skyledger.streaming.tables import StreamTable, UpsertTable
from skyledger.workspace import checkpoint

SESSION_GAP_SECONDS = 1800

HOURLY_COUNTS = ("n_documents", "n_anonymous", "n_volunteers", "n_subjects", "n_labels")
HOURLY_ACTIVITY_SCHEMA = "hour_start TIMESTAMP_LTZ, " + ", ".join(
    f"{name} BIGINT" for name in HOURLY_COUNTS
)
SESSIONS_SCHEMA = "user_name STRING, session_start TIMESTAMP_LTZ, session_end TIMESTAMP_LTZ, n_documents BIGINT, n_subjects BIGINT"
_HOURLY_MEMBERS_SCHEMA = "hour_start TIMESTAMP_LTZ, is_volunteer BOOLEAN, name STRING"
_EVENTS_SCHEMA = "user_name STRING, second BIGINT, ddid STRING"


def deduplicate_documents(lines: DataFrame) -> DataFrame:
    """Return a streaming aggregate of each document's first well-formed line with an id and a valid timestamp."""
    documents = (
        exports.parse_classifications(lines)
        .filter(exports.WELL_FORMED)
        .selectExpr(
            "doc_id",
            "line_no",
            "created_at",
            "user_name",
            "ddid",
            "size(array_compact(labels.classified_as)) AS n_labels",
        )
    )
    return deduplicate_stream(
        documents.dropna(subset=["doc_id", "created_at"]), ["doc_id"]
    )


def track_hours(
    lines: DataFrame, database: Database, pace: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain document, volunteer, subject and label counts per UTC hour.

    All counts are incremental. A volunteer or subject is counted only the first time it is seen for an hour.
    """
    activity_table = UpsertTable(
        database, "hourly_activity", HOURLY_ACTIVITY_SCHEMA, ["hour_start"]
    )
    members_table = StreamTable(
        database, "hourly_members", _HOURLY_MEMBERS_SCHEMA, "hour_start"
    )

    def process_batch(documents: DataFrame, load_id: LoadId) -> None:
        hour_start = F.expr(
            "timestamp_seconds(floor(unix_seconds(created_at) / 3600) * 3600)"
        )
        documents = documents.withColumn("hour_start", hour_start)
        new_members = documents.selectExpr(
            "hour_start",
            "stack(2, true, user_name, false, ddid) AS (is_volunteer, name)",
        )
        new_members = new_members.dropna().distinct()
        new_members = checkpoint(
            new_members.join(
                members_table.among(new_members), new_members.columns, "anti"
            )
        )
        counts = (
            activity_table.read(among=documents.select("hour_start"))
            .union(
                documents.selectExpr(
                    "hour_start", "1", "int(user_name IS NULL)", "0", "0", "n_labels"
                )
            )
            .union(
                new_members.selectExpr(
                    "hour_start",
                    "0",
                    "0",
                    "int(is_volunteer)",
                    "int(NOT is_volunteer)",
                    "0",
                )
            )
        )
        # Write the counts first, so a retry that recomputes them never finds this batch's members already stored.
        activity_table.upsert(
            counts.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in HOURLY_COUNTS)
            ),
            load_id,
        )
        members_table.append(new_members, load_id)

    run_updates(
        deduplicate_documents(lines), database, "hourly_activity", process_batch, pace
    )
    return activity_table.read()


def sessionize(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each volunteer's events (``user_name``, ``second``, ``ddid``) into sessions at gaps over ``gap_seconds``.

    A session boundary cannot fall inside a time bucket the size of the gap. The window therefore runs over each
    volunteer's non-empty buckets, whose count is bounded by the time range, instead of over individual events.
    """
    events = events.withColumn("slot", F.expr(f"floor(second / {gap_seconds + 1})"))
    buckets = events.groupBy("user_name", "slot").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    user_window = Window.partitionBy("user_name").orderBy("slot")
    after_gap = (F.col("first") - F.lag("last").over(user_window) > gap_seconds).alias(
        "after_gap"
    )
    bucket_sessions = buckets.select("*", after_gap).select(
        "user_name",
        "slot",
        F.count_if("after_gap").over(user_window).alias("session_no"),
    )
    return (
        lookup_join(events, bucket_sessions, ["user_name", "slot"])
        .groupBy("user_name", "session_no")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("session_start"),
            F.timestamp_seconds(F.max("second")).alias("session_end"),
            F.count("*").alias("n_documents"),
            F.count_distinct("ddid").alias("n_subjects"),
        )
        .drop("session_no")
    )


def track_sessions(
    lines: DataFrame,
    database: Database,
    gap_seconds: int,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain volunteer sessions. Each batch recomputes only the time range it can affect for each volunteer."""
    sessions_table = UpsertTable(
        database, "volunteer_sessions", SESSIONS_SCHEMA, ["user_name", "session_start"]
    )
    events_table = StreamTable(database, "volunteer_looks", _EVENTS_SCHEMA, "user_name")

    def get_time_bounds(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy("user_name").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )

    def process_batch(documents: DataFrame, load_id: LoadId) -> None:
        new_events = documents.filter("user_name IS NOT NULL").selectExpr(
            "user_name", "unix_seconds(created_at) AS second", "ddid"
        )
        events_table.append(new_events, load_id)
        if load_id.sequence == 0:
            sessions_table.upsert(sessionize(new_events, gap_seconds), load_id)
            return

        batch_bounds = get_time_bounds(
            new_events.selectExpr("user_name", "second AS start", "second AS end")
        )
        reopened = lookup_join(
            sessions_table.read(among=new_events.select("user_name")),
            batch_bounds,
            ["user_name"],
        ).filter(
            f"unix_seconds(session_end) >= start - {gap_seconds} AND unix_seconds(session_start) <= end + {gap_seconds}"
        )
        reopened = checkpoint(reopened)
        affected_bounds = get_time_bounds(
            batch_bounds.union(
                reopened.selectExpr(
                    "user_name",
                    "unix_seconds(session_start)",
                    "unix_seconds(session_end)",
                )
            )
        )
        bounds_lookup = LookupTable(affected_bounds, earliest=F.min("start"))
        recent_events = events_table.read(near=bounds_lookup.rows).filter(
            F.col("second") >= bounds_lookup.measured["earliest"]
        )
        affected_events = bounds_lookup.join(recent_events, ["user_name"]).filter(
            "second BETWEEN start AND end"
        )
        recomputed = sessionize(
            affected_events.select(events_table.columns), gap_seconds
        )
        sessions_table.upsert(
            recomputed,
            load_id,
            deleted_keys=reopened.join(recomputed, sessions_table.keys, "anti"),
        )

    run_updates(
        deduplicate_documents(lines),
        database,
        "volunteer_sessions",
        process_batch,
        pace,
    )
    return sessions_table.read()


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Monitor labelling activity per hour, handling late and duplicate deliveries."""
    return track_hours(
        open_stream(spark, data_dir, "classification_lines", pace),
        Database(spark, database_dir),
        pace,
    )


def stream_volunteer_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize each volunteer's classifications as they arrive. A late event may merge two sessions."""
    lines = open_stream(spark, data_dir, "classification_lines", pace)
    return track_sessions(lines, Database(spark, database_dir), gap_seconds, pace)
