"""Streaming queries that track each subject's latest state and retire subjects that reach the vote threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.ranking import first_per_group, last_per_group, top_per_group
from skyledger.plans.voting.tallies import VOTES_TO_RETIRE, sum_good_votes, top_label
from skyledger.sources import exports
from skyledger.sources.database import Database, LoadId
from skyledger.streaming.runner import (
    StreamOptions,
    open_stream,
    run_batches,
    run_updates,
)
from skyledger.streaming.tables import StreamTable, UpsertTable
from skyledger.workspace import checkpoint

SUBJECT_STATES_SCHEMA = "ddid STRING, state STRING, wise_id STRING, updated_at TIMESTAMP_LTZ, line_no BIGINT, n_lines BIGINT"
RETIREMENTS_SCHEMA = "ddid STRING, retired_line_no BIGINT, n_good INT, top_label STRING"
_COUNTED_VOTES_SCHEMA = (
    "line_no BIGINT, ddid STRING, user_name STRING, classified_as STRING"
)


def track_states(
    lines_df: DataFrame, database: Database, pace: StreamOptions = StreamOptions()
) -> DataFrame:
    """Upsert each subject's latest version by ``updated_at``, then ``line_no``. Invalid timestamps sort as oldest."""
    table = UpsertTable(database, "subject_states", SUBJECT_STATES_SCHEMA, ["ddid"])
    versions_df = (
        exports.parse_subjects(lines_df)
        .filter(exports.WELL_FORMED)
        .select("ddid", "state", "wise_id", "updated_at", "line_no")
    )
    latest_df = last_per_group(
        versions_df, ["ddid"], ["updated_at", "line_no"], F.count("*").alias("n_lines")
    )
    run_updates(latest_df, database, "subject_states", table.upsert, pace)
    return table.read()


def emit_retirements(
    lines_df: DataFrame,
    database: Database,
    required_votes: int,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append a retirement row when a subject reaches ``required_votes``, counting only each volunteer's first vote.

    At most ``required_votes`` votes per subject are shuffled to one task or stored as state.
    """
    retirements_table = StreamTable(database, "retirements", RETIREMENTS_SCHEMA)
    votes_table = StreamTable(
        database, "retirement_votes", _COUNTED_VOTES_SCHEMA, "ddid"
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        votes_df = first_per_group(
            batch_df, ["ddid", "user_name"], ["line_no"]
        ).withColumn("is_new", F.lit(True))
        if not votes_table.is_new():
            votes_df = checkpoint(votes_df)
            existing_df = votes_table.among(votes_df.select("ddid"))
            votes_df = votes_df.join(
                existing_df, ["ddid", "user_name"], "anti"
            ).unionByName(existing_df.withColumn("is_new", F.lit(False)))
        ranked_votes_df = checkpoint(
            top_per_group(votes_df, ["ddid"], ["is_new", "line_no"], required_votes)
        )
        # Commit retirements first, so a replay that still has to write them sees only stored votes from earlier batches.
        retirements_table.append(
            _find_new_retirements(ranked_votes_df, required_votes), load_id
        )
        votes_table.append(ranked_votes_df.filter("is_new"), load_id)

    run_batches(
        exports.select_user_votes(exports.parse_classifications(lines_df)),
        database,
        "retirements",
        write_batch,
        pace,
    )
    return retirements_table.read()


def _find_new_retirements(ranked_votes_df: DataFrame, required_votes: int) -> DataFrame:
    vote_counts_df = ranked_votes_df.groupBy("ddid", "classified_as").agg(
        F.count("*").alias("n_votes"),
        F.expr(
            f"max(IF(is_new AND rank = {required_votes}, line_no, NULL)) AS deciding_line"
        ),
    )
    return (
        vote_counts_df.groupBy("ddid")
        .agg(
            F.max("deciding_line").alias("retired_line_no"),
            sum_good_votes().cast("int").alias("n_good"),
            top_label().alias("top_label"),
        )
        .filter("retired_line_no IS NOT NULL")
    )


def stream_subject_states(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a table of each subject's latest state from versions that arrive out of order."""
    return track_states(
        open_stream(spark, data_dir, "subject_lines", pace),
        Database(spark, database_dir),
        pace,
    )


def stream_subject_retirement(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    required_votes: int = VOTES_TO_RETIRE,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Emit one retirement row per subject as soon as ``required_votes`` distinct volunteers have labelled it."""
    lines_df = open_stream(spark, data_dir, "classification_lines", pace)
    return emit_retirements(
        lines_df, Database(spark, database_dir), required_votes, pace
    )
