"""Helpers for reading, running and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.projection import ensure_min_parallelism
from skyledger.operators.ranking import first_per_group
from skyledger.schemas import TABLES
from skyledger.sources.database import Database, LoadId, read_table
from skyledger.sources.files import Folder
from skyledger.workspace import temporary_table

MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger options for a stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch, oldest first. If set, queries that keep the first
            duplicate need older files to have lower ``line_no`` values. By default, all available files form one batch.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, keep polling for new files.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def open_stream(
    spark: SparkSession, data_dir: str, table_name: str, pace: StreamOptions
) -> DataFrame:
    """Read a standard table as a stream, using its declared schema."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files a week older than the newest one, which could drop late-arriving files.
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    stream_df = reader.parquet(f"{data_dir}/{table_name}[.]parquet")
    if "line" in stream_df.columns and Folder(spark, data_dir).exists(
        f"{table_name}.parquet"
    ):
        # Repartition first: parsing a line costs far more than shuffling it.
        return ensure_min_parallelism(
            stream_df, sized_like=read_table(spark, data_dir, table_name)
        )
    return stream_df


def run_batches(
    stream_df: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[DataFrame, LoadId], None],
    pace: StreamOptions,
) -> None:
    """Run a stream, calling ``write_batch`` with each micro-batch and its load ID.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Tables skip load IDs they have
    already committed, so every batch is written to each table exactly once.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, LoadId(name, batch_id))
        )
        .option("checkpointLocation", f"{database.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_updates(
    agg_df: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[DataFrame, LoadId], None],
    pace: StreamOptions,
) -> None:
    """Run a streaming aggregation with :func:`run_batches`, writing the groups updated by each micro-batch.

    Each batch is staged first, because the state must be updated exactly once regardless of how many times
    ``write_batch`` reads it, and because adaptive query execution is disabled in a stateful stream's session.
    """

    def write_staged_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with temporary_table(batch_df, database.spark) as staged_df:
            write_batch(staged_df, load_id)

    run_batches(agg_df, database, name, write_staged_batch, pace)


def deduplicate_stream(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, taking the row with the lowest ``line_no`` from the first micro-batch containing the key.

    This uses a streaming aggregation because ``dropDuplicates`` would keep an arbitrary row of that batch and shuffle
    all duplicates to one task. There is no watermark, since duplicates can arrive arbitrarily late. In a stream,
    ``current_timestamp`` is the batch timestamp, which is preserved on replay.
    """
    is_new = F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    first_df = first_per_group(
        lines_df.withColumn("_batch_time", F.current_timestamp()),
        keys,
        ["line_no"],
        is_new,
    )
    return first_df.filter("_is_new").select(lines_df.columns)
