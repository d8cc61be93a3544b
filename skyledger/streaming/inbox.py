"""Ingest incoming JSON export files into the tables of numbered lines that the streams read.

A text stream does not expose line numbers, but several results depend on line order. This stream therefore
only discovers new file names; their lines are then numbered in a batch read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.database import Database, LoadId, read_table
from skyledger.sources.delivery import FilePatterns
from skyledger.sources.files import Folder, escape_glob
from skyledger.sources.text_files import read_lines
from skyledger.streaming.runner import MAX_FILE_AGE, StreamOptions, run_batches

# Limits how many file names each batch collects to the driver.
FILES_PER_BATCH = 1000
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def ingest_inbox_exports(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    patterns: FilePatterns = FilePatterns(),
) -> None:
    """Append lines from new export files in ``inbox_dir`` to the two line tables in ``data_dir``."""
    _ingest_new_files(spark, inbox_dir, patterns.subjects, data_dir, "subject_lines")
    _ingest_new_files(
        spark, inbox_dir, patterns.classifications, data_dir, "classification_lines"
    )


def _ingest_new_files(
    spark: SparkSession, inbox_dir: str, pattern: str, data_dir: str, table_name: str
) -> None:
    table_dir = Folder(spark, f"{data_dir}/{table_name}.parquet")

    def process_batch(files: DataFrame, load_id: LoadId) -> None:
        partition_dir = f"batch={load_id.sequence}"
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if table_dir.exists(partition_dir):
            return
        file_names = [
            escape_glob(row.path.rsplit("/", 1)[1]) for row in files.collect()
        ]
        if not file_names:
            return
        last_line_no = 0
        if table_dir.count("batch=*"):
            last_line_no = (
                read_table(spark, data_dir, table_name).agg(F.max("line_no")).first()[0]
                or 0
            )
        lines = read_lines(spark, inbox_dir, *file_names, number_through=True)
        lines.selectExpr(f"line_no + {last_line_no} AS line_no", "line").write.parquet(
            f"{table_dir.uri}/{staging_dir}"
        )
        table_dir.publish(staging_dir, partition_dir)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    new_files = reader.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    ).load(f"{inbox_dir}/{pattern}")
    run_batches(
        new_files.select("path"),
        Database(spark, data_dir),
        f"gather_{table_name}",
        process_batch,
        StreamOptions(),
    )
