"""Read text files as rows of ``file_name``, ``line_no`` and ``line``, and write rows as named text files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import lookup_join
from skyledger.sources.files import Folder

_MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


def read_lines(
    spark: SparkSession, input_dir: str, *patterns: str, number_through: bool = False
) -> DataFrame:
    """Read the files matching the glob patterns, numbering lines from 1 per file. A CR before the LF is kept.

    File names are relative to ``input_dir``. With ``number_through``, numbering continues across files in name
    order. Large files are split across tasks, so a first pass counts the lines in each block to compute offsets.

    The text is not copied, so the files must stay in place while the result is in use. A line outside the
    originally counted blocks raises an error.
    """
    _pin_split_size(spark)
    root = Folder(spark, input_dir).uri
    relative_path = f"regexp_replace(_metadata.file_path, '^([^/]+/+){{{len(re.split('/+', root))}}}', '')"
    lines = spark.read.text(
        [f"{root}/{pattern}" for pattern in patterns], lineSep="\n"
    ).selectExpr(
        f"url_decode(replace({relative_path}, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    cumulative_window = Window.partitionBy(
        *([] if number_through else ["file_name"])
    ).orderBy("file_name", "block")
    offsets = blocks.withColumn(
        "offset",
        F.sum(F.expr("last - first + 1")).over(cumulative_window) - F.col("last"),
    )
    error_sql = "raise_error(file_name || ' or its split into blocks has changed since its lines were counted')"
    return lookup_join(lines, offsets, ["file_name", "block"], "left").selectExpr(
        "file_name",
        f"IF(place BETWEEN first AND last, place + offset, {error_sql}) AS line_no",
        "line",
    )


def _pin_split_size(spark: SparkSession) -> None:
    """Keep file splits stable. By default Spark sizes them by available cores, which change as executors are lost."""
    if spark.conf.get(_MIN_PARTITIONS, None) is None:
        spark.conf.set(_MIN_PARTITIONS, spark.sparkContext.defaultParallelism)


def write_files(files: DataFrame, output_dir: str) -> None:
    """Write one file per row of ``file_name`` and ``content``, from the executors.

    Spark's built-in writers generate their own file names, which does not suit linked pages or lists that are
    looked up by name. Each write is atomic, and task retries are idempotent.
    """
    target = Folder(files.sparkSession, output_dir)
    uri = quote(target.uri.replace("s3a://", "s3://", 1), safe=":/@")

    def write_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["file_name"])

    written_files = files.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
