"""Find the maximum of a Parquet column, using footer statistics to skip row groups."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.files import Folder

log = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader can push aggregates down to footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_max_value(
    spark: SparkSession, paths: Sequence[str], schema: StructType, column: str
) -> int | None:
    """Return the maximum of an integer column, or None if it has no values. Tables that fit in one task are scanned.

    The footer maximum is only used as a filter, and the result is computed from the rows. Spark looks up column
    statistics by position, so a file with a different column order can report the wrong maximum.
    """
    df = spark.read.schema(schema).parquet(*paths)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_large = (
        sum(Folder(spark, path).n_bytes(".") for path in paths) > max_partition_bytes
    )
    footer_max = _read_footer_max(spark, paths, schema, column) if is_large else None
    max_value = (
        None
        if footer_max is None
        else _compute_max(df.filter(F.col(column) >= footer_max), column)
    )
    return _compute_max(df, column) if max_value is None else max_value


def _read_footer_max(
    spark: SparkSession, paths: Sequence[str], schema: StructType, column: str
) -> int | None:
    # Use a separate session so that these settings do not affect concurrent loads.
    session = spark.newSession()
    for key, value in _AGGREGATE_PUSHDOWN_SETTINGS.items():
        session.conf.set(key, value)
    try:
        return _compute_max(session.read.schema(schema).parquet(*paths), column)
    except (PySparkException, Py4JJavaError):
        log.warning(
            "the footers of %s do not tell the highest %s; reading all rows",
            paths[0],
            column,
        )
        return None


def _compute_max(df: DataFrame, column: str) -> int | None:
    return df.agg(F.max(column)).first()[0]
