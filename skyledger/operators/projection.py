"""Helpers for evaluating expensive per-row expressions once and in parallel across all cores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown through a projection inlines the expression wherever the filter references it, which can
    parse the same line a dozen times. Spark does not push the filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    Spark fuses a chain of joins into one Java method, and the JVM does not JIT-compile methods over 8,000 bytes:
    it interprets them, about fifty times slower. A no-op ``coalesce`` splits the chain because Spark never fuses it.
    """
    return df.coalesce(2**31 - 1)


def ensure_min_parallelism(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores; return larger scans unchanged.

    A stream has no known size, so it is repartitioned only if ``sized_like`` is a small batch DataFrame.
    """
    scan = df if sized_like is None else sized_like
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if scan.isStreaming or scan.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores)
    )
