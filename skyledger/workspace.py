"""Helpers for materializing intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skyledger.sources.files import ScratchFolder

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/skyledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    Iterative algorithms use this instead of :func:`checkpoint`: a written table has accurate size statistics,
    while a checkpoint inherits an estimate whose error compounds with every join in every iteration.
    """
    folder = _get_scratch_folder(rows.sparkSession)
    staged_df = write_and_read(rows, folder.uri)
    folder.delete_at_exit()
    return staged_df


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    return _save_with_metrics(checkpoint, rows, metrics)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute aggregate metrics in the same pass."""
    return _save_with_metrics(stage, rows, metrics)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get


def write_and_read(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Write ``rows`` to the shared folder, yield them as read by the ``reader`` session, and delete them on exit."""
    folder = _get_scratch_folder(reader)
    try:
        yield write_and_read(rows, folder.uri, reader)
    finally:
        folder.delete()


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, f"{get_shared_folder(spark)}/skyledger")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly; otherwise concurrent stages would each compute the same partitions.
    """
    try:
        rows.persist().select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
