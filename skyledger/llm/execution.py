"""Execution helpers for multi-pass operators: intermediate table management and batched processing of row groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import flag_run_starts, iter_batch_slices
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.workspace import temporary_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a limit is already configured.

    Text batches would reach Spark's 64 MB default, and several copies of each batch are held off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


class ScratchSpace(ExitStack):
    """Context manager that keeps intermediate tables in shared storage until exit, so they survive executor loss.

    While it is active, Spark deletes each write's shuffle files on completion, so shuffle disk usage is bounded by
    the largest pass rather than the sum of all passes.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark

    def __enter__(self) -> ScratchSpace:
        limit_arrow_batch_size(self._spark)
        self.callback(
            self._spark.conf.set,
            _SHUFFLE_CLEANUP_CONF,
            self._spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table, truncating its lineage."""
        return self.enter_context(temporary_table(df, self._spark))

    def measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`table`, but also return the aggregate ``metric`` observed during the write."""
        observation = Observation()
        return (
            self.table(df.observe(observation, metric.alias("value"))),
            observation.get["value"],
        )


def map_work_units(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    batch_weight: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``unit`` and apply ``func`` to batches of complete units weighing about ``batch_weight`` in total.

    ``df`` must have long columns ``unit`` and ``weight``, and the caller must bound the weight of each unit. Unlike a
    grouped map, this lets NumPy process thousands of small units in one call.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_unit(batches, batch_weight):
            yield from func(table).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    partitioned_df = df.repartition(
        get_shuffle_partitions(df), "unit"
    ).sortWithinPartitions("unit", *order)
    return partitioned_df.mapInArrow(process_partition, schema)


def _rebatch_by_unit(
    batches: Iterator[pa.RecordBatch], batch_weight: int
) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        starts = np.flatnonzero(flag_run_starts(table["unit"].to_numpy()))
        *full_slices, last_slice = iter_batch_slices(
            np.add.reduceat(table["weight"].to_numpy(), starts), batch_weight
        )
        for unit_slice in full_slices:
            yield table[starts[unit_slice.start] : starts[unit_slice.stop]]
        buffered = table[starts[last_slice.start] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
