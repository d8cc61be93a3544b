"""Per-group first/last, top-k and row numbering that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import get_max_group_size, lookup_join
from skyledger.workspace import checkpoint

# Maximum group size to process as a single window partition.
WINDOW_ROWS = 200_000
# monotonically_increasing_id stores the row counter in this many low bits and the partition ID in the upper bits.
_COUNTER_BITS = 33


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row of each group by ``order_by`` (nulls first), with any additional aggregates.

    Partial aggregation runs before the shuffle, so large groups do not cause skew.
    """
    return _select_row_per_group(F.min_by, df, keys, order_by, aggregates)


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row of each group by ``order_by``; see :func:`first_per_group`."""
    return _select_row_per_group(F.max_by, df, keys, order_by, aggregates)


def _select_row_per_group(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(row_struct, F.struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated_df.select(
        *("_row.*" if name == "_row" else name for name in aggregated_df.columns)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based rank.

    For ``k`` up to 1000, Spark limits each task's output to ``k`` rows per group before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(f"{name} <= {k}")


def number_rows(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Assign consecutive global row numbers starting at 1, ordered by a unique key.

    Rows are range-partitioned and sorted, then offset by the total row count of the preceding partitions, so
    only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.withColumn(
        name, F.expr(f"{offset_sql} + _place % {2**_COUNTER_BITS}")
    ).drop("_slice", "_place")


def number_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Assign row numbers starting at 1 within each group. Keys must not be null.

    If any group is too large for a window, rows are numbered globally and each group's offset is subtracted.
    """
    df = checkpoint(df)
    if get_max_group_size(df, keys) <= WINDOW_ROWS:
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("long"),
        )
    numbered_df = number_rows(df, [*keys, *order_by], "_number")
    offsets_df = numbered_df.groupBy(*keys).agg(F.min("_number").alias("_start"))
    return lookup_join(numbered_df, offsets_df, keys).select(
        *df.columns, F.expr("_number - _start + 1").alias(name)
    )
