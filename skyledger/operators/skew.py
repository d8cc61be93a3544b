"""Broadcast and salted joins for skewed join keys.

Salts are deterministic hashes of the row's values, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from skyledger.workspace import cached, checkpoint_with_metrics

# Maximum broadcast size, checked against an estimate computed from the actual rows.
BROADCAST_BYTES = 32 << 20
# A key is hot if its row count exceeds both this minimum and this fraction of the average partition size. At most
# MAX_HOT_KEYS are salted; adaptive query execution (AQE) splits the rest, each of which has under 0.1% of the rows.
HOT_KEY_MIN_ROWS = 500
HOT_KEY_PARTITION_FRACTION = 0.5
MAX_HOT_KEYS = 1000
# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16


class LookupTable:
    """A checkpointed lookup table whose estimated size determines whether joins can broadcast it.

    ``metrics`` are additional aggregates evaluated during checkpointing; their values are stored in ``measured``.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        self.rows, self.measured = checkpoint_with_metrics(
            rows, n_bytes=F.expr(f"sum({row_size_sql(rows)})"), **metrics
        )
        self.is_small = can_broadcast(rows, self.measured["n_bytes"] or 0)

    @property
    def side(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small, otherwise sort-merge with AQE handling any skew."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` (left side) to this table, broadcasting the table if small and salting hot keys otherwise."""
        return (
            rows.join(self.side, list(on), how)
            if self.is_small
            else salted_join(rows, self.side, on, how)
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key; see :class:`LookupTable`."""
    return LookupTable(lookup_df).join(rows, on, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows once per salt.

    ``how`` must be inner or a left join type. Detecting hot keys scans ``rows``; if that is expensive, pass a
    cheaper DataFrame with the same hot keys as ``keyed_like``. Falls back to a regular join if no keys are hot.
    """
    hot_hashes = _find_hot_key_hashes(
        rows if keyed_like is None else keyed_like,
        on,
        count_nulls=how in ("left", "anti"),
    )
    if not hot_hashes:
        return rows.join(lookup_df, list(on), how)
    n_salts = _salt_count(rows, on, hot_hashes)
    return (
        _add_salt(rows, n_salts)
        .join(_replicate_per_salt(lookup_df, n_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a lookup table with few rows per key, for use in loops.

    The rows are salted, repartitioned and sorted once and stay cached until the context exits, so each join
    shuffles only the lookup table.
    """
    hot_hashes = _find_hot_key_hashes(rows, on, count_nulls=False)
    join_keys = [*on, "_salt"]
    n_salts = _salt_count(rows, on, hot_hashes)
    salted_df = (
        _add_salt(rows, n_salts)
        .repartition(get_shuffle_partitions(rows), *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(salted_df):
        yield lambda lookup_df: salted_df.join(
            _replicate_per_salt(lookup_df, n_salts).hint("merge"), join_keys
        ).drop("_salt")


def _salt_count(
    rows: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]
) -> Column:
    is_hot = (
        f"xxhash64({', '.join(on)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    return F.expr(
        f"IF({is_hot}, {SALTS_PER_PARTITION * get_shuffle_partitions(rows)}, 1)"
    )


def _add_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), n_salts))


def _replicate_per_salt(lookup_df: DataFrame, n_salts: Column) -> DataFrame:
    return lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))


def _find_hot_key_hashes(
    rows: DataFrame, on: Sequence[str], count_nulls: bool
) -> list[int]:
    """Return up to ``MAX_HOT_KEYS`` hot key hashes using a single-pass frequent-items sketch, without shuffling rows."""
    min_fraction = max(
        1 / MAX_HOT_KEYS, HOT_KEY_PARTITION_FRACTION / get_shuffle_partitions(rows)
    )
    sketch_sql = f"approx_top_k(xxhash64({', '.join(on)}), {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS}) AS top"
    sketch_df = (rows if count_nulls else rows.dropna(subset=list(on))).selectExpr(
        sketch_sql, "count(*) AS n_rows"
    )
    return sketch_df.selectExpr(
        f"filter(top, key -> key.count > greatest({min_fraction} * n_rows, {HOT_KEY_MIN_ROWS})).item"
    ).first()[0]


def can_broadcast(rows: DataFrame, n_bytes: float) -> bool:
    """Check that ``n_bytes`` is within both ``BROADCAST_BYTES`` and the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return n_bytes <= min(BROADCAST_BYTES, threshold)


def get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the DataFrame is empty."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "16L",
            *(
                _value_size_sql(f"`{field.name}`", field.dataType)
                for field in rows.schema
            ),
        ]
    )


def _value_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, NumericType):
        return "8"
    return f"16 + nvl(octet_length(string({value})), 0)"
