"""Streaming sink and lookup tables, laid out so that a batch's cost scales with its size rather than the table's.

Rows are sorted by ``bucket``, a hash of their key. Lookups filter on the batch's buckets, so Spark can use Parquet
statistics to skip other files and pages. Each batch adds a part directory. Compaction is size-tiered: recent parts are
merged periodically, but a large, older part is only rewritten once the newer ones have grown to the same size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import last_per_group
from skyledger.operators.skew import lookup_join
from skyledger.sources.database import Database, LoadId

N_BUCKETS = 1 << 20
# Above this many buckets, data skipping saves little, so the lookup falls back to a full table scan.
MAX_LISTED_BUCKETS = 20_000
MAX_PARTS = 32


class StreamTable:
    """A table that micro-batches append to, with optional lookups by a ``key`` column."""

    def __init__(
        self, database: Database, name: str, schema: str, key: str | None = None
    ):
        self.key = key
        self.stored = database.table(name, f"{schema}, bucket INT" if key else schema)
        self.columns = self.stored.schema.names[: -1 if key else None]

    def has(self, load_id: LoadId) -> bool:
        """Return whether this batch has already been committed."""
        return self.stored.has(load_id)

    def is_new(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self.stored.paths()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the buckets for the keys in ``near``, which may also contain other keys."""
        df = self.stored.read()
        if near is not None and not self.is_new():
            buckets = (
                near.select(self._bucket())
                .distinct()
                .limit(MAX_LISTED_BUCKETS + 1)
                .collect()
            )
            if len(buckets) <= MAX_LISTED_BUCKETS:
                df = df.filter(
                    f"bucket IN ({', '.join(str(row[0]) for row in buckets) or 'NULL'})"
                )
        return df.select(self.columns)

    def among(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of ``keys_df``, which must include the table's key."""
        if self.is_new():
            return self.read()
        return lookup_join(
            self.read(near=keys_df), keys_df.distinct(), keys_df.columns, "semi"
        ).select(self.columns)

    def append(self, df: DataFrame, load_id: LoadId) -> None:
        """Append a batch, unless it has already been committed."""
        if len(self.stored.paths()) >= MAX_PARTS:
            self.stored.merge_newest(self._merged)
        self.stored.append(self._in_order(df), load_id)

    def mirror(self, read_source: Callable[[], DataFrame], state: LoadId) -> None:
        """Overwrite the table with a snapshot of a static source, unless it already holds the version ``state``."""
        if state.origin != next(reversed(self.stored.version.loads), None):
            self.stored.replace(
                self._merged(read_source(), is_all=True),
                state._replace(sequence=self.stored.version.number),
            )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(N_BUCKETS)).alias("bucket")

    def _in_order(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df.select(self.columns)
        return df.select(*self.columns, self._bucket()).sortWithinPartitions("bucket")

    def _merged(self, df: DataFrame, is_all: bool) -> DataFrame:
        if not self.key:
            return df.hint("rebalance")
        return self._in_order(
            df.repartitionByRange(self._bucket(), F.hash(*self.columns))
        )


class UpsertTable:
    """A merge-on-read table: batches append changed rows to ``NAME_changes``, and reads take the latest per key."""

    def __init__(self, database: Database, name: str, schema: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._changes = _ChangeLogTable(
            database,
            f"{name}_changes",
            f"{schema}, batch_no BIGINT, is_deleted BOOLEAN",
            keys,
        )
        self.columns = self._changes.columns[:-2]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``among``, which must include the first key column."""
        changes_df = (
            self._changes.read() if among is None else self._changes.among(among)
        )
        if len(self._changes.stored.paths()) > 1:
            changes_df = last_per_group(changes_df, self.keys, ["batch_no"])
        return changes_df.filter("NOT is_deleted").select(self.columns)

    def upsert(
        self, df: DataFrame, load_id: LoadId, deleted_keys: DataFrame | None = None
    ) -> None:
        """Atomically upsert the rows in ``df`` and delete those matching ``deleted_keys``."""
        changes_df = df.select(*self.columns, F.lit(False).alias("is_deleted"))
        if deleted_keys is not None:
            changes_df = changes_df.unionByName(
                deleted_keys.selectExpr(*self.keys, "true AS is_deleted"),
                allowMissingColumns=True,
            )
        self._changes.append(
            changes_df.selectExpr("*", f"{load_id.sequence}L AS batch_no"), load_id
        )


class _ChangeLogTable(StreamTable):
    """A change log compacted to the latest change per key. Tombstones are kept while older parts may hold the key."""

    def __init__(self, database: Database, name: str, schema: str, keys: Sequence[str]):
        super().__init__(database, name, schema, keys[0])
        self._keys = keys

    def _merged(self, df: DataFrame, is_all: bool) -> DataFrame:
        latest_df = last_per_group(df, self._keys, ["batch_no"])
        return super()._merged(
            latest_df.filter("NOT is_deleted") if is_all else latest_df, is_all
        )
