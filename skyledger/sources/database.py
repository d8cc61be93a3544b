"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark writes each batch to a new directory. The rows become visible only once a small manifest listing the
table's data directories is committed::

    sed/rows-3f2a.../part-*.parquet
    sed/_versions/2.json      {"parts": ["rows-3f2a..."], "last_id": 9449, "loads": {...}, "schema": {...}}

Files are never overwritten or deleted, which gives readers snapshot isolation. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import (
    CATALOGS,
    INPUT_TABLES,
    REJECTED_LINES_SCHEMA,
    STORED_TABLES,
    TABLES,
)
from skyledger.sources.files import Folder, escape_glob
from skyledger.sources.footers import read_max_value
from skyledger.workspace import new_folder_path


class LoadId(NamedTuple):
    """Idempotency key that stops a restarted job repeating a write: an input file, or a stream and batch number."""

    origin: str
    sequence: int = 0


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """Table snapshot metadata: data directories, id high-water mark, latest load per origin, and schema.

    Directories and loads are listed in commit order.
    """

    number: int = 0
    parts: list[str] = dataclasses.field(default_factory=list)
    last_id: int | None = None
    loads: dict[str, int] = dataclasses.field(default_factory=dict)
    schema: dict | None = None

    def has(self, load: LoadId) -> bool:
        """Return whether the load is committed as of this version."""
        return self.loads.get(load.origin, -1) >= load.sequence


class Table:
    """A versioned Parquet table. If ``schema`` is omitted, the table must exist and its stored schema is used."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        if schema is None and not self.version.number:
            raise FileNotFoundError(f"there is no table at {self.folder.uri}")
        self.schema = schema or StructType.fromJson(self.version.schema)
        self._highest_id_by_version: dict[int, int | None] = {}

    @property
    def version(self) -> TableVersion:
        """The latest version, or version 0 if the table does not exist."""
        number = self.folder.count("_versions/*.json")
        return (
            TableVersion(
                **json.loads(self.folder.read_text(f"_versions/{number}.json"))
            )
            if number
            else TableVersion()
        )

    def has(self, *loads: LoadId) -> bool:
        """Return whether all the given loads are already committed."""
        return all(map(self.version.has, loads))

    def create_if_absent(
        self, parts: Sequence[str] = (), source_version: TableVersion = TableVersion()
    ) -> None:
        """Create the table if it does not exist, either empty or referencing existing Parquet ``parts`` in place.

        The table inherits the id high-water mark and committed loads of ``source_version``.
        """
        if not self.version.number:
            self._commit(
                TableVersion(
                    1, list(parts), source_version.last_id, source_version.loads
                )
            )

    def last_id(self) -> int | None:
        """Return the highest id ever assigned. The manifest tracks it because deletes can lower ``max(id)``."""
        version = self.version
        if version.last_id is not None or not version.parts:
            return version.last_id
        if version.number not in self._highest_id_by_version:
            self._highest_id_by_version[version.number] = read_max_value(
                self.spark, self.paths(), self.schema, "id"
            )
        return self._highest_id_by_version[version.number]

    def paths(self) -> list[str]:
        """Return the Parquet directories of the latest version."""
        return [
            part if ":" in part else f"{self.folder.uri}/{part}"
            for part in self.version.parts
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later writes do not affect the returned DataFrame."""
        paths = self.paths()
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self.spark.createDataFrame([], self.schema).limit(0)

    def append(self, df: DataFrame, *loads: LoadId) -> DataFrame:
        """Append ``df`` unless its ``loads`` are already committed, and return the new rows read back from storage.

        If the table has an ``id`` column, missing ids are generated. Columns outside the table schema are kept in
        the data files and the returned DataFrame as an audit record of the write.
        """
        return self._write(df, loads, n_kept=None)

    def replace(self, df: DataFrame, *loads: LoadId) -> DataFrame:
        """Like :meth:`append`, but the new version contains only the rows of ``df``. Ids are never reused."""
        return self._write(df, loads, n_kept=0)

    def merge_newest(
        self, apply_layout: Callable[[DataFrame, bool], DataFrame]
    ) -> None:
        """Compact the newest half of the directories into one, adding earlier ones no larger than the running total.

        ``apply_layout`` receives the rows to compact and a flag indicating whether they make up the whole table.
        """
        paths = self.paths()
        sizes = [Folder(self.spark, path).n_bytes(".") for path in paths]
        n_kept = (len(paths) - 1) // 2
        while n_kept and sizes[n_kept - 1] <= sum(sizes[n_kept:]):
            n_kept -= 1
        self._write(
            apply_layout(
                self.spark.read.schema(self.schema).parquet(*paths[n_kept:]), not n_kept
            ),
            (),
            n_kept,
        )

    def _write(
        self, df: DataFrame, loads: Sequence[LoadId], n_kept: int | None
    ) -> DataFrame:
        previous = self.version
        observation = Observation() if "id" in self.schema.names else None
        last_id = self.last_id() if observation else None
        if observation:
            df = with_new_ids(df, above=last_id or 0)
        if loads and all(map(previous.has, loads)):
            return df.limit(0)

        part = f"rows-{uuid.uuid4().hex}"
        path = f"{self.folder.uri}/{part}"
        (
            df.observe(observation, F.max("id").alias("id")) if observation else df
        ).write.parquet(path)
        max_ids = [last_id, observation.get["id"] if observation else None]
        new_loads = dict(loads)
        self._commit(
            TableVersion(
                number=previous.number + 1,
                parts=[*previous.parts[:n_kept], part],
                last_id=max(
                    (value for value in max_ids if value is not None), default=None
                ),
                loads={
                    origin: sequence
                    for origin, sequence in previous.loads.items()
                    if origin not in new_loads
                }
                | new_loads,
            )
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def _commit(self, version: TableVersion) -> None:
        version = dataclasses.replace(version, schema=self.schema.jsonValue())
        self.folder.publish_text(
            f"_versions/{version.number}.json", json.dumps(dataclasses.asdict(version))
        )


class Database:
    """A directory of tables. Defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_folder_path(spark, "database")

    @classmethod
    def working_copy(
        cls,
        spark: SparkSession,
        data_dir: str,
        names: Sequence[str],
        path: str | None = None,
        if_present: Iterable[str] = (),
    ) -> Database:
        """Shallow-clone the required tables ``names`` and the optional tables ``if_present`` from ``data_dir``.

        No files are copied or modified. Tables already in the target database, versioned or plain Parquet, keep
        their current state, so a job can be rerun against it.
        """
        source_db = cls(spark, data_dir)
        target_db = cls(spark, path)
        source_folder = Folder(spark, data_dir)
        target_folder = Folder(spark, target_db.path)
        for name in (*names, *if_present):
            table = source_db.table(name)
            if target_folder.exists(f"{name}.parquet"):
                target_db.table(name).create_if_absent(
                    [f"{target_folder.uri}/{name}.parquet"]
                )
            elif table.version.number:
                target_db.table(name, table.schema).create_if_absent(
                    table.paths(), table.version
                )
            elif source_folder.exists(f"{name}.parquet"):
                target_db.table(name).create_if_absent(
                    [f"{source_folder.uri}/{name}.parquet"]
                )
            elif name in names and not target_db.table(name).version.number:
                raise FileNotFoundError(
                    f"there is no table {name} in {source_folder.uri} or {target_db.path}"
                )
        return target_db

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a table by name. ``schema`` is required for a new, non-standard table."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(self.spark, f"{self.path}/{name}", schema or TABLES.get(name))

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for lines rejected during ingestion into table ``name``."""
        return self.table(f"rejected_{name}", REJECTED_LINES_SCHEMA)

    def match_table_names(self) -> list[str]:
        """List the five standard match tables and any custom tables whose first columns are ``id`` and ``file_id``."""
        stored_names = {
            path.split("/")[0]
            for path in Folder(self.spark, self.path).names("*/_versions/1.json")
        }
        custom_names = sorted(stored_names - set(TABLES))
        return [
            *CATALOGS,
            *(
                name
                for name in custom_names
                if self.table(name).schema.names[:2] == ["id", "file_id"]
            ),
        ]

    def create_tables(self) -> None:
        """Create any of the eight standard tables that do not exist yet."""
        for name in STORED_TABLES:
            self.table(name).create_if_absent()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a versioned table from ``data_dir``, falling back to plain ``NAME.parquet`` for standard tables."""
    may_be_versioned = name not in INPUT_TABLES or name == "catalog_entries"
    if (
        may_be_versioned
        and (table := Database(spark, data_dir).table(name)).version.number
    ):
        return table.read()
    df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    # Partition discovery can add columns or move them to the end.
    return df if df.columns == TABLES[name].names else df.select(TABLES[name].names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``; see :func:`read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``, either versioned or as plain Parquet."""
    folder = Folder(spark, data_dir)
    return folder.exists(f"{name}.parquet") or folder.exists(f"{name}/_versions/1.json")


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the current snapshots of the eight standard tables, using empty DataFrames for missing ones."""
    get_table = Database(spark, data_dir).table
    return {
        name: (
            read_table(spark, data_dir, name)
            if has_table(spark, data_dir, name)
            else get_table(name).read()
        )
        for name in STORED_TABLES
    }


def fingerprint_tables(*tables: DataFrame, options: object = None) -> LoadId:
    """Build a load id from the tables' input files (path, size and modification time) and the job's ``options``."""
    paths = [
        escape_glob(unquote(path)) for table in tables for path in table.inputFiles()
    ]
    digest = None
    if paths:
        files_df = tables[0].sparkSession.read.format("binaryFile").load(paths)
        digest = files_df.agg(
            F.expr("bit_xor(xxhash64(path, length, modificationTime))")
        ).first()[0]
    return LoadId(f"{digest} {options}")


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the versioned and standard tables in ``data_dir`` as temporary views and return their names."""
    folder = Folder(spark, data_dir)
    stored_names = {path.split("/")[0] for path in folder.names("*/_versions")}
    names = sorted(
        stored_names | {name for name in TABLES if folder.exists(f"{name}.parquet")}
    )
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


def with_new_ids(df: DataFrame, above: int) -> DataFrame:
    """Fill missing ids with unique values greater than ``above`` and make ``id`` the first column.

    The ids are not consecutive, which avoids a shuffle. They depend on the partitioning and are only
    stable once written, so call this as the last step before a write.
    """
    generated_id = F.monotonically_increasing_id() + (above + 1)
    id_col = F.coalesce("id", generated_id) if "id" in df.columns else generated_id
    return df.select(id_col.alias("id"), *(name for name in df.columns if name != "id"))
