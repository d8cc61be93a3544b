"""Readers for a delivery: the source files, name lists, JSON exports and catalogue extracts ingested by one load."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import matches_glob
from skyledger.schemas import FILE_LINES_SCHEMA, TABLES, get_measurement_columns
from skyledger.sources.catalog_files import parse_extracts, deduplicate_valid_entries
from skyledger.sources.database import LoadId, Table, has_table, read_table
from skyledger.sources.files import Folder, escape_glob
from skyledger.sources.text_files import read_lines
from skyledger.workspace import stage

log = logging.getLogger(__name__)

CATALOG_LINES = "catalog_lines"


@dataclass(frozen=True)
class FilePatterns:
    """Glob patterns for the files in a delivery."""

    sources: str = "sources_*"
    removal_lists: str = "remove_*"
    watch_lists: str = "watch_*"
    subjects: str = "subjects*.json*"
    classifications: str = "classifications*.json*"
    catalog: str = "catalog_{name}.csv*"


class Delivery:
    """An input folder in which each dataset is either raw files or a consolidated Parquet table.

    The tables are ``source_lines``, ``list_lines``, ``subject_lines``, ``classification_lines`` and
    ``catalog_entries``. If a table exists, it is read instead of the corresponding raw files.
    """

    def __init__(
        self, spark: SparkSession, path: str, patterns: FilePatterns = FilePatterns()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.patterns = patterns
        if not self.folder.exists("."):
            raise FileNotFoundError(f"there is no delivery at {self.folder.uri}")

    def lines(self, table: str, pattern: str | None = None) -> DataFrame:
        """Read ``file_name``, ``line_no`` and ``line`` from a line table, falling back to its raw files.

        JSON export lines are numbered continuously across files, so ``line_no`` reflects arrival order.
        """
        pattern = self._pattern_of(table, pattern)
        if self.folder.count(pattern):
            return self._read(table, pattern)
        log.warning("%s has no files named %s", self.folder.uri, pattern)
        return self.spark.createDataFrame([], FILE_LINES_SCHEMA).limit(0)

    def unloaded(
        self, table: str, *targets: Table, read_mode: str = ""
    ) -> Iterator[tuple[DataFrame, list[LoadId]]]:
        """Yield the lines and per-file load ids of files that are not yet committed to every target table.

        Files are grouped by the targets that still need them, with partially loaded groups first. A file is identified
        by its path, size and ``read_mode``. Modification time is ignored because copying may change it.
        """
        load_ids = self.loads(table, read_mode)
        versions = [t.version for t in targets]
        groups = defaultdict(list)
        if not load_ids:
            yield self.lines(table), []
        for name, load_id in load_ids.items():
            groups[tuple(not version.has(load_id) for version in versions)].append(name)
        for pending_flags, names in sorted(groups.items()):
            if any(pending_flags):
                df = (
                    self.lines(table)
                    if len(names) == len(load_ids)
                    else self._read(table, *map(escape_glob, names))
                )
                yield df, [load_ids[name] for name in names]

    def loads(self, table: str, read_mode: str = "") -> dict[str, LoadId]:
        """Map each input file of a line table to its load id; see :meth:`unloaded`."""
        pattern, load_ids = self._pattern_of(table), {}
        if self.folder.count(pattern):
            files_df = self.spark.read.format("binaryFile").load(
                f"{self.folder.uri}/{pattern}"
            )
            for path, length in files_df.select("path", "length").collect():
                digest = hashlib.sha256(
                    f"{path} {length} {read_mode}".encode()
                ).hexdigest()[:24]
                load_ids[path.removeprefix(f"{self.folder.uri}/")] = LoadId(digest)
        return load_ids

    def list_lines(self, pattern: str = "*") -> DataFrame:
        """Read lines from the lists and fixed-width tables whose file names match a glob."""
        return self.lines("list_lines", pattern).filter(
            matches_glob(F.col("file_name"), pattern)
        )

    def removal_lines(self) -> DataFrame:
        """Read lines from the removal lists, which contain the names to delete."""
        return self.list_lines(self.patterns.removal_lists)

    def watch_lines(self) -> DataFrame:
        """Read lines from the watch lists, which contain only names and never trigger deletes."""
        return self.list_lines(self.patterns.watch_lists)

    def catalog_entries(self, *catalogs: str) -> DataFrame:
        """Read ``cat_id``, ``cat_name``, coordinates and catalogue-specific measurements for the given catalogues."""
        columns = [
            "cat_id",
            "cat_name",
            "raj2000",
            "dej2000",
            *get_measurement_columns(*catalogs),
        ]
        if has_table(self.spark, self.folder.uri, "catalog_entries"):
            entries_df = read_table(self.spark, self.folder.uri, "catalog_entries")
            return entries_df.filter(F.col("cat_name").isin(*catalogs)).select(columns)
        lines_df = self._read(
            CATALOG_LINES,
            *(self.patterns.catalog.format(name=name) for name in catalogs),
        )
        return stage(
            deduplicate_valid_entries(
                parse_extracts(lines_df, self.patterns.catalog)
            ).select(columns)
        )

    def _pattern_of(self, table: str, pattern: str | None = None) -> str:
        if table in TABLES and self.folder.exists(f"{table}.parquet"):
            return f"{table}.parquet"
        return (
            pattern
            or {
                "source_lines": self.patterns.sources,
                "subject_lines": self.patterns.subjects,
                "classification_lines": self.patterns.classifications,
                CATALOG_LINES: self.patterns.catalog.format(name="*"),
            }[table]
        )

    def _read(self, table: str, *patterns: str) -> DataFrame:
        schema = TABLES.get(table, FILE_LINES_SCHEMA)
        is_export = "file_name" not in schema.names
        if not patterns[0].startswith(f"{table}.parquet"):
            return read_lines(
                self.spark, self.folder.uri, *patterns, number_through=is_export
            )
        lines_df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder.uri}/{pattern}" for pattern in patterns)
        )
        return lines_df.select(
            F.lit(table).alias("file_name") if is_export else "file_name",
            "line_no",
            "line",
        )
