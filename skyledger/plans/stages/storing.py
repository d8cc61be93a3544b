"""Standalone stages of a full load, and constraint checks for stored rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.integrity import overlong_values
from skyledger.operators.ranking import number_rows
from skyledger.plans.loading.annotation_tables import (
    load_classifications,
    load_subjects,
)
from skyledger.plans.loading.whole_database import table_counts
from skyledger.plans.matching.match_tables import match_catalogs
from skyledger.plans.reporting.lookups import (
    Keys,
    resolve_source_keys,
    build_source_keys,
)
from skyledger.schemas import CATALOGS, MAX_LENGTHS, STORED_TABLES
from skyledger.sources.database import Database, read_table, read_tables
from skyledger.sources.delivery import Delivery
from skyledger.sources.name_lists import parse_distinct_names
from skyledger.sources.source_files import parse_by_header, find_duplicate_names
from skyledger.workspace import run_concurrently


def create_tables(
    spark: SparkSession, data_dir: str, *, database_dir: str | None = None
) -> DataFrame:
    """Create a database from ``data_dir``, add missing tables as empty, and return row counts for all eight."""
    database = Database.working_copy(
        spark, data_dir, [], database_dir, if_present=STORED_TABLES
    )
    database.create_tables()
    return table_counts(database)


def append_rows(
    spark: SparkSession, data_dir: str, *, database_dir: str | None = None
) -> DataFrame:
    """Append a new export's labels to the stored classifications, and return the resulting row count."""
    database = Database.working_copy(spark, data_dir, ["classifications"], database_dir)
    load_classifications(Delivery(spark, data_dir), database)
    return table_counts(database, ["classifications"])


def ingest_annotations(
    spark: SparkSession, data_dir: str, *, database_dir: str | None = None
) -> DataFrame:
    """Load only the two JSON exports, and return the row counts of their tables."""
    delivery = Delivery(spark, data_dir)
    database = Database(spark, database_dir)
    run_concurrently(
        spark,
        [
            lambda: load_subjects(delivery, database),
            lambda: load_classifications(delivery, database),
        ],
    )
    return table_counts(database, ["subjects", "classifications"])


def crossmatch_incremental(
    spark: SparkSession, data_dir: str, *, database_dir: str | None = None
) -> DataFrame:
    """Append only the missing matches for all five catalogues, and return the row counts of their tables."""
    database = Database.working_copy(
        spark, data_dir, ["sed"], database_dir, if_present=CATALOGS
    )
    match_catalogs(
        database, Delivery(spark, data_dir).catalog_entries(*CATALOGS), list(CATALOGS)
    )
    return table_counts(database, list(CATALOGS))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to a release's new sources in designation order, starting after the highest stored id."""
    sed, survey = read_tables(spark, data_dir, "sed", "survey")
    new_sources = number_rows(
        survey.select("designation").join(sed, "designation", "anti"),
        ["designation"],
        "place",
    )
    return new_sources.select(
        (F.col("place") + sed.selectExpr("coalesce(max(id), 0)").scalar()).alias("id"),
        "designation",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate designations among a delivery's valid source lines."""
    return find_duplicate_names(
        parse_by_header(Delivery(spark, data_dir).lines("source_lines"))
    ).drop("first")


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored string values that exceed their column's maximum length."""
    return reduce(
        DataFrame.union,
        (
            overlong_values(read_table(spark, data_dir, name), MAX_LENGTHS).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in ("sed", "subjects", "classifications")
        ),
    )


def filter_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Keys | None = None,
    ids: Keys | None = None,
) -> DataFrame:
    """Return the stored sources matching ``names`` or ``ids``. If neither is given, use the removal lists."""
    if names is None and ids is None:
        names = parse_distinct_names(Delivery(spark, data_dir).removal_lines())
    sed = read_table(spark, data_dir, "sed")
    return sed.join(
        resolve_source_keys(sed, build_source_keys(spark, names, ids)), "id", "semi"
    )
