"""Look up all stored records for sources by name or id."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.many_to_many import ManyToManyJoin
from skyledger.operators.skew import LookupTable, lookup_join
from skyledger.schemas import CATALOGS, STORED_TABLES
from skyledger.sources.database import read_table, read_stored_tables
from skyledger.sources.delivery import Delivery
from skyledger.sources.name_lists import parse_distinct_names
from skyledger.workspace import (
    checkpoint,
    new_folder_path,
    run_concurrently,
    write_and_read,
)

# A single key, an iterable of keys, or a DataFrame with the keys in its first column.
Keys = str | int | Iterable[str] | Iterable[int] | DataFrame


def build_source_keys(
    spark: SparkSession, names: Keys | None, ids: Keys | None
) -> DataFrame:
    """Return the distinct non-null names and ids as ``key_kind`` and ``key_value`` string columns."""

    def to_key_df(kind: str, keys: Keys | None) -> DataFrame:
        if not isinstance(keys, DataFrame):
            values = [keys] if keys is None or isinstance(keys, str | int) else keys
            keys = spark.createDataFrame(
                [(str(value),) for value in values if value is not None], "value string"
            )
        return keys.select(
            F.lit(kind).alias("key_kind"), keys[0].cast("string").alias("key_value")
        )

    return to_key_df("name", names).union(to_key_df("id", ids)).dropna().distinct()


def resolve_source_keys(sed: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolve keys from :func:`build_source_keys` to a source ``id`` and ``designation``, dropping unmatched keys."""
    unpivot_expr = (
        "stack(2, 'name', designation, 'id', string(id)) AS (key_kind, key_value)"
    )
    return sed.selectExpr("id", "designation", unpivot_expr).join(keys, keys.columns)


def fetch_records(
    tables: Mapping[str, DataFrame], keys: DataFrame, output_dir: str
) -> DataFrame:
    """Write each row related to ``keys`` once to ``TABLE.parquet``, and return the mapping from keys to rows.

    A key that matches no source gets one row with nulls in the other columns.
    """
    resolved = checkpoint(resolve_source_keys(tables["sed"], keys))
    sources = resolved.select("id", "designation").distinct()
    ids = LookupTable(sources.selectExpr("id AS file_id"))

    def export_rows(name: str, df: DataFrame) -> DataFrame:
        return write_and_read(
            df.select(STORED_TABLES[name].names), f"{output_dir}/{name}.parquet"
        )

    def fetch_by_source_id(name: str) -> DataFrame:
        df = tables[name].withColumn(
            "file_id", F.col("id" if name == "sed" else "file_id")
        )
        exported = export_rows(name, ids.join(df, ["file_id"], "semi"))
        return exported.selectExpr(
            f"'{name}'", "id", "id" if name == "sed" else "file_id"
        )

    def fetch_subjects_and_labels() -> DataFrame:
        names = LookupTable(
            sources.selectExpr("id AS source_id", "designation AS wise_id")
        )
        subjects = names.join(
            export_rows(
                "subjects", names.join(tables["subjects"], ["wise_id"], "semi")
            ),
            ["wise_id"],
        )
        links = checkpoint(subjects.select("ddid", "source_id").dropna().distinct())
        labels = lookup_join(
            tables["classifications"], links.select("ddid").distinct(), ["ddid"], "semi"
        )
        labels = ManyToManyJoin(
            export_rows("classifications", labels).select("ddid", "id"), links, "ddid"
        ).all_pairs()
        return subjects.selectExpr("'subjects'", "id", "source_id").union(
            labels.selectExpr("'classifications'", "id", "source_id")
        )

    steps = [
        fetch_subjects_and_labels,
        *(partial(fetch_by_source_id, name) for name in ("sed", *CATALOGS)),
    ]
    records = reduce(DataFrame.union, run_concurrently(keys.sparkSession, steps)).toDF(
        "table_name", "row_id", "source_id"
    )
    matched = lookup_join(
        records, resolved.selectExpr(*keys.columns, "id AS source_id"), ["source_id"]
    )
    unmatched_keys = keys.join(resolved, keys.columns, "anti")
    return matched.select(*keys.columns, *records.columns).unionByName(
        unmatched_keys, allowMissingColumns=True
    )


def lookup_source_records(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Keys | None = None,
    ids: Keys | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch the source rows, matches, subjects and labels of the sources given by ``names`` or ``ids``.

    If neither is given, use the names on the watch lists in ``data_dir`` and the ids referenced by ``urat``.
    """
    if names is None and ids is None:
        names = parse_distinct_names(Delivery(spark, data_dir).watch_lines())
        ids = read_table(spark, data_dir, "urat").select("file_id")
    keys = checkpoint(build_source_keys(spark, names, ids))
    return fetch_records(
        read_stored_tables(spark, data_dir),
        keys,
        output_dir or new_folder_path(spark, "records"),
    )
