"""Populate and refresh the five standard match tables and those for custom catalogues.

Matching is incremental: existing matches are skipped, and unmatched sources are not stored, so a later run with
a newer extract retries them. Every job in this module is therefore safe to interrupt and rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cones import count_within, nearest_within
from skyledger.operators.skew import lookup_join
from skyledger.operators.sky_grid import as_targets
from skyledger.plans.matching.counterparts import (
    MATCH_RADIUS_ARCSEC,
    as_matches,
    find_counterparts,
    entries_as_targets,
    sources_as_probes,
    clean_measurement_columns,
)
from skyledger.schemas import CATALOGS, TABLES, get_measurement_columns
from skyledger.sources.catalog_files import CustomCatalog
from skyledger.sources.database import Database, has_table
from skyledger.sources.delivery import Delivery
from skyledger.workspace import checkpoint, run_concurrently, stage


def find_unmatched_sources(sed_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return the sources that have no row in the match table."""
    return sed_df.join(matches_df.selectExpr("file_id AS id").distinct(), "id", "anti")


def build_match_rows(
    sed_df: DataFrame,
    entries_df: DataFrame,
    catalog: str,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Build one catalogue's match table rows for the given sources, without assigning row IDs."""
    matches_df = find_counterparts(
        sed_df,
        entries_df.filter(F.col("cat_name") == catalog),
        radius_arcsec,
        of_entry=CATALOGS[catalog],
    )
    return matches_df.select("file_id", "cat_id", *clean_measurement_columns(catalog))


def match_catalog(
    database: Database,
    entries_df: DataFrame,
    catalog: str,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Append counterparts of previously unmatched sources to a catalogue's match table and return the new rows."""
    table = database.table(catalog)
    return table.append(
        build_match_rows(
            find_unmatched_sources(database.table("sed").read(), table.read()),
            entries_df,
            catalog,
            radius_arcsec,
        )
    )


def match_custom_catalog(
    database: Database,
    lines_df: DataFrame,
    catalog: CustomCatalog,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Like :func:`match_catalog`, for a custom catalogue's lines. Ties go to the first line. Return the full table."""
    if catalog.table in TABLES:
        raise ValueError(
            f"{catalog.table} is a standard table; choose another name for the matches"
        )
    targets_df = stage(
        as_targets(catalog.entries(lines_df), "place", "ra", "dec", "stored")
    )
    output_cols = "target_id.*", "stored.*"
    table = database.table(
        catalog.table,
        targets_df.selectExpr(
            "0L AS id", "0L AS file_id", *output_cols
        ).schema.toNullable(),
    )
    if table.version.number and database.table(catalog.table).schema != table.schema:
        raise ValueError(f"the table {catalog.table} exists with other columns")
    probes_df = sources_as_probes(
        find_unmatched_sources(database.table("sed").read(), table.read())
    )
    table.append(
        nearest_within(probes_df, targets_df, radius_arcsec).selectExpr(
            "probe_id AS file_id", *output_cols
        )
    )
    return table.read()


def find_matches(
    database: Database,
    entries_df: DataFrame,
    catalogs: Sequence[str],
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> tuple[DataFrame, DataFrame]:
    """Search several catalogues at once and return the new matches and the outcome per source and catalogue."""
    sed_df = database.table("sed").read()
    existing_df = reduce(
        DataFrame.union,
        (
            database.table(name).read().select("file_id", F.lit(name).alias("cat_name"))
            for name in catalogs
        ),
    ).distinct()
    fully_matched_df = (
        existing_df.groupBy(F.col("file_id").alias("id"))
        .count()
        .filter(f"count = {len(catalogs)}")
    )
    # The search reads its probes repeatedly, so skip the anti join if any table is empty: no source is fully matched.
    any_empty = not all(database.table(name).paths() for name in catalogs)
    nearest_df = count_within(
        sources_as_probes(
            sed_df if any_empty else sed_df.join(fully_matched_df, "id", "anti")
        ),
        entries_as_targets(
            entries_df.filter(F.col("cat_name").isin(*catalogs)),
            *get_measurement_columns(*catalogs),
        ),
        radius_arcsec,
        per=["cat_name"],
    )
    matches_df = checkpoint(
        as_matches(nearest_df).join(existing_df, existing_df.columns, "anti")
    )

    all_matches_df = matches_df.selectExpr(
        "file_id", "cat_name", "'matched' AS outcome", "n_within", "cat_id"
    ).unionByName(
        existing_df.selectExpr("*", "'already_resolved' AS outcome"),
        allowMissingColumns=True,
    )
    all_keys_df = sed_df.select(
        F.col("id").alias("file_id"), F.explode(F.lit(list(catalogs))).alias("cat_name")
    )
    outcomes_df = all_keys_df.join(
        all_matches_df, all_keys_df.columns, "left"
    ).selectExpr(
        *all_keys_df.columns,
        "coalesce(outcome, 'not_found') AS outcome",
        "nvl2(outcome, n_within, 0) AS n_matches",
        "cat_id",
    )
    return matches_df, outcomes_df


def match_catalogs(
    database: Database,
    entries_df: DataFrame,
    catalogs: Sequence[str],
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Like :func:`match_catalog`, for several catalogues at once. Return the outcome per source and catalogue."""
    matches_df, outcomes_df = find_matches(
        database, entries_df, catalogs, radius_arcsec
    )

    def append_matches(catalog: str) -> None:
        catalog_matches_df = matches_df.filter(F.col("cat_name") == catalog)
        database.table(catalog).append(
            catalog_matches_df.select(
                "file_id", "cat_id", *clean_measurement_columns(catalog)
            )
        )

    run_concurrently(
        database.spark, [partial(append_matches, catalog) for catalog in catalogs]
    )
    return outcomes_df


def refresh_matches(
    database: Database,
    entries_df: DataFrame,
    catalog: str,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Write a new version of a match table from the current entries and return each existing row's ``action``.

    A row is deleted if its source is missing (``orphan``), a row with a lower ID has the same source
    (``duplicate``), or no entry matches any more (``lost``). The rest are ``refreshed`` and keep their IDs.
    """
    table = database.table(catalog)
    existing_df = table.read().select("id", "file_id")
    first_ids_df = (
        existing_df.groupBy("file_id").agg(F.min("id")).toDF("id", "first_id")
    )
    sources_df = checkpoint(
        database.table("sed").read().select("id", "ra", "dec").join(first_ids_df, "id")
    )
    catalog_entries_df = entries_df.filter(F.col("cat_name") == catalog)
    current_matches_df = find_counterparts(
        sources_df,
        catalog_entries_df,
        radius_arcsec,
        of_source=["first_id"],
        of_entry=CATALOGS[catalog],
    )
    action = F.expr("""CASE
        WHEN first_id IS NULL THEN 'orphan' WHEN id > first_id THEN 'duplicate' WHEN cat_id IS NULL THEN 'lost'
        ELSE 'refreshed'
    END AS action""")
    actions_df = checkpoint(
        lookup_join(
            existing_df,
            sources_df.selectExpr("id AS file_id", "first_id"),
            ["file_id"],
            "left",
        )
        .join(
            current_matches_df.selectExpr(
                "first_id AS id", "cat_id", *CATALOGS[catalog]
            ),
            "id",
            "left",
        )
        .select("id", "file_id", action, "cat_id", *clean_measurement_columns(catalog))
    )
    table.replace(actions_df.filter("action = 'refreshed'").drop("action"))
    return actions_df


def _crossmatch(
    spark: SparkSession,
    data_dir: str,
    catalog: str,
    database_dir: str | None,
    radius_arcsec: float,
) -> DataFrame:
    """Cross-match the stored sources against one catalogue, resuming from any existing matches."""
    database = Database.working_copy(
        spark, data_dir, ["sed"], database_dir, if_present=[catalog]
    )
    return match_catalog(
        database,
        Delivery(spark, data_dir).catalog_entries(catalog),
        catalog,
        radius_arcsec,
    )


def crossmatch_hip(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Store parallax, proper motion and magnitude for the sources that are bright stars."""
    return _crossmatch(spark, data_dir, "hip", database_dir, radius_arcsec)


def crossmatch_urat_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Store proper motion and optical magnitudes for previously unmatched sources and return the new rows."""
    return _crossmatch(spark, data_dir, "urat", database_dir, radius_arcsec)


def crossmatch_ais(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Store the sources' far and near ultraviolet magnitudes."""
    return _crossmatch(spark, data_dir, "ais", database_dir, radius_arcsec)


def crossmatch_hip_main(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Store the sources' blue and visual magnitudes."""
    return _crossmatch(spark, data_dir, "hip_main", database_dir, radius_arcsec)


def crossmatch_iphas(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Store red, near-infrared and H-alpha magnitudes for the sources in the galactic plane."""
    return _crossmatch(spark, data_dir, "iphas", database_dir, radius_arcsec)


def crossmatch_own_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: CustomCatalog = CustomCatalog(),
    catalog_dir: str | None = None,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Cross-match the stored sources against a custom catalogue in ``catalog_dir``, writing to a separate table."""
    table_exists = has_table(spark, data_dir, catalog.table)
    database = Database.working_copy(
        spark,
        data_dir,
        ["sed", catalog.table] if table_exists else ["sed"],
        database_dir,
    )
    lines_df = Delivery(spark, catalog_dir or data_dir).list_lines(catalog.files)
    return match_custom_catalog(database, lines_df, catalog, radius_arcsec)


def crossmatch_all_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Cross-match all five catalogues and write the outcome per source and catalogue to ``match_outcomes``."""
    database = Database.working_copy(
        spark, data_dir, ["sed"], database_dir, if_present=CATALOGS
    )
    outcomes_df = match_catalogs(
        database,
        Delivery(spark, data_dir).catalog_entries(*CATALOGS),
        list(CATALOGS),
        radius_arcsec,
    )
    return database.table("match_outcomes", outcomes_df.schema).replace(outcomes_df)


def refresh_stale_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str = "urat",
    database_dir: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Refresh stored matches against a catalogue's current release, deleting those that are no longer valid."""
    database = Database.working_copy(spark, data_dir, ["sed", catalog], database_dir)
    return refresh_matches(
        database,
        Delivery(spark, data_dir).catalog_entries(catalog),
        catalog,
        radius_arcsec,
    )
