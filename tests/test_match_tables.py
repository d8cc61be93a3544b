"""Test persisted match tables across multiple runs."""

import pytest

from skyledger.plans.matching import match_tables
from skyledger.schemas import CATALOGS
from skyledger.sources.database import Database, read_table
from tests.support import make_df, collect_sorted_tuples, write_tables

SOURCES = [{"id": 1, "ra": 10, "dec": 0}, {"id": 2, "ra": 20, "dec": 0}]


def make_catalog_entry(cat_id, ra, offset_arcsec, fuv):
    return {
        "cat_id": cat_id,
        "cat_name": "ais",
        "raj2000": ra,
        "dej2000": offset_arcsec / 3600,
        "fuv": fuv,
    }


def test_matches_persist_until_refresh_and_unmatched_sources_are_retried(
    spark, tmp_path
):
    database = Database.working_copy(
        spark, write_tables(tmp_path, sed=SOURCES), ["sed"]
    )
    old_entries_df = make_df(
        spark,
        "catalog_entries",
        [
            make_catalog_entry(1, 10.0, 0.99, 1.0),
            make_catalog_entry(2, 20.0, 1.01, 2.0),
        ],
    )
    new_entries_df = make_df(
        spark,
        "catalog_entries",
        [make_catalog_entry(3, 10.0, 0.1, 3.0), make_catalog_entry(4, 20.0, 0.5, None)],
    )

    def read_matches(*columns):
        return collect_sorted_tuples(database.table("ais").read(), *columns)

    assert collect_sorted_tuples(
        match_tables.match_catalog(database, old_entries_df, "ais"), "file_id", "cat_id"
    ) == [(1, 1)]
    assert collect_sorted_tuples(
        match_tables.match_catalog(database, new_entries_df, "ais"), "file_id", "cat_id"
    ) == [(2, 4)]
    assert match_tables.match_catalog(database, new_entries_df, "ais").isEmpty()
    assert read_matches("file_id", "fuv") == [(1, 1.0), (2, None)]

    original_ids = read_matches("id", "file_id")
    match_tables.refresh_matches(database, new_entries_df, "ais")
    assert (
        read_matches("file_id", "fuv") == [(1, 3.0), (2, None)]
        and read_matches("id", "file_id") == original_ids
    )
    assert collect_sorted_tuples(
        match_tables.refresh_matches(database, old_entries_df, "ais"),
        "file_id",
        "action",
    ) == [(1, "refreshed"), (2, "lost")]
    assert read_matches("id", "file_id") == original_ids[:1]


def test_incremental_crossmatch_preserves_existing_rows_and_continues_id_sequence(
    spark, small_data_dir, tmp_path
):
    existing_df = read_table(spark, small_data_dir, "urat")
    added_df = match_tables.crossmatch_urat_incremental(
        spark, small_data_dir, database_dir=str(tmp_path)
    )
    assert (
        collect_sorted_tuples(added_df, "id")[0]
        > collect_sorted_tuples(existing_df, "id")[-1]
    )
    assert (
        read_table(spark, str(tmp_path), "urat")
        .exceptAll(added_df)
        .exceptAll(existing_df)
        .isEmpty()
    )
    assert (
        read_table(spark, str(tmp_path), "urat").count()
        == existing_df.count() + added_df.count()
    )


def test_rerun_after_interruption_does_not_duplicate_matches(
    spark, small_data_dir, tmp_path, stop_before_commit
):
    baseline_dir = str(tmp_path / "smooth")
    interrupted_dir = str(tmp_path / "stopped")
    match_tables.crossmatch_all_outcomes(
        spark, small_data_dir, database_dir=baseline_dir
    )
    stop_before_commit("iphas")
    with pytest.raises(InterruptedError):
        match_tables.crossmatch_all_outcomes(
            spark, small_data_dir, database_dir=interrupted_dir
        )

    outcomes_df = match_tables.crossmatch_all_outcomes(
        spark, small_data_dir, database_dir=interrupted_dir
    )
    assert set(
        collect_sorted_tuples(outcomes_df.filter("outcome = 'matched'"), "cat_name")
    ) == {("iphas",)}
    for name in CATALOGS:
        expected, actual = (
            collect_sorted_tuples(
                read_table(spark, database_dir, name), "file_id", "cat_id"
            )
            for database_dir in (baseline_dir, interrupted_dir)
        )
        assert expected == actual
