"""Test incremental deliveries, mixed layouts, catalog files and lookups. All input files are synthetic."""

import math
import os

import pytest
from skyledger.plans.matching.match_tables import (
    crossmatch_ais,
    crossmatch_own_catalog,
    find_matches,
)
from skyledger.plans.reporting.lookups import lookup_source_records
from skyledger.plans.stages.match_steps import enrich_ais
from skyledger.plans.stages.storing import filter_by_key
from skyledger.sources.database import Database, read_table, read_stored_tables
from tests.support import make_df, collect_sorted_tuples, write_tables

SOURCES = [{"id": n, "designation": f"J{n}", "ra": n, "dec": 0} for n in (1, 2, 3)]


def write_delivery(delivery_dir, files):
    delivery_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (delivery_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return str(delivery_dir)


def test_skips_already_matched_sources_when_another_match_table_is_empty(
    spark, tmp_path, saved_plans
):
    data_dir = write_tables(
        tmp_path,
        sed=SOURCES,
        urat=[{"id": 1, "file_id": file_id} for file_id in (1, 1, None)],
    )
    entries = [
        {"cat_id": n, "cat_name": name, "raj2000": ra, "dej2000": 0}
        for n, (name, ra) in enumerate([("urat", 1), ("urat", 2), ("hip", 1)])
    ]
    database = Database.working_copy(spark, data_dir, ["sed", "urat"])
    matches, _ = find_matches(
        database, make_df(spark, "catalog_entries", entries), ["hip", "urat"]
    )
    assert collect_sorted_tuples(matches, "file_id", "cat_name") == [
        (1, "hip"),
        (2, "urat"),
    ]
    assert saved_plans[-1].count("LeftAnti") == 1


def test_looks_up_sources_by_name_or_id(spark, tmp_path):
    database_dir = write_tables(
        tmp_path / "database",
        sed=SOURCES,
        hip=[{"id": 5, "file_id": 1}, {"id": 6, "file_id": 3}],
        subjects=[{"id": n, "ddid": "s", "wise_id": "J1"} for n in (7, 8)],
        classifications=[{"id": 9, "ddid": "s"}, {"id": 10, "ddid": "other"}],
    )
    result_df = lookup_source_records(
        spark,
        database_dir,
        names=["J1", "J1", "j2"],
        ids=1,
        output_dir=str(tmp_path / "found"),
    )
    records = [
        ("classifications", 9),
        ("hip", 5),
        ("sed", 1),
        ("subjects", 7),
        ("subjects", 8),
    ]
    expected = [
        (*key, *record, 1)
        for key in (("id", "1"), ("name", "J1"))
        for record in records
    ]
    assert collect_sorted_tuples(result_df) == [
        *expected,
        ("name", "j2", None, None, None),
    ]
    output_tables = read_stored_tables(spark, str(tmp_path / "found"))
    assert (
        sorted(
            (name, row.id) for name, df in output_tables.items() for row in df.collect()
        )
        == records
    )
    assert collect_sorted_tuples(
        filter_by_key(spark, database_dir, names="J2", ids=spark.range(3, 9)), "id"
    ) == [(2,), (3,)]
