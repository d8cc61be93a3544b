"""Test loading from files on disk, including repeated, strict and interrupted loads."""

import gzip

import pyarrow.parquet as pq
import pytest
from skyledger.plans.stages.match_steps import best_match
from skyledger.schemas import CATALOGS, STORED_TABLES
from skyledger.sources.database import Database, LoadId, TableVersion, read_table
from skyledger.sources.text_files import read_lines
from tests import odd_tables
from tests.support import (
    make_file_line_rows,
    make_df,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


def unpack_delivery(data_dir, output_dir):
    """Reconstruct the raw input files from a delivery's Parquet tables."""

    def read_parquet(name):
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()

    def encode_lines(lines):
        return "".join(
            f"{line}\n" for line in lines.sort_values("line_no").line
        ).encode()

    output_dir.mkdir()
    for name in ("source_lines", "list_lines"):
        for file_name, lines in read_parquet(name).groupby("file_name"):
            (output_dir / file_name).write_bytes(encode_lines(lines))
    (output_dir / "subjects.json").write_bytes(
        encode_lines(read_parquet("subject_lines"))
    )
    (output_dir / "classifications.json.gz").write_bytes(
        gzip.compress(encode_lines(read_parquet("classification_lines")))
    )
    for name, entries in read_parquet("catalog_entries").groupby("cat_name"):
        extract = entries[["raj2000", "dej2000", "cat_id", *CATALOGS[name]]].rename(
            columns={"raj2000": "_RAJ2000"}
        )
        extract.to_csv(output_dir / f"catalog_{name}.csv", index=False)
    return str(output_dir)


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {"a +5%.txt": [f"line {n}\r" for n in range(2000)], "b.txt": ["", "é", ""]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    assert collect_sorted_tuples(read_lines(spark, str(tmp_path), "*")) == [
        tuple(row.values()) for row in make_file_line_rows(files)
    ]
    globally_numbered_df = read_lines(spark, str(tmp_path), "*", number_through=True)
    assert collect_sorted_tuples(globally_numbered_df, "line_no", "line") == list(
        enumerate(sum(files.values(), []), 1)
    )


def test_create_tables_applies_schemas_and_preserves_existing_tables(spark, tmp_path):
    database = Database(spark, tmp_path)
    database.table("ais").append(
        make_df(spark, "ais", [{"file_id": 1}]), LoadId("by hand")
    )
    database.create_tables()
    assert {
        name: read_table(spark, database.path, name).schema for name in STORED_TABLES
    } == STORED_TABLES
    assert database.table("ais").read().count() == 1


def test_conflicting_commit_cannot_overwrite_existing_version(spark, tmp_path):
    table = Database(spark, tmp_path).table("sed")
    table.create_if_absent()
    with pytest.raises(FileExistsError):
        table._commit(TableVersion(number=1, parts=["elsewhere"]))
    assert table.version.number == 1 and table.paths() == []
