"""Test finding the maximum ID of a plain Parquet table, which has no table metadata recording it."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from skyledger.sources.database import Database
from tests.support import make_arrow_table, make_df, collect_sorted_tuples


@pytest.fixture
def table_of(spark, tmp_path, settings):
    """Return a factory for a match table with one file per ID list, treated as large under the session config."""
    settings({"spark.sql.files.maxPartitionBytes": "1000"})

    def make_table(*ids_per_file, file_id=0, first_column="id", **write_options):
        (tmp_path / "ais.parquet").mkdir()
        for file_index, ids in enumerate(ids_per_file):
            arrow_table = make_arrow_table(
                "ais", [{"id": n, "file_id": file_id} for n in ids]
            )
            arrow_table = arrow_table.select(
                sorted(arrow_table.column_names, key=lambda name: name != first_column)
            )
            pq.write_table(
                arrow_table,
                tmp_path / "ais.parquet" / f"{file_index}.parquet",
                **write_options,
            )
        return Database.working_copy(spark, str(tmp_path), ["ais"]).table("ais")

    return make_table


@pytest.fixture
def rows_aggregated(spark, monkeypatch):
    """Record the input row count of each global aggregation (`DataFrame.agg`) in the test session."""
    row_counts, original_agg = [], ClassicFrame.agg

    def spy_on_agg(df, *exprs):
        if df.sparkSession is spark:
            row_counts.append(df.count())
        return original_agg(df, *exprs)

    monkeypatch.setattr(ClassicFrame, "agg", spy_on_agg)
    return row_counts


def test_last_id_is_computed_once_and_pruned_by_footer_statistics(
    spark, table_of, rows_aggregated
):
    table = table_of(range(50), [70, 900, 80], range(100, 150))
    assert table.last_id() == 900
    assert collect_sorted_tuples(
        table.append(make_df(spark, "ais", [{"file_id": 1}]).coalesce(1)), "id"
    ) == [(901,)]
    assert rows_aggregated == [1]
    assert table.last_id() == 901


@pytest.mark.parametrize(
    "files, expected",
    [
        ([[7, 7, None], [], [None], [7, 3]], 7),
        ([[-5], [None], [-9]], -5),
        ([[None], [None]], None),
        ([[], []], None),
    ],
)
def test_last_id_handles_nulls_duplicates_and_empty_files(table_of, files, expected):
    assert table_of(*files).last_id() == expected


@pytest.mark.parametrize(
    "options",
    [
        {"write_statistics": False},
        {"first_column": "file_id", "file_id": 2},
        {"first_column": "file_id", "file_id": 99},
    ],
)
def test_last_id_handles_missing_statistics_and_reordered_columns(table_of, options):
    assert table_of([1, 9], [4], **options).last_id() == 9
