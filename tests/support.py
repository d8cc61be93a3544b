"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators import many_to_many, ranking
from skyledger.schemas import TABLES


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of a standard table, filling missing columns with nulls."""
    schema = to_arrow_schema(TABLES[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }

    def convert_row(row: Mapping) -> dict:
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        return {
            key: (
                Decimal(f"{value:.7f}")
                if key in decimal_columns and value is not None
                else value
            )
            for key, value in row.items()
        }

    return pa.Table.from_pylist([convert_row(row) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of a standard table."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given standard tables to ``data_dir`` as Parquet files and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_file_line_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build one row per line of each file, with its file name and line number."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_export_line_rows(lines: Iterable[str], start: int = 1) -> list[dict]:
    """Build one row per line of an export, numbered from ``start``."""
    return [
        {"line_no": line_no, "line": line} for line_no, line in enumerate(lines, start)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on_saved_plans(
    monkeypatch: pytest.MonkeyPatch, callback: Callable[[str], None]
) -> None:
    """Call ``callback`` with the plan of every written or checkpointed DataFrame, since downstream plans omit it."""
    write = ClassicFrame.write.fget
    checkpoint = ClassicFrame.checkpoint
    monkeypatch.setattr(
        ClassicFrame,
        "write",
        property(lambda df: callback(get_executed_plan(df.alias("seen"))) or write(df)),
    )
    monkeypatch.setattr(
        ClassicFrame,
        "checkpoint",
        lambda df: callback(get_executed_plan(df)) or checkpoint(df),
    )


def spy_on_shuffles(
    monkeypatch: pytest.MonkeyPatch, callback: Callable[[int], None]
) -> None:
    """Call ``callback`` with the row count of every shuffle needed to compute each written DataFrame."""
    write = ClassicFrame.write.fget

    def walk_plan(node) -> None:
        if node.nodeName() == "Exchange":
            callback(node.metrics().apply("shuffleRecordsWritten").value())
        elif node.nodeName() == "AdaptiveSparkPlan":
            walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            walk_plan(node.plan())
        for index in range(node.children().size()):
            walk_plan(node.children().apply(index))

    def write_with_metrics(df: DataFrame):
        profiled_df = df.alias("seen")
        profiled_df.collect()
        walk_plan(profiled_df._jdf.queryExecution().executedPlan())
        return write(df)

    monkeypatch.setattr(ClassicFrame, "write", property(write_with_metrics))


def force_large_data_paths(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Lower size thresholds so small inputs use the large-data code paths, and return the matching Spark config."""
    for name, value in {
        "PAIR_BUDGET": 0,
        "SAMPLE_SHARE": 1.0,
        "PAIRS_PER_LEFT_ROW": 3,
        "PAIRS_PER_RIGHT_ROW": 1,
        "BLOCK_ROWS": 20,
    }.items():
        monkeypatch.setattr(many_to_many, name, value)
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 3)
    return {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, statement: str) -> list[dict]:
    result = connection.execute(statement)
    names = [column[0] for column in result.description]
    return [dict(zip(names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that two results are equal as multisets of rows, comparing floats within ``tolerance``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])}, expected {list(expected[0])}"
    sorted_results = (
        sorted(
            (tuple(map(_normalize_value, row.values())) for row in rows), key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row}, expected {expected_row}"


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts nulls first and NaN last. Floats are rounded, with exact values only breaking ties."""
    exact_keys = [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
    return [
        (1, round(key[1], 6)) if isinstance(key[-1], float) else key
        for key in exact_keys
    ], exact_keys


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def pairwise_separations(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return pairwise haversine separations in arcseconds between two arrays of (ra, dec) in degrees."""
    (ra_a, dec_a), (ra_b, dec_b) = (
        np.radians(first).T[:, :, None],
        np.radians(second).T[:, None, :],
    )
    haversine = (
        np.sin((dec_a - dec_b) / 2) ** 2
        + np.cos(dec_a) * np.cos(dec_b) * np.sin((ra_a - ra_b) / 2) ** 2
    )
    return np.degrees(2 * np.arcsin(np.sqrt(haversine.clip(max=1)))) * 3600


def generate_edge_case_positions(
    seed: int, per_spot: int, spread_arcsec: float = 2.0
) -> np.ndarray:
    """Generate shuffled (ra, dec) positions rounded to seven decimals.

    Covers the poles, the RA 0/360 wraparound, a dense cluster, duplicate positions and a uniform all-sky sample.
    """
    rng = np.random.default_rng(seed)

    def sample_offsets(n: int = per_spot) -> np.ndarray:
        return rng.normal(0, spread_arcsec / 3600, n)

    def sample_longitudes() -> np.ndarray:
        return rng.uniform(0, 360, per_spot)

    position_groups = [
        np.c_[sample_longitudes(), 90 - abs(sample_offsets())],
        np.c_[sample_longitudes(), abs(sample_offsets()) - 90],
        np.c_[sample_offsets() % 360, sample_offsets()],
        np.c_[120 + sample_offsets(4 * per_spot), 45 + sample_offsets(4 * per_spot)],
        np.tile([120.0, 45.0], (per_spot, 1)),
        np.c_[sample_longitudes(), np.degrees(np.arcsin(rng.uniform(-1, 1, per_spot)))],
        [(0, 90), (123, 90), (0, 0), (360, 0)],
    ]
    return rng.permutation(np.vstack(position_groups).round(7))
