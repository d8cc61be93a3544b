"""Synthetic text generators and DataFrame helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    """Replace ``n_changes`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_changes):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect one column into a dict keyed by ``doc_id``."""
    return {
        row["doc_id"]: row[column]
        for row in df.select("doc_id", column).toArrow().to_pylist()
    }


def assert_passes_columns_through(
    transform,
    docs_df: DataFrame,
    output_cols: list[str],
    extra_cols: Iterable[str] = (),
) -> None:
    """Assert that ``transform`` overwrites its output columns, preserves all others, and handles empty input."""
    extra_cols = ["odd.name", *extra_cols]
    input_df = docs_df.selectExpr(
        "*", *(f"'before' AS `{name}`" for name in [*output_cols, *extra_cols])
    )
    result_df = transform(input_df)
    assert result_df.columns == [*docs_df.columns, *extra_cols, *output_cols]
    rows = result_df.toArrow().to_pylist()
    assert rows and all(row[name] == "before" for row in rows for name in extra_cols)
    assert all(row[name] != "before" for row in rows for name in output_cols)
    assert transform(input_df.filter("rand() > 2")).collect() == []
