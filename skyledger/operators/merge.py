"""Upsert a new release into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_by_key(
    stored: DataFrame, incoming: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning one row per key. ``key`` must be unique on each side.

    An incoming row replaces all stored values, even with nulls. ``stored_id`` is the stored row's id, ``action`` is
    ``inserted``, ``retained``, ``unchanged`` or ``updated``, and ``n_changed`` counts the columns that differ
    for keys present on both sides.
    """
    values_struct = f"struct({', '.join(value_cols)})"
    joined = stored.selectExpr(key, "id AS stored_id", f"{values_struct} AS old").join(
        incoming.selectExpr(key, f"{values_struct} AS new"), key, "full"
    )
    n_changed_sql = " + ".join(
        f"int(NOT old.{name} <=> new.{name})" for name in value_cols
    )
    return joined.selectExpr(
        "stored_id",
        key,
        "coalesce(new, old) AS merged",
        """CASE
            WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained' WHEN old = new THEN 'unchanged'
            ELSE 'updated'
        END AS action""",
        f"IF(old IS NULL OR new IS NULL, NULL, {n_changed_sql}) AS n_changed",
    ).select("stored_id", key, "merged.*", "action", "n_changed")
