"""Parse the lines of source files into typed source records and rejected lines.

The parsers return one row per data line: ``file_name``, ``line_no``, ``line``, the 19 source columns, the
rejection ``reason`` (null for valid lines) and the ``field`` that failed validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import (
    missing_to_null,
    parse_coordinate,
    parse_measurement,
)
from skyledger.functions.text import csv_cells
from skyledger.operators.projection import with_column_once
from skyledger.operators.ranking import first_per_group
from skyledger.operators.skew import lookup_join
from skyledger.schemas import (
    COORDINATES,
    MAX_LENGTHS,
    PHOTOMETRY,
    REJECTED_LINES_SCHEMA,
    SOURCE_COLUMNS,
)
from skyledger.sources.headed_files import (
    Layouts,
    select_data_lines,
    select_first_lines,
    split_lines_by_header,
)

LOAD_ORDER = ("file_name", "line_no")
# CASE branches for the structural errors that reject a line before any cell is parsed.
STRUCTURE_ERROR_CASES = "WHEN NOT header_ok THEN 'bad_header' WHEN cells IS NULL OR size(cells) != width THEN 'cell_count'"
_SOURCE_COLUMNS_SQL = f"array({', '.join(map(repr, SOURCE_COLUMNS))})"


def bind_by_header(
    lines: DataFrame, layout: Layouts = "csv", keep_names: bool = True
) -> DataFrame:
    """Split data lines into ``cells`` and add the column positions (``places``) from each file's header.

    Dropping the header ``names`` roughly halves the size of the lookup table that is joined to the lines.
    """
    drop_cols = [] if keep_names else ["names"]
    return split_lines_by_header(
        lines, layout, lambda headers: _with_binding(headers).drop(*drop_cols)
    )


def parse_by_header(
    lines: DataFrame, layout: Layouts = "csv", allow_others: bool = False
) -> DataFrame:
    """Parse files by header name. Columns may be in any order, and missing columns are null.

    Extra columns invalidate the header unless ``allow_others`` is set, which collects them in ``other_cells``.
    """
    bound_lines = bind_by_header(lines, layout, keep_names=allow_others)
    if allow_others:
        return _cast_and_validate(
            bound_lines.withColumns(
                {"header_ok": F.lit(True), "other_cells": other_cells()}
            ),
            "other_cells",
        )
    return _cast_and_validate(bound_lines, "layout")


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse CSV files in the standard column order, skipping each first line. Cell counts are not validated."""
    headers = select_first_lines(lines).select("file_name", "header_no")
    split_lines = select_data_lines(lines, headers).withColumn(
        "cells", csv_cells("line")
    )
    positions_sql = f"sequence(1, {len(SOURCE_COLUMNS)}) AS places"
    return _cast_and_validate(
        split_lines.selectExpr(
            "*", "true AS header_ok", "int(NULL) AS width", positions_sql
        )
    )


def other_cells() -> Column:
    """Return the cells not mapped to a source column, as ``name=text``. Cells past the header width have no name."""
    name_value_sql = "concat(nvl(get(names, i), ''), '=', nvl(cell, ''))"
    return F.expr(
        f"array_compact(transform(cells, (cell, i) -> IF(array_contains(places, i + 1), NULL, {name_value_sql})))"
    )


def deduplicate_by_designation(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the first valid line in load order for each designation, with ``file_name`` and ``line_no``."""
    valid_lines = parsed.filter("reason IS NULL").select(
        *SOURCE_COLUMNS, *LOAD_ORDER, *passthrough_cols
    )
    return first_per_group(valid_lines, ["designation"], LOAD_ORDER)


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed row-level validation, in the quarantine schema."""
    return parsed.filter("reason IS NOT NULL").select(REJECTED_LINES_SCHEMA.names)


def find_duplicate_names(parsed: DataFrame) -> DataFrame:
    """Return designations found on multiple valid lines, with ``n_lines`` and the location of the ``first``."""
    by_designation = parsed.filter("reason IS NULL").groupBy("designation")
    return by_designation.agg(
        F.count("*").alias("n_lines"), F.min(F.struct(*LOAD_ORDER)).alias("first")
    ).filter("n_lines > 1")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, plus valid lines that duplicate an earlier designation, as ``repeated_name``.

    When there are few duplicates, as is typical, the raw lines are never shuffled.
    """
    valid_lines = parsed.filter("reason IS NULL").select(
        "designation", *REJECTED_LINES_SCHEMA.names
    )
    duplicates = lookup_join(
        valid_lines, find_duplicate_names(parsed), ["designation"]
    ).filter(F.struct(*LOAD_ORDER) > F.col("first"))
    return select_invalid_lines(parsed).union(
        duplicates.select(REJECTED_LINES_SCHEMA.names).fillna(
            {"reason": "repeated_name"}
        )
    )


def _with_binding(headers: DataFrame) -> DataFrame:
    """From the header ``names``, add a validity flag, the width and each source column's position (0 if missing)."""
    return headers.withColumns(
        {
            "header_ok": F.expr(
                f"names IS NOT NULL AND size(array_intersect(names, {_SOURCE_COLUMNS_SQL})) = size(names)"
            ),
            "width": F.size("names"),
            "places": F.expr(
                f"transform({_SOURCE_COLUMNS_SQL}, name -> int(array_position(names, name)))"
            ),
        }
    )


def _cast_and_validate(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast and validate lines that have ``cells`` and a column mapping."""
    photometry_start = len(COORDINATES) + 1
    raw_values = F.transform(
        F.expr("transform(places, place -> get(cells, place - 1))"), missing_to_null
    )
    converted = lines.withColumn("texts", raw_values).withColumns(
        {
            "coordinates": F.transform(
                F.slice("texts", 2, len(COORDINATES)), parse_coordinate
            ),
            "photometry": F.transform(
                F.slice("texts", photometry_start + 1, len(PHOTOMETRY)),
                parse_measurement,
            ),
        }
    )
    parsed_is_null = f"get(coordinates, i - 1) IS NULL AND get(photometry, i - {photometry_start}) IS NULL"
    parse_failed = f"i > 0 AND text IS NOT NULL AND {parsed_is_null}"
    checked = converted.selectExpr(
        "*",
        f"array_min(transform(texts, (text, i) -> IF({parse_failed}, struct(places[i], i), NULL))).i AS leftmost_bad",
    )
    reason = F.expr(f"""CASE
        {STRUCTURE_ERROR_CASES}
        WHEN texts[0] IS NULL THEN 'no_name'
        WHEN length(texts[0]) > {MAX_LENGTHS["designation"]} THEN 'long_name'
        WHEN leftmost_bad IS NOT NULL THEN 'bad_number'
    END""")
    return with_column_once(checked, "reason", reason).selectExpr(
        "file_name",
        "line_no",
        "line",
        "texts[0] AS designation",
        *(f"coordinates[{index}] AS {name}" for index, name in enumerate(COORDINATES)),
        *(f"photometry[{index}] AS {name}" for index, name in enumerate(PHOTOMETRY)),
        "reason",
        f"IF(reason = 'bad_number', {_SOURCE_COLUMNS_SQL}[leftmost_bad], NULL) AS field",
        *passthrough_cols,
    )
