r"""Parsers for the archive's fixed-width tables.

::

    \RowsRetrieved = 1                      metadata
    |         designation|  w4mpro|         names
    |                char|  double|         types
    |                    |     mag|         units
    |                null|    null|         null markers
      J010203.04+050607.8    7.236          data, aligned with the pipes
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import parse_number
from skyledger.functions.text import is_blank, strip
from skyledger.operators.ranking import top_per_group
from skyledger.operators.skew import lookup_join

HEADER_LINES = ("name", "type", "unit", "null_mark")
NUMERIC_TYPES = ("int", "double")
_HAS_BAR = "startswith(line, '|')"


def parse_fixed_width_rows(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into ``cells`` and attach its file's ``columns``. Empty cells and null markers become null.

    Each file is parsed using its own header; files without one produce no rows. If headers have already been removed,
    the input must include ``columns``. Lines where ``columns`` is null are kept with null ``cells``.
    """
    if "columns" not in lines_df.columns:
        body_df = lookup_join(lines_df, _parse_layouts(lines_df), ["file_name"]).filter(
            "line_no > header_end"
        )
        lines_df = body_df.filter(~is_blank("line")).select(
            "file_name", "line_no", "line", "columns"
        )
    cells = F.transform(
        "columns",
        lambda column: _null_if(_cut(F.col("line"), column), column["null_mark"]),
    )
    return lines_df.filter(
        r"columns IS NULL OR left(line, 1) NOT IN ('|', '\\')"
    ).withColumn("cells", cells)


def parse_fixed_width_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into ``header_end``, ``names`` and the ``columns`` metadata needed to read cells."""
    columns = F.transform("columns", lambda column: column.dropFields("name", "unit"))
    return _parse_layouts(lines_df).withColumns(
        {"names": F.col("columns.name"), "columns": columns}
    )


def select_header_candidates(lines_df: DataFrame) -> DataFrame:
    """Select a few lines per file that include its first line and its fixed-width header, wherever that starts."""
    flagged_df = lines_df.selectExpr(
        "file_name", "line_no", "line", f"{_HAS_BAR} AS has_bar"
    )
    return top_per_group(
        flagged_df, ["file_name", "has_bar"], ["line_no"], len(HEADER_LINES)
    ).drop("has_bar", "rank")


def explode_fixed_width_cells(lines_df: DataFrame) -> DataFrame:
    """Explode data lines into one row per cell, so that tables with different schemas can share a DataFrame."""
    cells_df = parse_fixed_width_rows(lines_df).selectExpr(
        "file_name", "line_no", "posexplode(arrays_zip(columns, cells)) AS (at, it)"
    )
    is_numeric = F.col("it.columns.type").isin(*NUMERIC_TYPES)
    return cells_df.withColumn(
        "cell_number", F.when(is_numeric, parse_number(F.col("it.cells")))
    ).selectExpr(
        "file_name",
        "line_no",
        "at + 1 AS column_no",
        "it.columns.name AS column_name",
        "it.columns.type AS column_type",
        "it.columns.unit AS unit",
        "it.cells AS cell",
        "cell_number",
    )


def _parse_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's last header line number and column metadata, including start positions and widths."""
    header_lines_df = top_per_group(
        lines_df.filter(_HAS_BAR), ["file_name"], ["line_no"], len(HEADER_LINES)
    )
    headers_df = header_lines_df.groupBy("file_name").agg(
        F.max("line_no").alias("header_end"),
        *(
            F.expr(f"max(IF(rank = {rank}, line, NULL)) AS {name}")
            for rank, name in enumerate(HEADER_LINES, 1)
        ),
    )
    delimiter_positions = F.expr(
        "filter(sequence(1, length(name)), at -> substr(name, at, 1) = '|')"
    )
    spans = F.expr(
        "transform(slice(bars, 2, size(bars)), (bar, i) -> struct(bars[i] + 1 AS start, bar - bars[i] - 1 AS width))"
    )

    def build_column_spec(span: Column) -> Column:
        header_cells = (_cut(F.col(name), span).alias(name) for name in HEADER_LINES)
        return F.struct(
            span["start"].alias("start"), span["width"].alias("width"), *header_cells
        )

    complete_headers_df = headers_df.filter("null_mark IS NOT NULL").withColumn(
        "bars", delimiter_positions
    )
    return complete_headers_df.select(
        "file_name",
        "header_end",
        F.transform(spans, build_column_spec).alias("columns"),
    )


def _cut(line: Column, span: Column) -> Column:
    return _null_if(strip(F.substring(line, span["start"], span["width"])), "")


def _null_if(text: Column, null_marker: Column | str) -> Column:
    return F.when(~text.eqNullSafe(null_marker), text)
