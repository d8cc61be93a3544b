"""Readers for text tables where each file has its own header and layout.

A single ``spark.read.csv`` would map the columns of every file by position, regardless of its header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import (
    csv_cells,
    is_blank,
    matches_glob,
    spaced_cells,
    tab_cells,
)
from skyledger.operators.projection import ensure_min_parallelism
from skyledger.operators.ranking import first_per_group
from skyledger.operators.skew import lookup_join
from skyledger.sources.fixed_width import (
    parse_fixed_width_headers,
    parse_fixed_width_rows,
    select_header_candidates,
)
from skyledger.workspace import checkpoint

# One layout for all files, or one per file name glob. Inferred from the first line if ``auto`` or if no glob matches.
Layouts = str | Mapping[str, str]

_SPLITTERS = {"csv": csv_cells, "tab": tab_cells, "space": spaced_cells}
LAYOUTS = (*_SPLITTERS, "fixed_width")


def split_lines_by_header(
    lines: DataFrame, layouts: Layouts, bind_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return data lines with ``layout``, ``cells`` and the columns ``bind_columns`` derives from the header ``names``.

    The input is scanned twice, once for headers and once for data, regardless of the number of layouts.
    """
    layout_by_glob = dict(layouts) if isinstance(layouts, Mapping) else {"*": layouts}
    if unknown := set(layout_by_glob.values()) - {*LAYOUTS, "auto"}:
        raise ValueError(
            f"the layout must be auto or one of {', '.join(LAYOUTS)}, not {unknown.pop()}"
        )
    candidate_layouts = (layouts,) if layouts in LAYOUTS else LAYOUTS

    def split_cells(line_col: str) -> Column:
        delimited_layouts = (name for name in candidate_layouts if name in _SPLITTERS)
        return F.coalesce(
            *(
                F.when(F.col("layout") == name, _SPLITTERS[name](line_col))
                for name in delimited_layouts
            )
        )

    if candidate_layouts == ("fixed_width",):
        rows = parse_fixed_width_rows(lines).withColumns(
            {"layout": F.lit("fixed_width"), "names": F.col("columns.name")}
        )
        return bind_columns(rows).drop("columns")
    header_candidates = (
        checkpoint(select_header_candidates(lines))
        if "fixed_width" in candidate_layouts
        else lines
    )
    overrides = (
        F.when(matches_glob(F.col("file_name"), glob), name)
        for glob, name in layout_by_glob.items()
        if name != "auto"
    )
    headers = select_first_lines(header_candidates).withColumn(
        "layout", F.coalesce(*overrides, _infer_layout(F.col("header")))
    )
    headers = headers.withColumn("names", split_cells("header")).drop("header")
    if "fixed_width" not in candidate_layouts:
        return (
            select_data_lines(lines, bind_columns(headers))
            .withColumn("cells", split_cells("line"))
            .drop("header_no")
        )
    rows = parse_fixed_width_rows(
        select_data_lines(
            lines, bind_columns(_with_fixed_width_headers(headers, header_candidates))
        )
    )
    return rows.withColumn("cells", F.coalesce("cells", split_cells("line"))).drop(
        "header_no", "columns"
    )


def select_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as ``header``, with its line number as ``header_no``."""
    first_lines = first_per_group(
        lines.select("file_name", "line_no", "line"), ["file_name"], ["line_no"]
    )
    return first_lines.toDF("file_name", "header_no", "header")


def select_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after ``header_no``, joined to their file's row in ``headers``."""
    joined = lookup_join(ensure_min_parallelism(lines), headers, ["file_name"])
    return joined.filter("line_no > header_no").filter(~is_blank("line"))


def _with_fixed_width_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """For fixed-width files, use the full header instead of the first line, and drop those that have no header."""
    full_headers = parse_fixed_width_headers(lines).withColumnRenamed(
        "names", "column_names"
    )
    is_fixed = "layout = 'fixed_width'"
    return (
        headers.join(full_headers, "file_name", "left")
        .filter(f"NOT {is_fixed} OR header_end IS NOT NULL")
        .selectExpr(
            "file_name",
            f"IF({is_fixed}, header_end, header_no) AS header_no",
            "layout",
            f"IF({is_fixed}, column_names, names) AS names",
            f"IF({is_fixed}, columns, NULL) AS columns",
        )
    )


def _infer_layout(first_line: Column) -> Column:
    return (
        F.when(first_line.rlike(r"\A[\\|]"), "fixed_width")
        .when(first_line.contains(","), "csv")
        .when(first_line.contains("\t"), "tab")
        .otherwise("space")
    )
