"""Read and write lists of source names, with or without a fixed-width header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip
from skyledger.sources.files import Folder
from skyledger.sources.text_files import write_files

NAMES_PER_FILE = 100_000
_DECLARED_ROWS_PATTERN = r"\A\s*\\RowsRetrieved\s*=\s*(\d{1,18})\s*\z"


def parse_listed_names(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``designation`` for each stripped line that starts with J, keeping duplicates."""
    return lines.select("file_name", strip("line").alias("designation")).filter(
        "startswith(designation, 'J')"
    )


def parse_distinct_names(lines: DataFrame) -> DataFrame:
    """Return the distinct ``designation`` values across all files."""
    return parse_listed_names(lines).select("designation").distinct()


def exclude_listed_sources(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the sources whose designation does not appear in any list."""
    return sources.join(parse_distinct_names(lines), "designation", "anti")


def parse_declared_row_counts(lines: DataFrame) -> DataFrame:
    """Return ``declared_rows`` from the first row-count line of each file, or null if it has none."""
    row_counts = lines.withColumn(
        "declared", F.regexp_extract("line", _DECLARED_ROWS_PATTERN, 1).try_cast("long")
    )
    return row_counts.groupBy("file_name").agg(
        F.expr("min_by(declared, nvl2(declared, line_no, NULL)) AS declared_rows")
    )


def write_name_lists(
    names: DataFrame, output_dir: str, names_per_file: int = NAMES_PER_FILE
) -> None:
    """Write fixed-width name lists from rows of ``list_name``, ``conditions``, ``rows_in_list`` and ``designation``.

    Each list is written to ``LIST_NAME_00000.txt``. Long lists are hash-partitioned into numbered files of about
    ``names_per_file`` names, so no task holds an entire list. Each file's header declares its own row count and
    the conditions. ``output_dir`` must be new or empty; otherwise stale lists would be applied along with these.
    """
    if Folder(names.sparkSession, output_dir).count("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    part_no = F.expr(
        f"pmod(xxhash64(designation), ceil(rows_in_list / {names_per_file})) AS part"
    )
    files = names.groupBy("list_name", "conditions", part_no).agg(
        F.expr("sort_array(collect_list(designation)) AS names"),
        F.expr("greatest(max(length(designation)), 20) AS width"),
    )
    content_sql = r"""concat_ws('\n',
        '\\fixlen = T',
        concat('\\RowsRetrieved = ', size(names)),
        concat('\\SQL = \'WHERE ', conditions, '\''),
        transform(array('designation', 'char', '', 'null'), cell -> concat('|', lpad(cell, width), '|')),
        transform(names, name -> concat(' ', lpad(name, width), ' ')),
        '') AS content"""
    write_files(
        files.selectExpr(
            "format_string('%s_%05d.txt', list_name, part) AS file_name", content_sql
        ),
        output_dir,
    )
