"""Parsers for catalogue text files: CSV extracts of standard catalogues, and user-defined tables."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import (
    clean_measurement,
    missing_to_null,
    parse_number,
    parse_number_or_infinity,
)
from skyledger.operators.projection import with_column_once
from skyledger.operators.ranking import first_per_group
from skyledger.schemas import TABLES
from skyledger.sources.fixed_width import NUMERIC_TYPES
from skyledger.sources.headed_files import Layouts, split_lines_by_header

ENTRY_COLUMNS = TABLES["catalog_entries"].names
ENTRY_KEY = ["cat_id", "cat_name"]
_NUMERIC_COLUMNS = [name for name in ENTRY_COLUMNS if name not in ENTRY_KEY]


@dataclass(frozen=True)
class CustomCatalog:
    """A user-defined catalogue: its match ``table``, input ``files``, coordinate columns in degrees, and the numeric
    (``numbers``) and string (``texts``) columns to store. Column names must match the file headers.
    """

    table: str = "extract"
    files: str = "extract_*"
    layout: Layouts = "fixed_width"
    ra: str = "ra"
    dec: str = "dec"
    numbers: tuple[str, ...] = ("w4mpro", "w4sigmpro", "w4nm")
    texts: tuple[str, ...] = ("remark",)

    def entries(self, lines_df: DataFrame) -> DataFrame:
        """Parse each data line into ``place`` (file and line number), ``ra``, ``dec`` and a ``stored`` value struct.

        Columns missing from a file are null, as are numbers in fixed-width columns with a non-numeric type.
        """
        input_cols = [self.ra, self.dec, *self.numbers, *self.texts]
        n_numeric = len(input_cols) - len(self.texts)

        def resolve_columns(headers_df: DataFrame) -> DataFrame:
            def find_position(name: Column, index: Column) -> Column:
                position = F.array_position("names", name).cast("int") - 1
                if "columns" not in headers_df.columns:
                    return position
                allows_numeric = F.isnull("columns") | F.get(
                    "columns.type", position
                ).isin(*NUMERIC_TYPES)
                return F.when((index >= n_numeric) | allows_numeric, position)

            return headers_df.withColumn(
                "places", F.transform(F.lit(input_cols), find_position)
            ).drop("names")

        cells = [
            F.expr(f"nullif(get(cells, places[{index}]), '')")
            for index in range(len(input_cols))
        ]
        ra, dec, *numbers = map(parse_number, cells[:n_numeric])
        values = zip(
            [*map(clean_measurement, numbers), *cells[n_numeric:]], input_cols[2:]
        )
        exprs = (
            F.struct("file_name", "line_no"),
            ra,
            dec,
            F.struct(*(value.alias(name) for value, name in values)),
        )
        return (
            split_lines_by_header(lines_df, self.layout, resolve_columns)
            .select(*exprs)
            .toDF("place", "ra", "dec", "stored")
        )


def parse_extracts(lines_df: DataFrame, name_pattern: str) -> DataFrame:
    """Parse CSV extracts into ``file_name``, ``line_no``, ``line``, entry columns, ``reason`` and ``field``.

    ``name_pattern`` is the file glob, with ``{name}`` as a placeholder for the catalogue name (percent-encoded if
    needed). Header matching ignores case and the leading ``_`` that archives add, as in ``_RAJ2000``. Headers must
    include ``cat_id``. Missing columns are null, and columns outside the table schema are ignored.
    """
    input_cols = F.lit(["cat_id", *_NUMERIC_COLUMNS])

    def resolve_columns(headers_df: DataFrame) -> DataFrame:
        normalized_names = F.transform(
            "names", lambda name: F.lower(F.ltrim(name, F.lit("_")))
        )
        return (
            headers_df.withColumn("names", normalized_names)
            .withColumns(
                {
                    "header_ok": F.expr(
                        "array_contains(names, 'cat_id') AND size(array_distinct(names)) = size(names)"
                    ),
                    "width": F.size("names"),
                    "places": F.transform(
                        input_cols,
                        lambda name: F.array_position("names", name).cast("int") - 1,
                    ),
                }
            )
            .drop("names")
        )

    raw_values = F.transform(
        "places", lambda position: missing_to_null(F.get("cells", position))
    )
    parsed_df = (
        split_lines_by_header(lines_df, "csv", resolve_columns)
        .withColumn("texts", raw_values)
        .withColumns(
            {
                "cat_id": F.when(
                    F.col("texts")[0].rlike(r"\A[+-]?[0-9]++\z"),
                    F.col("texts")[0].try_cast("long"),
                ),
                "numbers": F.transform("texts", parse_number_or_infinity),
            }
        )
    )
    invalid_indices = F.expr(
        "transform(texts, (text, i) -> IF(text IS NOT NULL AND numbers[i] IS NULL, i, NULL))"
    )
    validated_df = with_column_once(
        parsed_df, "field", F.get(input_cols, F.array_min(invalid_indices))
    )
    reason = F.expr("""CASE
        WHEN header_ok IS NOT TRUE THEN 'bad_header'
        WHEN cells IS NULL OR size(cells) != width THEN 'cell_count'
        WHEN cat_id IS NULL THEN 'bad_id'
        WHEN field IS NOT NULL THEN 'bad_number'
    END""")
    name_regex = (
        re.escape(name_pattern)
        .replace(r"\*", ".*")
        .replace(r"\?", ".")
        .replace(r"\{name\}", "(.*)")
    )
    encoded_name = F.regexp_extract("file_name", rf"\A{name_regex}\z", 1)
    return validated_df.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        "line",
        "cat_id",
        F.coalesce(
            F.try_url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))),
            encoded_name,
        ).alias("cat_name"),
        *(
            F.col("numbers")[index].alias(column)
            for index, column in enumerate(_NUMERIC_COLUMNS, 1)
        ),
        "reason",
        F.expr("IF(reason = 'bad_number', field, NULL) AS field"),
    )


def deduplicate_valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return valid entries, keeping the first per catalogue and id, ordered by file name and line number."""
    valid_df = parsed_df.filter("reason IS NULL").select(
        *ENTRY_COLUMNS, "file_name", "line_no"
    )
    return first_per_group(valid_df, ENTRY_KEY, ["file_name", "line_no"]).select(
        ENTRY_COLUMNS
    )
