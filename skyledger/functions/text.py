"""Column expressions for trimming, normalising and splitting text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\r\f\v"

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace; ``trim`` alone would leave tabs and CR."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or contains only whitespace."""
    return strip(text) == ""


def fold(text: Column | str) -> Column:
    """Normalise text for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def matches_glob(text: Column, pattern: str) -> Column:
    """Check whether text matches a glob with ``*`` and ``?``. The literal prefix filter is pushed down to the scan."""
    regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
    return text.startswith(re.split(r"[*?]", pattern)[0]) & text.rlike(
        rf"(?s)\A{regex}\z"
    )


def csv_cells(line: Column | str) -> Column:
    """Split a CSV line into unquoted, stripped fields, returning null if its quoting is malformed.

    ``from_csv`` is unsuitable here because it repairs malformed quoting and hides the original field count.
    """
    line = F.regexp_replace(line, r"\r\z", "")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )
    return F.transform(fields, strip)


def tab_cells(line: Column | str) -> Column:
    """Split a tab-delimited line into stripped fields."""
    return F.transform(F.split(line, "\t"), strip)


def spaced_cells(line: Column | str) -> Column:
    """Split a whitespace-delimited line into fields."""
    return F.split(strip(line), r"\s+")


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def utc_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ssZ`` as a timestamp, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def concat_distinct_labels(label: Column | str) -> Column:
    """Aggregate a group's distinct labels into a sorted, semicolon-separated string."""
    return F.array_join(F.sort_array(F.collect_set(label)), ";")
