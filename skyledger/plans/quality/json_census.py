"""Profile the keys and value types in the JSON exports to detect schema drift and fields that are never loaded.

Documents share a small number of shapes, so values are masked first and lines are grouped by shape. Only the
distinct shapes are traversed in Python, in Arrow batches and with no limit on nesting depth.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.projection import ensure_min_parallelism
from skyledger.sources.delivery import Delivery

_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN_PATTERN = re.compile(
    rf'(?P<key>"{_STRING_BODY_PATTERN}")[ \t\n\r]*+:|(?P<string>"{_STRING_BODY_PATTERN}")|(?P<number>{_NUMBER_PATTERN})|(?P<boolean>true|false)'
    r"|(?P<null>null)|(?P<object>\{)|(?P<array>\[)|(?P<close>[]}])|(?P<comma>,)|(?P<error>[^ \t\n\r])"
)
_VALUE_TYPES = {"string", "number", "boolean", "null", "object", "array"}
_PATHS_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "path": pa.string(),
        "json_type": pa.string(),
        "n_in_line": pa.int64(),
    }
)


def document_shape(line: Column | str) -> Column:
    """Replace a JSON line's string values with empty strings and its numbers with zero. Invalid JSON stays invalid."""
    masked = F.regexp_replace(
        line, rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")', "$1$2$3"
    )
    return F.regexp_replace(
        masked,
        rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}")*+){_NUMBER_PATTERN}',
        "$1 0 ",
    )


def paths_in(line: str) -> list[tuple[str, str, int]]:
    """Return ``(path, JSON type, count)`` tuples for a line, or an empty list if it is not one valid JSON object."""
    counts = Counter()
    stack = list(_parse_structure(line).items())
    while stack:
        path, (json_type, children) = stack.pop()
        counts[path, json_type] += 1
        if json_type == "object":
            stack.extend((f"{path}.{key}", member) for key, member in children.items())
        else:
            stack.extend((f"{path}[]", element) for element in children.values())
    # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
    return [
        (path.encode(errors="replace").decode(), json_type, count)
        for (path, json_type), count in counts.items()
    ]


def _parse_structure(line: str) -> dict:
    """Parse a JSON object into ``{key: (type, children)}`` without recursion. Return ``{}`` for invalid input."""
    root = {}
    stack = [("root", root)]
    key = "root"
    expected = {"object"}
    for token in _TOKEN_PATTERN.finditer(line):
        token_type, (parent_type, members) = token.lastgroup, stack[-1]
        if (
            token_type not in expected
            or token_type == "close"
            and (token[0] == "}") != (parent_type == "object")
        ):
            return {}
        if token_type in _VALUE_TYPES:
            members[len(members) if parent_type == "array" else key] = node = (
                token_type,
                {},
            )
        if token_type == "key":
            key = json.loads(token["key"])
            expected = _VALUE_TYPES
        elif token_type == "comma":
            expected = {"key"} if parent_type == "object" else _VALUE_TYPES
        elif token_type in ("object", "array"):
            stack.append(node)
            expected = {"close"} | ({"key"} if token_type == "object" else _VALUE_TYPES)
        else:
            if token_type == "close":
                stack.pop()
            expected = {"comma", "close"} if len(stack) > 1 else set()
    return {} if expected else root["root"][1]


def _extract_path_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path_rows = [
            (row, *path)
            for row, shape in enumerate(batch["shape"].to_pylist())
            for path in paths_in(shape)
        ]
        if path_rows:
            paths = pa.record_batch(list(zip(*path_rows)), _PATHS_SCHEMA)
            totals = batch.drop_columns("shape").take(paths["row"])
            paths = paths.drop_columns("row")
            yield pa.record_batch(
                [*totals.columns, *paths.columns],
                [*totals.schema.names, *paths.schema.names],
            )


def count_paths(lines: DataFrame) -> DataFrame:
    """Return the value count, line count and first line number for each ``table_name``, path and JSON type."""
    shapes = lines.groupBy("table_name", document_shape("line").alias("shape")).agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
    schema = "table_name string, n_lines long, first_line_no long, path string, json_type string, n_in_line long"
    return (
        shapes.mapInArrow(_extract_path_batches, schema)
        .groupBy("table_name", "path", "json_type")
        .agg(
            F.expr("sum(n_in_line * n_lines) AS n_values"),
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_no").alias("first_line_no"),
        )
    )


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every key path and value type that occurs in the two JSON exports."""
    delivery = Delivery(spark, data_dir)
    subjects = delivery.lines("subject_lines").selectExpr(
        "'subject_lines' AS table_name", "line_no", "line"
    )
    classifications = delivery.lines("classification_lines").selectExpr(
        "'classification_lines'", "line_no", "line"
    )
    return count_paths(ensure_min_parallelism(subjects.union(classifications)))
