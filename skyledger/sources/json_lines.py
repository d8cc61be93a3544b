"""Strict JSON Lines parsing. If an object has duplicate keys, the last value is used.

Declare a field as VARIANT to distinguish strings from other types, or a missing key (SQL null) from an explicit
null value (variant null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from skyledger.operators.projection import with_column_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def with_document(lines: DataFrame, fields_ddl: str) -> DataFrame:
    """Add ``doc``, a struct of the declared fields, which is null unless ``line`` is exactly one valid JSON object.

    Spark's parsers ignore trailing content after the first value, so the line is wrapped in an array followed by
    a sentinel (its own hash), and is accepted only if the sentinel parses as the second element. A field of the
    wrong type is read as null. ``from_json`` cannot distinguish a type mismatch from a syntax error, so the few
    lines it flags as corrupt are revalidated without the declared fields, then parsed one nesting level at a time.
    """
    sentinel = F.xxhash64("line")

    def parse_with_sentinel(*field_defs: str) -> Column:
        wrapped = F.concat(
            F.lit('{"pair":['),
            "line",
            F.lit(',{"end mark":'),
            sentinel.cast("string"),
            F.lit("}]}"),
        )
        return F.from_json(
            wrapped,
            f"pair ARRAY<STRUCT<{', '.join(field_defs)}>>, misfit STRING",
            _STRICT_JSON_OPTIONS,
        )

    def is_valid(parsed: Column) -> Column:
        is_object = F.get(parsed["pair"], 0).isNotNull()
        parsed_sentinel = F.get(parsed["pair"], 1)["end mark"]
        return (
            parsed["misfit"].isNull()
            & is_object
            & (parsed_sentinel == sentinel.cast("string"))
        )

    sentinel_ddl = "`end mark`: STRING"
    tagged_json = rf"""regexp_replace(substr(line, instr(line, '{{')), r'"{_STRING_TAIL_PATTERN}', '"=$1')"""
    fallback = F.expr(
        _parse_tagged_sql(
            tagged_json, StructType.fromDDL(f"{fields_ddl}, {sentinel_ddl}")
        )
    )
    document = F.when(is_valid(F.col("_parsed")), F.get("_parsed.pair", 0)).when(
        F.exists(F.array(parse_with_sentinel(sentinel_ddl)), is_valid), fallback
    )
    return with_column_once(
        lines.withColumn("_parsed", parse_with_sentinel(fields_ddl, sentinel_ddl)),
        "doc",
        document,
    ).drop("_parsed")


def _parse_tagged_sql(json_sql: str, data_type: DataType) -> str:
    """Build SQL that parses a valid JSON value in which every string and key is prefixed with ``=``.

    Reading a field as STRING never causes a type mismatch: strings are decoded and other values stay JSON text.
    The prefix distinguishes the two cases.
    """
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(f"`={name}` STRING" for name in data_type.names)
        struct_args = ", ".join(
            f"'{field.name}', IF(array_contains(json_object_keys(raw), '={field.name}'),"
            f" {_parse_tagged_sql(f'member.`={field.name}`', field.dataType)}, NULL)"
            for field in data_type
        )
        struct_sql = _let(
            "member", f"from_json(raw, '{fields_ddl}')", f"named_struct({struct_args})"
        )
        value_sql = f"IF(startswith(raw, '{{'), {struct_sql}, NULL)"
    elif isinstance(data_type, ArrayType):
        array_sql = f"transform(from_json(raw, 'ARRAY<STRING>'), element -> {_parse_tagged_sql('element', data_type.elementType)})"
        value_sql = f"IF(startswith(raw, '['), {array_sql}, NULL)"
    elif isinstance(data_type, VariantType):
        value_sql = "IF(startswith(raw, '='), CAST(substr(raw, 2) AS VARIANT), parse_json(nvl2(raw, '0', 'null')))"
    else:
        value_sql = rf"""IF(startswith(raw, '='), substr(raw, 2), regexp_replace(raw, r'"={_STRING_TAIL_PATTERN}', '"$1'))"""
    return _let("raw", json_sql, value_sql)


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def string_or_null(value: Column) -> Column:
    """Return the decoded text of a variant that holds a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def value_text(value: Column, line: Column, *path: str | Column) -> Column:
    """Convert a variant to text: strings are decoded, nulls stay null, and other values become compact JSON.

    That JSON is extracted from the raw line by a ``path`` of keys and array indices, because variants sort keys.
    """
    raw_json = line
    for segment in path:
        if isinstance(segment, str):
            raw_json = F.from_json(raw_json, f"`{segment}` STRING")[segment]
        else:
            raw_json = F.get(F.from_json(raw_json, "ARRAY<STRING>"), segment)
    return F.when(
        value.isNotNull() & ~F.is_variant_null(value),
        F.coalesce(string_or_null(value), raw_json),
    )
