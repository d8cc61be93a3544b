"""Example-based and property-based tests for column expressions."""

import csv
import io
import json
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import html, numbers, sky, text
from skyledger.plans.quality.json_census import document_shape, paths_in
from skyledger.sources import exports
from skyledger.sources.json_lines import with_document

few_examples = hypothesis.settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_missing_to_null_matches_only_exact_null_markers(spark):
    null_markers = dict.fromkeys(["", "nan", "NaN", "masked", "--", "\\N"])
    assert_function_outputs(
        spark,
        numbers.missing_to_null,
        null_markers | {value: value for value in ["Masked", "NAN", "-", "null"]},
    )


def test_clean_measurement_converts_nan_to_null_and_preserves_infinity(spark):
    assert_function_outputs(
        spark,
        numbers.clean_measurement,
        {nan: None, -inf: -inf, 0.00390625: 0.0039063, -0.00390625: -0.0039063},
    )


def test_parse_measurement_accepts_only_decimal_notation(spark):
    valid_cases = {
        "1.": 1.0,
        "+.5": 0.5,
        "-1E+2": -100.0,
        "1e300": 1e300,
        "1e-999999999": 0.0,
        "0.000000049999999999999999999": 0.0,
    }
    invalid_cases = dict.fromkeys(
        ["1d", "0x1p3", "inf", "1e999", "1,5", "١", ".", "1\n", "e5"]
    )
    assert_function_outputs(
        spark, numbers.parse_measurement, valid_cases | invalid_cases
    )


@few_examples
@given(st.lists(st.decimals(-12000, 12000, places=8), min_size=30))
def test_numeric_parsers_round_half_away_from_zero(spark, values):
    rounded = [value.quantize(Decimal("1e-7"), ROUND_HALF_UP) for value in values]
    assert apply_column_function(
        spark, numbers.parse_measurement, map(str, values)
    ) == list(map(float, rounded))
    assert apply_column_function(spark, numbers.parse_coordinate, map(str, values)) == [
        value if abs(value) < 10000 else None for value in rounded
    ]


@few_examples
@given(st.lists(st.floats(), min_size=30))
def test_clean_measurement_is_idempotent(spark, values):
    cleaned_twice = apply_column_function(
        spark,
        lambda value: numbers.clean_measurement(numbers.clean_measurement(value)),
        values,
    )
    assert cleaned_twice == apply_column_function(
        spark, numbers.clean_measurement, values
    )


def test_band_low_uses_left_open_right_closed_bins(spark):
    assert_function_outputs(
        spark,
        lambda value: numbers.band_low(value, 5),
        {15.0: 10, 15.0000001: 15, 0.0: -5, -90.0: -95, None: None},
    )


@few_examples
@given(
    st.lists(st.lists(st.text('ab ,"\\\té'), min_size=2, max_size=5), min_size=20),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_cells_returns_trimmed_fields(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = buffer.getvalue().split("\n")[:-1]
    assert apply_column_function(spark, text.csv_cells, lines) == [
        [cell.strip() for cell in row] for row in rows
    ]


def test_csv_cells_rejects_malformed_quoting_and_parses_long_lines(spark):
    assert_function_outputs(
        spark,
        text.csv_cells,
        dict.fromkeys(['"open,1', 'a"b,1', '"a"b,1'])
        | {'"' + 'a""' * 50_000 + '"': ['a"' * 50_000]},
    )


def test_utc_time_validates_timestamps_and_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    invalid_timestamps = [
        "2021-02-29T00:00:00Z",
        "2021-03-01T24:00:00Z",
        "2021-03-01T00:00:60Z",
        "2021-03-01T00:00:00",
        "2021-3-1T00:00:00Z",
    ]
    assert_function_outputs(
        spark,
        text.utc_time,
        {"2020-02-29T23:59:59Z": datetime(2020, 2, 29, 23, 59, 59, tzinfo=UTC)}
        | dict.fromkeys(invalid_timestamps),
    )


def test_matches_glob_treats_only_star_and_question_mark_as_wildcards(spark):
    assert_function_outputs(
        spark,
        lambda name: text.matches_glob(name, "a_+?.*"),
        {"a_+1.txt": True, "ab+1.txt": False, "a_+12.txt": False},
    )


def test_text_cell_renders_urls_as_thumbnails_and_escapes_html_once(spark):
    assert_function_outputs(
        spark,
        html.text_cell,
        {
            ' http://x/?a&b="%s"\t': (
                '<a href="http://x/?a&amp;b=&quot;%s&quot;" target="_blank">'
                '<img width="100" src="http://x/?a&amp;b=&quot;%s&quot;"></a>'
            ),
            "HTTP://x": "HTTP://x",
            " <&amp;> ": " &lt;&amp;amp;&gt; ",
            None: "",
        },
    )


def test_parse_name_position_extracts_coordinates(spark):
    invalid_cases = dict.fromkeys(
        [
            "J240000.00+000000.0",
            "J000000.00+900000.0",
            "J006000.00+000000.0",
            "J060000.00-003000.0\n",
        ]
    )
    assert_function_outputs(
        spark,
        lambda _: sky.parse_name_position("value"),
        {"J060000.00-003000.0": {"ra": 90.0, "dec": -0.5}} | invalid_cases,
    )


def test_to_galactic_maps_galactic_centre_to_x_axis(spark):
    centre_df = (
        spark.range(1)
        .select(sky.to_unit_vector("266.40499D", "-28.93617D").alias("at"))
        .select(sky.to_galactic("at"))
    )
    assert tuple(centre_df.first()[0]) == pytest.approx((1, 0, 0), abs=1e-6)


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('a1 :,"\\é'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('ab 12"', max_size=3), children, max_size=3),
    max_leaves=6,
)


@st.composite
def damaged_documents(draw):
    """Generate JSON lines, many with a duplicate key and most with one character deleted, replaced or inserted."""
    members = draw(
        st.lists(
            st.tuples(st.sampled_from(["a", "other"]), _JSON_VALUES),
            min_size=2,
            max_size=3,
        )
    )
    line = f"{{{', '.join(f'{json.dumps(key)}: {json.dumps(value)}' for key, value in members)}}}"
    offset = draw(st.integers(0, len(line)))
    return (
        line[:offset]
        + draw(st.sampled_from(["", *'"\\{}[],:0.e- \t']))
        + line[offset + draw(st.integers(0, 1)) :]
    )


def try_parse_json(line):
    try:
        return json.loads(line)
    except ValueError:
        return None


@few_examples
@given(st.lists(damaged_documents(), min_size=40, max_size=60))
def test_json_validation_matches_stdlib_parser(spark, lines):
    parsed_df = with_document(
        spark.createDataFrame(pa.table({"line": lines})), "a: ARRAY<STRUCT<b: VARIANT>>"
    )
    is_object = [isinstance(try_parse_json(line), dict) for line in lines]
    assert [
        row[0] for row in parsed_df.selectExpr("doc IS NOT NULL").collect()
    ] == is_object
    assert [bool(paths_in(line)) for line in lines] == is_object
    assert list(
        map(paths_in, apply_column_function(spark, document_shape, lines))
    ) == list(map(paths_in, lines))


def test_paths_in_uses_last_value_for_duplicate_keys():
    assert sorted(paths_in('{"a": 1, "a": [null, null]}')) == [
        ("a", "array", 1),
        ("a[]", "null", 2),
    ]
    assert paths_in('{"a": NaN}') == []


def test_json_profiling_handles_deep_nesting_and_normalizes_numbers(spark):
    assert paths_in('{"a":' + "[" * 20_000) == []
    assert len(paths_in('{"a":' + "[" * 5000 + "]" * 5000 + "}")) == 5000
    lines = [
        f'{{"size 1,":{number},"b":[{number}]}}'
        for number in ("0", "-12", "3.25", "1.5e-7", "2E+30")
    ]
    assert len(set(apply_column_function(spark, document_shape, lines))) == 1


def test_export_parsers_use_last_value_for_duplicate_keys_in_irregular_records(spark):
    # Synthetic export lines.
    prefix = '{"x":1,"x":2,"subject_ids":[{"$oid":"a"},5],"annotations":'
    expected_by_line = {
        prefix
        + '[{"classified_as":"good"},{"other":1},{"classified_as":null}]}': (
            ["good", None],
            None,
        ),
        prefix
        + '7,"annotations":[{"classified_as":"=\\"","classified_as":["=", {"k":1}]}]}': (
            ['["=",{"k":1}]'],
            None,
        ),
        '{"subject_ids":[{"$oid":"a"}],"annotations":[{"classified_as":"good","classified_as":7}]}': (
            ["7"],
            None,
        ),
        prefix + '"no"}': (None, "bad_shape"),
        prefix + '"[]"}': (None, "bad_shape"),
        prefix + '[{"classified_as":"good"}]': (None, "not_json"),
    }
    parsed_df = exports.parse_classifications(
        spark.createDataFrame(pa.table({"line": list(expected_by_line)}))
    )
    assert {
        row[0]: row[1:]
        for row in parsed_df.select("line", "labels.classified_as", "reason").collect()
    } == expected_by_line

    line = ' {"_id":{"$oid":"s"},"state":{"k":1,"k":2},"metadata":{"wise_id":1,"wise_id":"\\u004a"},"location":{}}'
    subjects_df = exports.to_subject_rows(
        exports.parse_subjects(spark.createDataFrame(pa.table({"line": [line]})))
    )
    assert subjects_df.collect() == [("s", "J", '{"k":1,"k":2}', None, None)]
