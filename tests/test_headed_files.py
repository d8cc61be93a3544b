"""Test parsing files with mixed layouts in one read. All lines are synthetic, and some are deliberately malformed."""

import pytest

from skyledger.sources.catalog_files import CustomCatalog
from skyledger.sources.source_files import parse_by_header
from skyledger.sources.text_files import read_lines
from tests.support import (
    make_file_line_rows,
    make_df,
    get_executed_plan,
    collect_sorted_tuples,
)

FIXED_WIDTH_HEADER = [
    "|designation|w4mpro|",
    "|       char|double|",
    "|           |   mag|",
    "|       null|    -9|",
]


def test_mixed_layouts_are_scanned_once_for_headers_and_once_for_data(
    spark, tmp_path, saved_plans
):
    files = {
        "a": ["designation\tw4mpro", "J1\t1.5"],
        "b": ["w4mpro  designation", "2.5 J2"],
        "c": [*FIXED_WIDTH_HEADER, "  J3          3.5"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    lines = read_lines(spark, str(tmp_path), "*")
    saved_plans.clear()
    parsed_df = parse_by_header(lines, "auto")
    assert (
        sum(
            plan.count("FileScan text")
            for plan in [*saved_plans, get_executed_plan(parsed_df)]
        )
        == 2
    )
    assert collect_sorted_tuples(parsed_df, "designation", "w4mpro", "layout") == [
        ("J1", 1.5, "tab"),
        ("J2", 2.5, "space"),
        ("J3", 3.5, "fixed_width"),
    ]


def test_irregular_lines_are_parsed_using_per_file_layout(spark, either_scale):
    lines = make_file_line_rows(
        {
            "late": [
                *["\\note"] * 6,
                "  Jearly",
                *FIXED_WIDTH_HEADER,
                "  J1            -9",
                "|bar",
                "\\note",
                " ",
                None,
                "  J2",
            ],
            "cut": [*FIXED_WIDTH_HEADER[:3], "  J3          3.5"],
            "bars": [
                "designation,w4mpro",
                "|a,1",
                "|b,2",
                "|c,3",
                "|d,4",
                "\\e,5",
                "",
                None,
                "J4",
            ],
            "bare": ["designation\tw4mpro"],
            "headless": [None, "J5 5.5"],
            None: ["designation", "J6"],
        }
    ) + 2 * make_file_line_rows({"twice": ["designation", "J7"]})
    parsed_df = parse_by_header(make_df(spark, "source_lines", lines), "auto")
    assert collect_sorted_tuples(
        parsed_df, "file_name", "line_no", "designation", "w4mpro", "reason"
    ) == [
        *(
            ("bars", n + 1, name, n, None)
            for n, name in enumerate(["|a", "|b", "|c", "|d", "\\e"], 1)
        ),
        ("bars", 9, "J4", None, "cell_count"),
        ("headless", 2, None, None, "bad_header"),
        ("late", 12, "J1", None, None),
        ("late", 17, "J2", None, None),
        *[("twice", 2, "J7", None, None)] * 2,
    ]


@pytest.mark.parametrize("layout", ["auto", "fixed_width"])
def test_empty_input_returns_no_rows(spark, layout):
    assert parse_by_header(make_df(spark, "source_lines", []), layout).count() == 0


def test_custom_catalog_requires_declared_numeric_types_only_in_fixed_width_files(
    spark,
):
    lines = make_file_line_rows(
        {
            "a": ["ra,dec,mag", "1,2,3"],
            "b": ["| ra|dec| mag|", "|int|int|char|", "|", "|", "   4   5    6"],
        }
    )
    entries_df = CustomCatalog(layout="auto", numbers=("mag",), texts=()).entries(
        make_df(spark, "list_lines", lines)
    )
    assert collect_sorted_tuples(entries_df, "ra", "dec", "stored.mag") == [
        (1, 2, 3),
        (4, 5, None),
    ]
