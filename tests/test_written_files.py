"""Read back exported HTML pages, lists and CSV files and check that they match the job results."""

import re
from html.parser import HTMLParser

import pytest
from skyledger.plans.photometry.selection import (
    build_removal_lists,
    select_excess_candidates,
)
from skyledger.plans.quality.deliveries import (
    audit_lists,
    validate_json_exports,
    validate_source_files,
)
from skyledger.plans.reporting.publication import export_report_html
from skyledger.sources.database import read_table
from skyledger.sources.delivery import Delivery
from skyledger.sources.name_lists import write_name_lists
from tests import odd_tables
from tests.support import make_df, collect_rows, collect_sorted_tuples, write_tables


class Page(HTMLParser):
    """Parse an exported page into rows of cell text and the next-page link. Image cells hold the image URL."""

    def __init__(self, path):
        super().__init__()
        self.rows = []
        self.next_page = None
        self.in_cell = False
        self.feed(path.read_bytes().decode())

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th"):
            self.rows[-1].append("")
            self.in_cell = True
        elif tag == "img":
            self.rows[-1][-1] = attributes["src"]
        elif attributes.get("rel") == "next":
            self.next_page = attributes["href"]

    def handle_endtag(self, tag):
        self.in_cell = self.in_cell and tag not in ("td", "th")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def iter_published_pages(site_dir):
    path = (
        site_dir
        / re.search(r'href="([^"]+)"', (site_dir / "index.html").read_text())[1]
    )
    while path:
        yield (page := Page(path))
        path = page.next_page and path.with_name(page.next_page)


def test_html_export_overwrites_previous_export(spark, small_data_dir, tmp_path):
    site_dir = tmp_path / "site"
    export_report_html(
        spark, small_data_dir, output_dir=str(site_dir), rows_per_page=10
    )
    latest_report = export_report_html(
        spark,
        write_tables(tmp_path / "odd", **odd_tables.TABLES),
        output_dir=str(site_dir),
        title="<odd>",
    )
    assert [
        (row[0],) for page in iter_published_pages(site_dir) for row in page.rows[1:]
    ] == collect_sorted_tuples(latest_report, "designation")
    assert (
        sum(page.read_text().count("<tr><td>") for page in site_dir.rglob("*.html"))
        == latest_report.count()
    )
    assert "<odd>" not in (site_dir / "index.html").read_text()


def test_long_list_is_split_into_files_with_declared_row_counts(spark, tmp_path):
    names = spark.range(500).selectExpr(
        "'remove_all' AS list_name",
        "'true' AS conditions",
        "500 AS rows_in_list",
        "'J' || id AS designation",
    )
    write_name_lists(names, str(tmp_path), names_per_file=100)
    delivery = Delivery(spark, str(tmp_path))
    audit = collect_rows(
        audit_lists(
            delivery.removal_lines(), delivery.watch_lines(), make_df(spark, "sed", [])
        )
    )
    assert len(audit) == 5 and sum(row["n_names"] for row in audit) == 500
    assert all(row["count_ok"] and row["n_listed_elsewhere"] == 0 for row in audit)


def test_validation_writes_rejected_lines_unchanged(spark, tmp_path):
    data_dir = write_tables(tmp_path / "odd", **odd_tables.TABLES)
    rejected_df = validate_source_files(
        spark, data_dir, output_dir=str(tmp_path / "sources")
    )
    output_rows = collect_rows(spark.read.parquet(str(tmp_path / "sources")))
    assert len(output_rows) == rejected_df.count()
    assert all(
        row["line"] == odd_tables.SOURCE_FILES[row["file_name"]][row["line_no"] - 1]
        for row in output_rows
    )

    rejected_df = validate_json_exports(
        spark, data_dir, output_dir=str(tmp_path / "documents")
    )
    output_rows = collect_rows(spark.read.parquet(str(tmp_path / "documents")))
    assert len(output_rows) == rejected_df.count()
    assert all(
        row["line"] == odd_tables.TABLES[row["table_name"]][row["line_no"] - 1]["line"]
        for row in output_rows
    )
