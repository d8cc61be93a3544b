"""Export any table as paginated HTML."""

from __future__ import annotations

import html
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from skyledger.functions.html import text_cell
from skyledger.sources.files import Folder
from skyledger.sources.text_files import write_files

ROWS_PER_PAGE = 1000
PAGE_NAME = "page-%06d.html"


def write_html_pages(
    df: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    title: str,
    rows_per_page: int = ROWS_PER_PAGE,
) -> str:
    """Write ``columns`` as HTML pages and return the pages directory. ``df`` must have a consecutive ``row_no``.

    Executors write each page atomically, overwriting any previous export. Leftover pages past the new last page
    are replaced with redirects to the first page, so no stale data stays published.
    """
    n_pages = -(-df.count() // rows_per_page)
    header_html = (
        f'<!DOCTYPE html>\n<html>\n<head><meta charset="utf-8"><title>{html.escape(title)}</title></head>\n'
        f"<body>\n<h1>{html.escape(title)}</h1>\n<table>\n"
        f"<thead><tr>{''.join(f'<th>{html.escape(name)}</th>' for name in columns)}</tr></thead>\n<tbody>"
    )
    cells = F.array_join(
        F.transform(
            F.array(*(_as_text(df.schema[name]) for name in columns)), text_cell
        ),
        "</td><td>",
    )
    pages = (
        df.select(
            "row_no",
            F.concat(F.lit("<tr><td>"), cells, F.lit("</td></tr>")).alias("markup"),
        )
        .groupBy(F.expr(f"(row_no - 1) DIV {rows_per_page} + 1 AS page"))
        .agg(F.expr("sort_array(collect_list(struct(row_no, markup))).markup AS body"))
    )
    page = F.col("page")
    content = F.concat_ws(
        "\n",
        F.lit(header_html),
        "body",
        F.lit("</tbody>\n</table>\n<nav>"),
        F.when(
            page > 1,
            F.format_string(f'<a rel="prev" href="{PAGE_NAME}">Previous</a>', page - 1),
        ),
        F.format_string(f"Page %d of {n_pages}", page),
        F.when(
            page < n_pages,
            F.format_string(f'<a rel="next" href="{PAGE_NAME}">Next</a>', page + 1),
        ),
        F.lit("</nav>\n</body>\n</html>\n"),
    )

    site = Folder(df.sparkSession, output_dir)
    first_page = PAGE_NAME % 1
    files = pages.select("page", content.alias("content"))
    last_page = max(site.count("pages/page-*.html"), 1)
    if last_page > n_pages:
        empty_first_page = F.when(
            F.col("id") == 1, f"{header_html}\n</tbody>\n</table>\n</body>\n</html>\n"
        )
        stale_pages = df.sparkSession.range(n_pages + 1, last_page + 1)
        files = files.union(
            stale_pages.select(
                "id",
                empty_first_page.otherwise(_render_redirect_page(first_page, title)),
            )
        )
    write_files(
        files.withColumn("file_name", F.format_string(PAGE_NAME, page)),
        f"{site.uri}/pages",
    )
    site.write_text("index.html", _render_redirect_page(f"pages/{first_page}", title))
    return f"{site.uri}/pages"


def _render_redirect_page(target_url: str, title: str) -> str:
    return (
        f'<!DOCTYPE html>\n<meta charset="utf-8">\n<meta http-equiv="refresh" content="0; url={target_url}">\n'
        f'<title>{html.escape(title)}</title>\n<a href="{target_url}">{html.escape(title)}</a>\n'
    )


def _as_text(field: StructField) -> Column:
    """Format a column as a string, avoiding the scientific notation a plain cast can produce for small decimals."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, DecimalType):
        return F.replace(F.format_number(value, field.dataType.scale), F.lit(","))
    return value.cast("string")
