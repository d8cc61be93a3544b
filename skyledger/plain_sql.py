"""Load the reference SQL used to verify the jobs.

``NAME.sql`` is an unoptimised DuckDB query that defines the expected output of the job with that name; the tests
compare the two. A file can include another as a subquery with the placeholder ``{{OTHER_NAME}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def stated_jobs() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_plain_sql(name: str) -> str:
    """Build a self-contained query over the standard tables by recursively expanding placeholders."""
    template = stated_jobs()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{build_plain_sql(match[1])})", template
    )
