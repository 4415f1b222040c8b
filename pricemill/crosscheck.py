"""Reference DuckDB queries for validating job output on data that fits on one machine.

Each `NAME.sql` is stored next to the job or step of that name and reads the landed tables as views.
An `{{OTHER}}` placeholder expands to `OTHER.sql` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def covers(name: str) -> bool:
    """Return whether a reference query exists for the named job."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named query, recursively expanding placeholders into a self-contained statement."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
