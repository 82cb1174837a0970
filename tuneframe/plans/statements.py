"""Independent reference implementations of the queries in DuckDB SQL, used to cross-check their results.

DuckDB keeps the first of any duplicate JSON keys and reformats numbers and nested values, so the results
match only for data without such records.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_FILE = "shared_views.sql"


def duckdb_statements() -> dict[str, str]:
    """Map query names to self-contained SQL statements that read from views named after the standard tables."""
    views = re.findall(
        r"^((\w+) AS \(.*?^\))",
        (_SQL_DIR / _SHARED_VIEWS_FILE).read_text("utf-8"),
        re.S | re.M,
    )
    return {
        sql_file.name.removesuffix(".sql"): _prepend_shared_views(
            sql_file.read_text("utf-8"), views
        )
        for sql_file in sorted(_SQL_DIR.iterdir(), key=lambda sql_file: sql_file.name)
        if sql_file.name != _SHARED_VIEWS_FILE
    }


def _prepend_shared_views(statement: str, views: list[tuple[str, str]]) -> str:
    """Prepend the shared views that the statement depends on as CTEs. A view may reference only earlier views."""
    required_ctes: list[str] = []
    for definition, name in reversed(views):
        if re.search(rf"\b{name}\b", " ".join([statement, *required_ctes])):
            required_ctes.insert(0, definition)
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )
