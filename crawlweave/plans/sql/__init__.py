"""DuckDB reference queries for validating job output on small datasets.

Each ``.sql`` file here and in ``streaming/sql`` is named after its job. A query may reference the views
in ``shared``, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_MODULE_DIR = Path(__file__).parent
_SQL_DIRS = (_MODULE_DIR, _MODULE_DIR.parents[1] / "streaming" / "sql")


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> dict[str, str]:
    """Return the views that the statement depends on, directly or transitively, in topological order."""
    dependencies = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        if name in views:
            dependencies |= _resolve_view_dependencies(views[name], views) | {
                name: views[name]
            }
    return dependencies


def with_shared_views(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs."""
    views = {
        path.stem: path.read_text("utf-8")
        for path in (_MODULE_DIR / "shared").glob("*.sql")
    }
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query, views).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def duckdb_statements() -> dict[str, str]:
    """Return self-contained queries keyed by job name. They expect views named after the input tables."""
    paths = sorted(path for sql_dir in _SQL_DIRS for path in sql_dir.glob("*.sql"))
    return {path.stem: with_shared_views(path.read_text("utf-8")) for path in paths}
