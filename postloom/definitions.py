"""Reference SQL definitions of the queries, for running in DuckDB against a dataset's tables.

They live in the ``sql`` directory next to each query's implementation and share no code with it,
so they serve as documentation and as an independent test oracle. No job runs them.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_SHARED_VIEWS_PACKAGE = "postloom.model"


@cache
def _read_sql_files(package: str) -> dict[str, str]:
    sql_dir = files(package) / "sql"
    sql_files = (
        sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if sql_dir.is_dir()
        else []
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def prepend_shared_views(sql: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs, in dependency order."""
    views = _read_sql_files(_SHARED_VIEWS_PACKAGE)

    def resolve_dependencies(query: str) -> list[str]:
        referenced = [
            name for name in re.findall(r"(?:FROM|JOIN) (\w+)", query) if name in views
        ]
        return [
            view
            for name in referenced
            for view in (*resolve_dependencies(views[name]), name)
        ]

    ctes = [
        f"{name} AS MATERIALIZED (\n{views[name]})"
        for name in dict.fromkeys(resolve_dependencies(sql))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_query_definitions(package: str) -> dict[str, str]:
    """Return a package's SQL statements by query name, with the required shared views prepended."""
    return {
        name: prepend_shared_views(sql)
        for name, sql in _read_sql_files(package).items()
    }
