"""Reference SQL for the job outputs, to be run in DuckDB against the input tables.

Each statement is named after its job and stored in the ``sql`` directory next to it. The statements favor clarity
over scalability, and the tests compare job results against them. Shared views are in ``sources/sql``.
"""

import re
from importlib.resources import files


def _read_sql_files(package: str) -> dict[str, str]:
    sql_dir = files(f"starhatch.{package}") / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return the shared views a statement depends on, directly or transitively, in topological order."""
    direct_deps = [
        name for name in sorted(views) if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_view_dependencies(views[name], views), name]
        )
    )


def load_sql_statements() -> dict[str, str]:
    """Return a self-contained SELECT for each job that has reference SQL."""
    views = _read_sql_files("sources")
    statements = {}
    for job, sql in sorted(
        {**_read_sql_files("plans"), **_read_sql_files("streaming")}.items()
    ):
        ctes = ",\n".join(
            f"{name} AS (\n{views[name]})"
            for name in _resolve_view_dependencies(sql, views)
        )
        statements[job] = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return statements
