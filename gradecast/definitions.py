"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

The statements live in the ``sql`` directories next to the jobs and favour clarity over speed. Tests
compare each job against its reference statement. A file can declare dependencies on others in a
``-- Uses:`` line and then query them as tables.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("gradecast.plans", "gradecast.streaming")
        for file in (files(package) / "sql").iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    ordered = []
    for line in re.findall(r"^-- Uses: (.+)$", _load_statements()[name], re.MULTILINE):
        for dependency in line.split(", "):
            ordered += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(ordered))


def list_defined_results() -> set[str]:
    """Return the names of the jobs and intermediate tables that have a SQL definition."""
    return set(_load_statements())


def build_sql_query(name: str) -> str:
    """Build a self-contained query for a result, over views named after the source tables."""
    ctes = [
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
