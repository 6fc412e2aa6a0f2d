"""Reference SQL statements, stored alongside the jobs and used by the tests to verify job output.

Each ``<name>.sql`` is a single DuckDB query over the input tables, written for clarity on small data. It may
reference another statement by name, as if it were a table.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statement_texts() -> dict[str, str]:
    """Return the raw SQL of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def find_referenced_statements(query: str) -> list[str]:
    """Return the names of the statements that a query references directly."""
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in statement_texts()
    ]


def get_statement(name: str) -> str:
    """Return the named statement as executable SQL, including its dependencies."""
    return prepend_dependencies(statement_texts()[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    sql_by_name = statement_texts()
    dependencies = {}
    pending = find_referenced_statements(query)
    while pending:
        name = pending.pop()
        dependencies[name] = find_referenced_statements(sql_by_name[name])
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    if not dependencies:
        return query
    order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})" for name in order
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
