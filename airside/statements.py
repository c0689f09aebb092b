"""Reference SQL statements, in DuckDB's dialect, that the tests validate job outputs against.

Each statement lives in the ``sql`` directory next to its job, and may reference the input tables and other
statements by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Prepend the transitive dependencies of ``query`` as CTEs, in topological order."""
    graph, pending = {}, _find_dependencies(query)
    while pending:
        name = pending.pop()
        graph[name] = _find_dependencies(_read_sql(name))
        pending += [dependency for dependency in graph[name] if dependency not in graph]
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})"
        for name in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\n{query}" if graph else query


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _find_dependencies(query: str) -> list[str]:
    return sorted(set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)) & set(_SQL_FILES))
