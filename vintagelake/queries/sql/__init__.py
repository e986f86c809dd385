"""Reference SQL implementations of the queries, in the DuckDB dialect.

They are written for clarity rather than scale, and the tests compare each query with its reference.
Each file is named after its result and may select from other files as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, inlining dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[current])
        dependencies[current] = sorted(set(tables) & _load_sql_files().keys())
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file for file in files(__package__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
