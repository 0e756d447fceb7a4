"""Independent DuckDB SQL reference queries that the tests compare job output against.

Each file in a ``sql`` directory next to the jobs contains one SELECT and is named after its
result. A query can reference the input tables, and other SQL files as if they were views.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def names() -> set[str]:
    """Return the names of the jobs and intermediate results that have a reference query."""
    return set(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query with all of its dependencies included as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        if cte_name not in dependencies:
            sources = set(
                re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[cte_name])
            )
            dependencies[cte_name] = sorted(sources & names())
            pending += dependencies[cte_name]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
