"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries live in ``sql`` directories next to the jobs, one file per result. They are intentionally brute force,
scoring every user against every movie, so that tests can validate the distributed jobs against them. A query may
reference other results by name, and declares these dependencies on its first line as ``-- uses: a, b``.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def body(name: str) -> str:
    """Return the SQL for ``name``, which expects the tables listed by ``resolve_dependencies`` to exist."""
    return _load_sql_files()[name]


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    uses_match = re.match(r"-- uses: (.*)", body(name))
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body(cte_name)})"
        for cte_name in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
