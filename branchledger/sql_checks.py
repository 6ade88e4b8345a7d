"""Reference SQL implementations of the queries, used to cross-check the Spark results.

They run on DuckDB against the bronze tables under their original names, and favour clarity over
scalability, using global windows and fan-out joins. Each lives in the `sql` directory of its
query's package. A `-- uses: a, b` line includes other statements as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def get_check_sql(name: str) -> str:
    """Return the statement in `<name>.sql` with its dependencies inlined as CTEs."""
    *dependencies, target = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{table} AS (\n{_load_statements()[table]})" for table in dependencies
    )
    query = f"SELECT * FROM (\n{_load_statements()[target]})"
    return f"WITH {ctes}\n{query}" if dependencies else query


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    directives = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    direct_deps = [table for directive in directives for table in directive.split(", ")]
    return [
        *dict.fromkeys(
            dep for table in direct_deps for dep in _resolve_dependencies(table)
        ),
        name,
    ]
