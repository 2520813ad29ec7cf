"""Reference SQL definitions for each result.

The `sql` folder of each package holds one DuckDB statement per result, written for clarity rather
than for scale and sharing no code with the Spark jobs. The tests compare the two. A statement may
select from the raw tables and from other statements by file name, and expects a UTC session.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_definition_sql(name: str) -> str:
    """Return the reference SQL for the result `name`, with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend the transitive dependencies of `statement` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_statements() and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_statements()[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
