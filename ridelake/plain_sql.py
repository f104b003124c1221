"""Reference implementations of the jobs in plain DuckDB SQL, used to cross-check their results.

Each package keeps its statements in its ``sql`` folder. A statement references the input tables by
name and declares dependencies on other statements in a line starting with ``-- uses:``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_find_sql_files()[name].read_text())


def inline_dependencies(sql: str) -> str:
    """Inline the direct and transitive dependencies of ``sql`` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for name in line.split(", "):
                if name not in dependencies:
                    collect_dependencies(body := _find_sql_files()[name].read_text())
                    dependencies[name] = body

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
