"""Reference SQL specifications used to validate query results.

Each package stores them in its `sql` folder. They use the DuckDB dialect and reference landing
tables by name. A file can declare dependencies on other files with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all specifications."""
    return sorted(_files())


def load_specification(name: str) -> str:
    """Load a specification as a self-contained SQL statement."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql(name))
                    ctes[name] = f"{name} AS (\n{_read_sql(name)})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")
