"""Format Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | date | datetime) -> str:
    """Format a string, date or naive datetime as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(column: str, values: Iterable[str | date | datetime]) -> str:
    """Build an IN predicate for a column, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IN ({in_list}))" if in_list else "false"
