"""Metadata-only schema migrations, applied by publishing a new manifest.

Spark reads existing Parquet files with the new schema, so no data is rewritten, regardless of
table size. Every migration is idempotent and returns whether it changed the schema.
"""

from __future__ import annotations

import re

from gridhouse.storage.manifest import StorageError
from gridhouse.storage.warehouse import Warehouse

_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def widen_decimal(
    warehouse: Warehouse, table: str, column: str, precision: int
) -> bool:
    """Widen a decimal column to at least `precision` digits, preserving its scale and values."""
    decimal_match = _DECIMAL.fullmatch(warehouse.entry(table).columns.get(column, ""))
    if not decimal_match:
        raise StorageError(f"{table} has no decimal column {column}")
    if int(decimal_match[1]) >= precision:
        return False
    widened_type = f"decimal({precision},{decimal_match[2]})"
    warehouse.publish([warehouse.stage_columns(table, **{column: widened_type})])
    return True


def add_column(warehouse: Warehouse, table: str, column: str, data_type: str) -> bool:
    """Add a column if it does not exist. Its value is null for existing rows."""
    if column in warehouse.entry(table).columns:
        return False
    warehouse.publish([warehouse.stage_columns(table, **{column: data_type})])
    return True
