"""Null and duplicate key profiling for landing tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.operators.relational import aggregate
from gridhouse.sources.declarations import SourceTable

_MASK_BITS = 63


def profile_nulls(df: DataFrame, table: SourceTable) -> DataFrame:
    """Count nulls per column and extract in a single pass over the table."""
    counts_df = aggregate(
        df,
        ["extracted_at"],
        row_count="count(*)",
        **{column: f"count({column})" for column in table.columns},
    )
    column_structs = ", ".join(
        f"struct('{field.name}' AS column_name, row_count - {field.name} AS null_count, "
        f"{not field.nullable} AS required)"
        for field in table.fields
    )
    stats_df = counts_df.selectExpr(
        "extracted_at", "row_count", f"inline(array({column_structs}))"
    )
    return stats_df.selectExpr(
        f"'{table.name}' AS table_name",
        "column_name",
        "extracted_at",
        "row_count",
        "null_count",
        "required",
        "NOT required OR null_count = 0 AS passed",
    )


def profile_keys(
    df: DataFrame, table: SourceTable, extract_times: Sequence[datetime]
) -> DataFrame:
    """Return a one-row summary of a table's exact duplicates, redelivered keys and changed keys.

    `extract_times` lists every value of `extracted_at`. Rows with the same key and extract are
    exact duplicates, so a key has one distinct row per extract and one shuffle of counters suffices.
    """
    value_cols = [
        name for name in table.columns if name not in (*table.key, table.row_id)
    ]
    key_stats_df = aggregate(
        df,
        table.key,
        copies="count(*)",
        variants=_count_distinct_among("extracted_at", extract_times),
        changed=" OR ".join(map(_has_multiple_values, value_cols)) or "false",
    )
    return key_stats_df.selectExpr(
        f"'{table.name}' AS table_name",
        "nvl(sum(copies), 0) AS row_count",
        "nvl(sum(variants), 0) AS distinct_rows",
        "count(*) AS distinct_keys",
        "count_if(variants > 1) AS redelivered_keys",
        "count_if(changed) AS changed_keys",
        "nvl(max(copies), 0) AS max_rows_per_key",
    )


def _has_multiple_values(column: str) -> str:
    """Return a SQL aggregate that checks for multiple distinct values, counting null as a value."""
    return (
        f"min({column}) < max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
    )


def _count_distinct_among(column: str, values: Sequence[datetime]) -> str:
    """Return a SQL aggregate that counts how many of `values` occur in `column`.

    Short lists of values are counted with a bitmask to avoid a second shuffle.
    """
    if not 0 < len(values) <= _MASK_BITS:
        return f"count(DISTINCT {column})"
    cases = " ".join(
        f"WHEN {literal(value)} THEN {1 << bit}L" for bit, value in enumerate(values)
    )
    return f"bit_count(bit_or(CASE {column} {cases} END))"
