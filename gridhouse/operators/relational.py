"""Helpers for unions, aggregation, deduplication by key and observed write metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark analyses the whole plan after every union, so a balanced tree keeps long lists cheap.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace the named columns, which are given as SQL expressions."""
    if not columns:
        return rows
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate(rows: DataFrame, key: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `key` and compute the named measures. Both are given as SQL expressions."""
    return rows.groupBy(*map(F.expr, key)).agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )


def observe(rows: DataFrame, /, **measures: str) -> tuple[DataFrame, Observation]:
    """Collect the named metrics when the returned DataFrame is written, without a second pass."""
    obs = Observation()
    return (
        rows.observe(
            obs, *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
        ),
        obs,
    )


def struct_of(columns: Iterable[str]) -> str:
    """Return a SQL struct of the columns. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(columns)})"


def count_keys_per_block(
    rows: DataFrame, key: Sequence[str], int_expr: str
) -> DataFrame:
    """Count rows (`size`) and `distinct_keys` per `key` and block of 64 `int_expr` values.

    Values are counted in a bitmask, so a dense series shuffles only one row per block.
    """
    distinct_count = f"nvl(bit_count(bit_or(shiftleft(1L, int({int_expr} & 63)))), 1)"
    block = f"shiftright({int_expr}, 6) AS block"
    return aggregate(rows, [*key, block], size="count(*)", distinct_keys=distinct_count)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the entire first row by `order`, including its nulls.

    Tied rows must be exact duplicates. Spark applies the one-row limit within each task before the
    shuffle, so each task shuffles at most one row per key.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return (
        rows.selectExpr("*", f"{row_number} AS place").filter("place = 1").drop("place")
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order`. See `first_per_key`."""
    return first_per_key(rows, key, [f"{column} DESC" for column in order])
