"""Operators on effective-dated rows: `start_date` is inclusive, `end_date` exclusive or null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.operators.joins import key_hash
from gridhouse.operators.relational import struct_of


def valid_on(as_of: str, start: str = "start_date", end: str = "end_date") -> str:
    """Return a SQL predicate that checks whether a version is valid at `as_of`."""
    return f"({start} <= {as_of} AND ({end} IS NULL OR {as_of} < {end}))"


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: Sequence[str],
    as_of: str,
    *,
    start: str = "start_date",
    end: str = "end_date",
    how: str = "inner",
) -> DataFrame:
    """Join each row to the version of its key that is valid at `as_of`.

    This is an equi-join on the key with the validity period as a residual condition. Spark
    broadcasts the versions if their measured size allows, and otherwise shuffles and splits skewed
    keys. Join key types must match on both sides, and a key's versions must not overlap.
    """
    aliases = {column: f"versioned_{column}" for column in key}
    key_pairs = [*aliases.items(), (key_hash(aliases), key_hash(aliases.values()))]
    keys_match = " AND ".join(f"{left} = {right}" for left, right in key_pairs)
    condition = F.expr(f"{keys_match} AND {valid_on(as_of, start, end)}")
    return df.join(versions_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def merge_timelines(
    df: DataFrame, key: Sequence[str], timeline_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and change date, with the values of all timelines forward-filled.

    `df` has one struct column per timeline, which is null in rows that do not change it. Values
    are effective from `start_date`; within a day, the latest `extracted_at` takes precedence. A key
    has at most one change per extract and timeline, which bounds its window size.
    """
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY start_date, extracted_at)"
    other_cols = [column for column in df.columns if column not in timeline_cols]
    return (
        df.selectExpr(
            *other_cols,
            f"lead(start_date) {window} AS next_change",
            *(f"last({name}, true) {window} AS {name}" for name in timeline_cols),
        )
        .filter("next_change IS DISTINCT FROM start_date")
        .selectExpr(*other_cols, *(f"{name}.*" for name in timeline_cols))
    )


def collapse_versions(
    boundaries_df: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive rows with equal `tracked_cols` into one version.

    A version starts with its first row and ends where the next version starts. Untracked values
    come from its last row, whose date is returned as `last_boundary`.
    """
    value_cols = [
        column for column in boundaries_df.columns if column not in (*key, "start_date")
    ]
    state = struct_of(tracked_cols)
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY last_boundary)"
    last_rows_df = (
        boundaries_df.withColumnRenamed("start_date", "last_boundary")
        .selectExpr(
            "*",
            f"first(last_boundary) {window} AS first_boundary",
            f"lead(last_boundary) {window} AS end_date",
            f"lead({state}) {window} AS next_state",
        )
        .filter(f"next_state IS DISTINCT FROM {state}")
    )
    return last_rows_df.selectExpr(
        *key,
        f"coalesce(lag(end_date) {window}, first_boundary) AS start_date",
        "end_date",
        "last_boundary",
        *value_cols,
    )
