"""Operators that merge source rows into a target table.

Each merge takes the target rows, or None if the table has none yet, and returns rows with a
`change` column that holds the change type. These operators do not read or write files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridhouse.operators.relational import (
    aggregate,
    first_per_key,
    latest_per_key,
    observe,
    struct_of,
    with_columns,
)

CHANGES = ("inserted", "closed", "updated", "deleted", "unchanged", "kept")


def count_changes(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Count merged rows by change type during the write, without a second pass."""
    return observe(
        df, **{change: f"count_if(change = '{change}')" for change in CHANGES}
    )


def select_new_rows(
    target_df: DataFrame | None, source_df: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Return the first row of each new key, for appending to an insert-only table."""
    new_df = first_per_key(source_df, key, [order])
    if target_df is not None:
        new_df = new_df.join(target_df, list(key), "left_anti")
    return new_df.selectExpr("*", "'inserted' AS change")


def union_with_stored(target_df: DataFrame | None, df: DataFrame) -> DataFrame:
    """Union `df` with the matching columns of the target, if there is one."""
    return df if target_df is None else df.union(target_df.selectExpr(*df.columns))


def union_with_untouched(
    merged_df: DataFrame, untouched_df: DataFrame | None, change: str = "unchanged"
) -> DataFrame:
    """Union a merge result with any target rows that were excluded from the merge."""
    if untouched_df is None:
        return merged_df
    return union_with_stored(
        with_columns(untouched_df, change=f"'{change}'"), merged_df
    )


def union_with_delivered_flag(
    target_df: DataFrame | None, source_df: DataFrame
) -> DataFrame:
    """Union target and source rows, adding a `delivered` flag that is true for source rows."""
    flagged_df = source_df.selectExpr("*", "true AS delivered")
    if target_df is None:
        return flagged_df
    return flagged_df.union(
        target_df.selectExpr(*source_df.columns, "false AS delivered")
    )


def overwrite_changed(
    target_df: DataFrame | None,
    source_df: DataFrame,
    key: Sequence[str],
    order: str,
    compared_cols: Sequence[str],
    *,
    one_step: bool = False,
    only_advanced: bool = False,
    together: Sequence[str] = (),
) -> DataFrame:
    """Apply source rows in `order`, overwriting a key's row only if `compared_cols` differ.

    The row that last changed a key is retained, so its other columns, such as a load date, are not
    overwritten by unchanged source rows. Only `order` always advances, which prevents
    late-arriving older rows from overwriting newer data.

    Each key must have one distinct row per value of `order`. Rows are compared in sorted order, so
    input already partitioned by a subset of the key is not shuffled again. Set `one_step` when
    only the latest source row per key matters. `only_advanced` omits keys with no source row newer
    than their target row. `together` is a subset of the key columns to repartition by.
    """
    payload = [column for column in source_df.columns if column not in (*key, order)]
    df = union_with_delivered_flag(target_df, source_df)
    sort_cols = [order, "delivered", *payload]
    if together:
        df = df.repartition(*together)
    measures = {
        "is_new": "min(delivered)",
        "newest": f"max({order})",
        "stored_until": f"max(if(delivered, NULL, {order}))",
    }
    if one_step:
        bounds = {
            "older": f"min({struct_of(sort_cols)})",
            "newer": f"max({struct_of(sort_cols)})",
        }
        unchanged = " AND ".join(
            f"older.{column} <=> newer.{column}" for column in compared_cols
        )
        retained_df = (
            aggregate(df, key, **measures, **bounds)
            .selectExpr(*key, *measures, f"if({unchanged}, older, newer) AS survivor")
            .selectExpr(*key, *measures, "survivor.*")
        )
    else:
        window = (
            f"PARTITION BY {', '.join(key)} ORDER BY {' DESC, '.join(sort_cols)} DESC"
        )
        full_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        unchanged = " AND ".join(
            f"{col} <=> lead({col}) OVER ({window})" for col in compared_cols
        )
        flagged_df = with_columns(
            df,
            is_change=f"lead(delivered) OVER ({window}) IS NULL OR NOT ({unchanged})",
            **{
                name: f"{measure} OVER ({full_window})"
                for name, measure in measures.items()
            },
        )
        retained_df = latest_per_key(flagged_df.filter("is_change"), key, sort_cols)
    if only_advanced:
        retained_df = retained_df.filter("is_new OR newest > stored_until")
    return retained_df.selectExpr(
        *key,
        *payload,
        f"newest AS {order}",
        """CASE WHEN is_new THEN 'inserted'
                WHEN delivered THEN 'updated'
                ELSE 'unchanged' END AS change""",
    )


def upsert(
    target_df: DataFrame | None,
    source_df: DataFrame,
    key: Sequence[str],
    *,
    preserved: Sequence[str] = (),
    uncompared: Sequence[str] = (),
    recency: Sequence[str] = (),
    incidental: Sequence[str] = (),
) -> DataFrame:
    """Update target rows that match on `key` and insert new ones, without deleting any.

    Key matching is null-safe. `preserved` columns keep their target value on a match.
    `uncompared` columns are overwritten but excluded from change detection; `incidental` columns
    are overwritten only when the row is otherwise updated. Target rows missing from the source are
    retained and marked 'kept'. A target row that is newer than its match by the `recency` columns
    stays 'unchanged'. `source_df` must be unique by key.
    """
    if target_df is None:
        return source_df.selectExpr("*", "'inserted' AS change")
    columns = source_df.columns
    old_df = target_df.selectExpr(*columns, "true AS present").alias("old")
    new_df = source_df.selectExpr("*", "true AS present").alias("new")

    def null_safe_equal(names: Sequence[str]) -> str:
        return " AND ".join(f"old.{name} <=> new.{name}" for name in names) or "true"

    is_late = "false"
    if recency:
        versions = (
            struct_of(f"{side}.{name}" for name in recency) for side in ("new", "old")
        )
        is_late = " < ".join(versions)

    ignored_cols = (*key, *preserved, *uncompared, *incidental)
    compared_cols = [name for name in columns if name not in ignored_cols]

    def build_merge_expr(name: str) -> str:
        keep_old = "true" if name in preserved else f"new.present IS NULL OR {is_late}"
        if name in incidental:
            keep_old += f" OR {null_safe_equal(compared_cols)}"
        return f"if(old.present AND ({keep_old}), old.{name}, new.{name}) AS {name}"

    return old_df.join(new_df, F.expr(null_safe_equal(key)), "full_outer").selectExpr(
        *map(build_merge_expr, columns),
        f"""CASE WHEN old.present IS NULL THEN 'inserted'
                 WHEN new.present IS NULL THEN 'kept'
                 WHEN {is_late} OR {null_safe_equal(compared_cols)} THEN 'unchanged'
                 ELSE 'updated' END AS change""",
    )


def diff_rows(
    target_df: DataFrame | None, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the 'inserted', 'updated' and 'deleted' rows that sync the target to the source."""
    changed_df = upsert(target_df, source_df, key).filter("change != 'unchanged'")
    return with_columns(changed_df, change="if(change = 'kept', 'deleted', change)")


def compare_partition_checksums(
    target_df: DataFrame, df: DataFrame, partition: str
) -> DataFrame:
    """Compare `df` with the target by checksum, for each value of the `partition` expression.

    Returns the row count of `df` as `size`, and a `differs` flag. Like `hash_diff`, the comparison
    is hash-based: it uses the row count and two sums of 64-bit hashes over all columns of `df`.
    Each task shuffles only its partial sums.
    """
    # The hash function skips nulls, so add null flags to capture which columns are null.
    fields = ", ".join(f"isnull({name}), {name}" for name in df.columns)
    terms = [
        "1",
        *(f"CAST(xxhash64({seed}, {fields}) AS DECIMAL(20))" for seed in (1, 2)),
    ]
    return aggregate(
        union_with_delivered_flag(target_df, df),
        [f"{partition} AS part"],
        size="count_if(delivered)",
        differs=" OR ".join(
            f"sum(if(delivered, {term}, -{term})) != 0" for term in terms
        ),
    )


def assign_surrogate_keys(df: DataFrame, column: str, highest: int) -> DataFrame:
    """Fill nulls in `column` with unique, non-consecutive keys greater than `highest`.

    Each task assigns keys from its own range, so no shuffle or count is needed; a bigint has room
    for a billion such tasks. Write the result without another shuffle, so that a retried task
    assigns the same range to the same rows.
    """
    new_key = f"{highest + 1}L + monotonically_increasing_id()"
    return with_columns(df, **{column: f"coalesce({column}, {new_key})"})
