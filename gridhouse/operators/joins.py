"""Joins for large tables with potentially skewed keys.

Adaptive query execution (AQE) splits a skewed partition of a shuffle join, but only if the join has
its own shuffles: neither input may already be partitioned by the join key, as it is after an
aggregation, and no downstream operator may rely on the output partitioning. Adding a hash of the
key as an extra join key ensures both without changing the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.operators.relational import aggregate, observe, union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.operators.sifting import filter_by_bitmap, exclude_by_bitmap
from gridhouse.operators.sizing import repartition_by_size

# Maximum number of keys to broadcast, for keys of up to two numeric columns (tens of megabytes).
# The limit is scaled down for wider keys to use the same amount of memory.
BROADCAST_KEYS = 1_000_000
# Estimated width of a string, in numeric columns. Assumes the size of a hash key plus its offset.
_TEXT_WIDTH = 9
# A key is hot (too large for one task) if it exceeds this row count or this fraction of all rows.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_SHARE = 0.01


def key_hash(key: Iterable[str]) -> str:
    """Build SQL for the extra join key that lets AQE split skewed partitions."""
    return f"xxhash64({', '.join(key)})"


def splittable_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` so AQE can split skewed partitions. Key types must match on both sides."""
    left, right = (
        side.selectExpr("*", f"{key_hash(key)} AS key_hash") for side in (rows, lookup)
    )
    return left.join(right, [*key, "key_hash"], how).drop("key_hash")


def broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Broadcast up to `key_count` fixed-width rows if they fit; otherwise hint a sort-merge join.

    Spark would decide by file size, which is misleading because repeated hash keys compress well.
    """
    return F.broadcast(keys) if can_broadcast(keys, key_count) else keys.hint("merge")


def can_broadcast(keys: DataFrame, key_count: int) -> bool:
    """Return whether `key_count` rows with this schema fit within the broadcast limit."""
    width = sum(_TEXT_WIDTH if dtype == "string" else 1 for _, dtype in keys.dtypes)
    return key_count * max(width, 2) <= 2 * BROADCAST_KEYS


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, key_count: int, *, sift: bool = False
) -> DataFrame:
    """Return the rows that match `keys`, which holds at most `key_count` fixed-width keys.

    A small key set is broadcast to avoid shuffling the rows. With `sift`, a large key set is first
    applied as a bitmap filter, which drops most non-matching rows before the shuffle.
    """
    if sift and not can_broadcast(keys, key_count):
        rows = filter_by_bitmap(rows, keys, keys.columns)
    return _filter_by_keys(rows, keys, key_count, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows with no match in `keys`, the complement of `semi_join_keys`."""
    return _filter_by_keys(rows, keys, key_count, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    if can_broadcast(keys, key_count):
        return rows.join(F.broadcast(keys), keys.columns, how).select(rows.columns)
    return splittable_join(rows, keys.hint("merge"), keys.columns, how).select(
        rows.columns
    )


def is_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized table is within Spark's auto-broadcast join threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def split_by_batch(
    existing: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    batch_size: int | None,
    *,
    sift: bool = False,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split a table into rows that may share a key with a batch, and unaffected rows, if any.

    A small batch's key hashes are broadcast, so a merge only has to shuffle the affected rows.
    If the batch is large or of unknown size, or the table is small, all rows count as affected.
    With `sift`, a large batch also splits the table, at the cost of an extra scan of the batch.
    """
    if sift and existing is not None and (batch_size or 0) > BROADCAST_KEYS:
        return filter_by_bitmap(existing, batch, key), exclude_by_bitmap(
            existing, batch, key
        )
    if (
        existing is None
        or batch_size is None
        or batch_size > BROADCAST_KEYS
        or is_broadcast(existing)
    ):
        return existing, None
    return _filter_by_batch(existing, batch, key, "left_semi"), _filter_by_batch(
        existing, batch, key, "left_anti"
    )


def get_affected_rows(
    existing: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    batch_size: int | None,
    *,
    sift: bool = False,
) -> DataFrame | None:
    """Return the affected rows (see `split_by_batch`) for a merge that leaves the rest in place."""
    if sift and existing is not None and (batch_size or 0) > BROADCAST_KEYS:
        return filter_by_bitmap(existing, batch, key)
    if existing is None or batch_size is None or batch_size > BROADCAST_KEYS:
        return existing
    return _filter_by_batch(existing, batch, key, "left_semi")


def _filter_by_batch(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    batch_hashes = F.broadcast(batch.selectExpr(f"{key_hash(key)} AS batch_hash"))
    return existing.join(batch_hashes, F.expr(f"{key_hash(key)} = batch_hash"), how)


def reduce_and_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    condition: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce rows and join them to a materialized lookup table, shuffling most rows only once.

    `reduce_fn` keeps one row per group. All rows in a group must share a join key and match the
    same lookup row on `key` and `condition`, so that the two steps can run in either order.

    A small lookup is broadcast after the reduction. For a large one, the rows are repartitioned by
    key, then joined and reduced within each partition. Only hot keys, which would overload a single
    task, are reduced first across all tasks. Partitions are sized by row count so that sorts do not
    spill to disk.
    """
    key = list(key)

    def reduce_then_join(df: DataFrame) -> DataFrame:
        return splittable_join(reduce_fn(df), lookup, key).filter(condition)

    def join_then_reduce(df: DataFrame) -> DataFrame:
        # Spark drops constant columns from a join key, which would trigger an extra shuffle.
        filtered_lookup, join_cols = lookup, key.copy()
        for name in key[1:]:
            if (value := observation.get[f"only_{name}"]) is not None:
                df, filtered_lookup = (
                    side.filter(F.col(name) == value) for side in (df, filtered_lookup)
                )
                filtered_lookup = filtered_lookup.drop(name)
                join_cols.remove(name)
        repartitioned = repartition_by_size(
            df, join_cols, observation.get["total"] + filtered_lookup.count()
        )
        return reduce_fn(
            repartitioned.join(filtered_lookup.hint("shuffle_hash"), join_cols).filter(
                condition
            )
        )

    if is_broadcast(lookup):
        return reduce_then_join(rows)
    key_counts = aggregate(rows, key, size="count(*)")
    constant_exprs = {
        f"only_{name}": f"if(min({name}) = max({name}), min({name}), NULL)"
        for name in key[1:]
    }
    key_counts, observation = observe(
        key_counts,
        total="nvl(sum(size), 0)",
        largest="nvl(max(size), 0)",
        **constant_exprs,
    )
    key_counts = materialize(key_counts, "census")
    skew_threshold = min(HOT_KEY_ROWS, int(HOT_KEY_SHARE * observation.get["total"]))
    if observation.get["largest"] <= skew_threshold:
        return join_then_reduce(rows)
    hot_keys = key_counts.filter(f"size > {skew_threshold}").drop("size")
    max_hot_keys = observation.get["total"] // (skew_threshold + 1)
    if max_hot_keys > BROADCAST_KEYS:
        return reduce_then_join(rows)
    non_skewed_rows = anti_join_keys(rows, hot_keys, max_hot_keys)
    return union_by_name(
        [
            join_then_reduce(non_skewed_rows),
            reduce_then_join(semi_join_keys(rows, hot_keys, max_hot_keys)),
        ]
    )
