"""Join pre-filtering with a bounded broadcast bitmap, to avoid shuffling most unmatched rows.

As with a Bloom filter, there are no false negatives, and the false positive rate grows with the
number of keys. The filtered rows must still be joined, so a saturated bitmap affects performance
but not results. Key matching is null-safe, and key types must be the same on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.operators.relational import aggregate

_CELLS = 1 << 18


def filter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose `key` may be in `keys_df`, including false positives."""
    return _join_key_bitmap(df, keys_df, key, "left_semi")


def exclude_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows that `filter_by_bitmap` drops, whose `key` is definitely not in `keys_df`."""
    return _join_key_bitmap(df, keys_df, key, "left_anti")


def _join_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    hash_expr = f"xxhash64({', '.join(key)})"
    cell = f"(shiftright({hash_expr}, 6) & {_CELLS - 1})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bitmap_df = aggregate(
        keys_df, [f"{cell} AS sieve_cell"], sieve_bits=f"bit_or({bit_mask})"
    )
    condition = F.expr(f"{cell} = sieve_cell AND (sieve_bits & {bit_mask}) != 0")
    return df.join(F.broadcast(bitmap_df), condition, how)
