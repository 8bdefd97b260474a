"""Shuffle partition sizing that keeps the rows per task bounded as the input grows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# Fewer rows than this do not justify the overhead of a task, even if cores are idle.
_LARGE_BATCH_MIN_ROWS = 50_000
# Up to this many rows, a shuffle is cheaper than the extra jobs needed to avoid it.
SMALL_BATCH_ROWS = 20_000


def is_large_batch(size: int | None) -> bool:
    """Return whether a batch is known to be large enough that avoiding a shuffle is worthwhile."""
    return size is not None and size > SMALL_BATCH_ROWS


def repartition_by_size(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition roughly `size` rows by key, bounding the number that each task aggregates.

    Spark sizes tasks by compressed bytes and never exceeds the session's partition count, so a
    high-cardinality aggregation of narrow rows would otherwise use ever more memory per task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        size // ROWS_PER_TASK + 1, min(cores, size // _LARGE_BATCH_MIN_ROWS + 1)
    )
    return rows.repartition(num_partitions, *key)
