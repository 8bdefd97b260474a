"""Helpers for running vectorized code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridhouse.files import HadoopDirectory
from gridhouse.operators.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that a batch of empty strings is also bounded in size.
ROW_BYTES = 128
# Sending a batch to Python keeps several copies of it in off-heap memory, so batches are capped
# at this size unless the session already configures a limit.
BATCH_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# For groups smaller than this, releasing memory would take longer than processing the group.
_SMALL_GROUP_BYTES = 1 << 18

_library_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to the record batches of each partition.

    `func` yields mappings from column name to an Arrow array, NumPy array or list.
    """
    arrow_schema = _prepare(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Replace `text` with the columns in `added_schema`, computed by `func` per batch of texts."""
    passthrough_schema = df.drop("text").schema

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "text"):
            yield {
                **{name: batch[name] for name in passthrough_schema.names},
                **func(batch["text"]),
            }

    return map_batches(
        df,
        process_partition,
        ", ".join(filter(None, [passthrough_schema.toDDL(), added_schema])),
    )


def map_groups(
    df: DataFrame, key: Iterable[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])
        if group.nbytes > _SMALL_GROUP_BYTES:
            release_memory()
        return result

    return df.groupBy(*key).applyInArrow(process_group, schema)


def release_memory() -> None:
    """Return unused allocator memory to the operating system.

    Python workers are reused across tasks. Arrow's allocator and the system allocator used by
    NumPy would otherwise each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_size(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split or combine batches to hold about `target_bytes` of a string or binary column.

    Individual values are never split. An integer column is read as each row's size in bytes, for
    example the size of a value once unpacked.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        values = batch[column]
        value_sizes = (
            values if pa.types.is_integer(values.type) else pc.binary_length(values)
        )
        row_sizes = value_sizes.to_numpy() + ROW_BYTES
        for row_slice in split_by_weight(row_sizes, target_bytes):
            slice_bytes = row_sizes[row_slice].sum()
            if buffer and buffered_bytes + slice_bytes > target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += slice_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to `limit`; an oversized item gets its own."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        upper_bound = cumulative_weights[start] - weights[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_weights, upper_bound, "right"))
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each pair of start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    arrays = [to_arrow_array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext not in _library_shipped_to:
            _ship_library(spark)
            _library_shipped_to.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors as a zip file, so they do not need it installed."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = HadoopDirectory(spark, new_scratch_path(spark, "code"))
    archive_name = f"{scratch_dir.path.rpartition('/')[2]}.zip"
    scratch_dir.create(archive_name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir.path}/{archive_name}")
