"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridhouse.files import HadoopDirectory
from gridhouse.operators.relational import observe

SCRATCH_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the library's subdirectory of the checkpoint directory.

    The checkpoint directory must be accessible to all executors and outlive them. If none is
    configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {SCRATCH_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/gridhouse"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing broadcast joins. Inside an `intermediates` block, the table is deleted
    when the block exits.
    """
    return _write_and_read(df, _temporary_root.get(), label)


def materialize_and_count(
    df: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching `condition` in the same pass."""
    df, observation = observe(df, matches=f"count_if({condition})")
    return materialize(df, label), observation.get["matches"]


@contextmanager
def intermediates(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Store tables materialized in this block in a temporary directory that is deleted on exit.

    Yields a function like `materialize` for results that must outlive the block.
    """
    outer_root = _temporary_root.get()
    with HadoopDirectory(spark, get_scratch_root(spark)).temporary_child() as temp_dir:
        token = _temporary_root.set(temp_dir.path)
        try:
            yield lambda df, label: _write_and_read(df, outer_root, label)
        finally:
            _temporary_root.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it.

    Otherwise the files remain until garbage collection, although written results never need them.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _write_and_read(df: DataFrame, root: str | None, label: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{root or get_scratch_root(spark)}/{label}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
