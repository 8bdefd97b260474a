"""Spark session setup for the CLI, and helpers for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load compiles several hundred small plans, which would thrash the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("gridhouse").config(map=settings).getOrCreate()


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[[], T]
) -> Future[T]:
    """Submit `job` to the pool, propagating the caller's context variables, job group and tags."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently; wait for all, then raise the first error, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [submit(pool, spark, job) for job in jobs]
    return [future.result() for future in futures]
