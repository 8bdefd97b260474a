"""Audit log storage: each record is the `audit` field of an immutable JSON file.

When a step publishes changes, its audit record is embedded in the manifest, so both are committed
atomically. Failed and no-op steps each get a separate file. Writing a record does not require a
Spark job, so failures are logged even when no executors are available.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridhouse.files import HadoopDirectory

AUDIT_TABLE = "load_audit"

_SCHEMA = """audit struct<
    run_no int, stage string, step string, step_order int, source string, targets array<string>,
    extracted_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz,
    execution_seconds decimal(14,3), status string, rows_processed bigint, error_message string,
    changes array<struct<table_name: string, inserted: bigint, closed: bigint, updated: bigint,
                         deleted: bigint, unchanged: bigint, kept: bigint>>
>"""


def read_audit(spark: SparkSession, folders: Iterable[HadoopDirectory]) -> DataFrame:
    """Read audit records from the JSON files in the given folders."""
    paths = [folder.path for folder in folders if folder.names()]
    raw_df = spark.read.schema(_SCHEMA).json(paths, recursiveFileLookup=True)
    return raw_df.filter("audit IS NOT NULL").select("audit.*")
