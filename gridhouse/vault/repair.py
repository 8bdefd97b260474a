"""Repair history tables that were loaded without enforcing one open version per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from gridhouse.operators.constraints import enforce_constraints, report_violations
from gridhouse.operators.history import (
    find_keys_with_multiple_open_versions,
    repair_versions,
)
from gridhouse.operators.scratch import materialize_and_count
from gridhouse.session import run_concurrently
from gridhouse.storage.warehouse import Warehouse


def repair_history(warehouse: Warehouse, table: str, key: Sequence[str]) -> DataFrame:
    """Keep the last change per key and day, and end-date each version at the next one's start.

    Removed versions are archived in `removed_<table>`, which is published in the same step. Nothing
    is published if a key would still have multiple open versions, or if the history is already
    valid. Returns every original version with the action assigned by `repair_versions`.
    """
    history = warehouse.read(table)
    entry = warehouse.entry(table)
    is_changed = "action = 'removed' OR end_date IS DISTINCT FROM old_end_date"
    classified, changed_count = materialize_and_count(
        repair_versions(history, key), "repair", is_changed
    )
    if changed_count:
        retained = classified.filter("action != 'removed'").select(history.columns)
        removed = classified.filter("action = 'removed'").drop("end_date", "action")
        writes = [
            partial(
                warehouse.stage,
                table,
                retained,
                dated_by=entry.dated_by,
                order=entry.order,
            ),
            partial(warehouse.stage, f"removed_{table}", removed, append=True),
        ]
        staged_history, staged_archive = run_concurrently(warehouse.spark, writes)
        invalid_keys = find_keys_with_multiple_open_versions(
            warehouse.preview(staged_history), key
        )
        enforce_constraints(
            table, [report_violations(invalid_keys, "one open version", key)]
        )
        warehouse.publish([staged_history, staged_archive])
    return classified
