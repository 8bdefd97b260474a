"""Validate landed rows against their tables' rules, and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.sizing import repartition_by_size
from gridhouse.session import run_concurrently
from gridhouse.sources.declarations import SourceTable
from gridhouse.sources.landing import Landing
from gridhouse.sources.tables import ALL_TABLES
from gridhouse.storage.warehouse import Warehouse

_BROKEN_RULES = "array<struct<column_name: string, rule: string>>"


def split_by_rules(rows: DataFrame, table: SourceTable) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated valid and invalid rows; the latter list violations in `broken_rules`."""
    any_violation = (
        " OR ".join(f"({rule.broken_if})" for rule in table.rules) or "false"
    )
    violation_exprs = ", ".join(
        f"if({rule.broken_if}, struct('{rule.column}', '{rule.name}'), NULL)"
        for rule in table.rules
    )
    conditions = (f"({any_violation}) IS NOT TRUE", any_violation)
    row_counts = rows.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()
    accepted, quarantined = (
        repartition_by_size(rows.filter(condition), rows.columns, row_count).distinct()
        for condition, row_count in zip(conditions, row_counts)
    )
    broken_rules_expr = f"CAST(array_compact(array({violation_exprs})) AS {_BROKEN_RULES}) AS broken_rules"
    return accepted, quarantined.selectExpr("*", broken_rules_expr)


def validate_sources(
    landing: Landing, warehouse: Warehouse, tables: Sequence[SourceTable] = ALL_TABLES
) -> DataFrame:
    """Write `accepted_<table>` and `quarantine_<table>`, and count invalid rows per violated rule.

    A missing column or a data type mismatch fails the job before anything is written.
    """
    landing.verify(tables)
    outputs = {}
    split_tasks = (
        partial(split_by_rules, landing.read(table), table) for table in tables
    )
    for table, (accepted, quarantined) in zip(
        tables, run_concurrently(landing.spark, split_tasks)
    ):
        outputs[f"accepted_{table.name}"] = accepted
        outputs[f"quarantine_{table.name}"] = quarantined
    stored = warehouse.write_together(outputs)

    def union_outputs(prefix: str, *columns: str) -> DataFrame:
        return union_by_name(
            stored[f"{prefix}_{table.name}"].selectExpr(
                f"'{table.name}' AS table_name", *columns
            )
            for table in tables
        )

    checked_counts = aggregate(
        union_by_name([union_outputs("accepted"), union_outputs("quarantine")]),
        ["table_name"],
        checked_rows="count(*)",
    )
    violation_counts = aggregate(
        union_outputs("quarantine", "inline(broken_rules)"),
        ["table_name", "column_name", "rule"],
        bad_rows="count(*)",
    )
    return violation_counts.join(checked_counts, "table_name")
