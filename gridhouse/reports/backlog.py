"""Daily backlog of pending events, reconstructed from the vault's version history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.operators.relational import aggregate, observe, union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.vault import mappings
from gridhouse.vault.model import Mapping
from gridhouse.vault.readers import Vault

_UNFINISHED = "scheduled_date IS NOT NULL AND actual_duration_hours IS NULL"


def event_backlog_daily(vault: Vault) -> DataFrame:
    """Return pending, new and overdue event counts and backlog age per day, event type and level.

    Versions with the same date range are pre-aggregated before being exploded into days, so the
    size of the explode is bounded by the calendar regardless of the number of events.
    """
    incidents = _read_event_versions(
        vault,
        mappings.OCCURRENCE,
        mappings.OCCURRENCE_TYPE,
        "NOT resolved_flag",
        "NULL",
    )
    orders = _read_event_versions(
        vault,
        mappings.WORK_ORDER,
        mappings.MAINTENANCE_TYPE,
        _UNFINISHED,
        "overdue_flag",
    )
    intervals = aggregate(
        union_by_name([incidents, orders]),
        ["event_type", "type_level", "is_pending", "start_date", "end_date"],
        events="count(*)",
        entering="count_if(NOT was_pending)",
        overdue="sum(overdue)",
        first_days="sum(first_day)",
        oldest="min(first_day)",
    )
    intervals, observation = observe(intervals, last_day="max(start_date)")
    pending = materialize(intervals, "backlog").filter("is_pending")
    last_day_expr = (
        f"nvl(end_date - 1, {literal(observation.get['last_day'] or date.min)})"
    )
    return aggregate(
        pending.selectExpr(
            "*", f"explode(sequence(start_date, {last_day_expr})) AS day"
        ),
        ["day", "event_type", "type_level"],
        pending="sum(events)",
        newly_pending="sum(if(day = start_date, entering, 0))",
        overdue="sum(overdue)",
        mean_age_days="sum(unix_date(day) * events - first_days) / sum(events)",
        max_age_days="max(unix_date(day) - oldest)",
    )


def _read_event_versions(
    vault: Vault,
    event_mapping: Mapping,
    type_mapping: Mapping,
    pending_expr: str,
    overdue_expr: str,
) -> DataFrame:
    version_window = "OVER (PARTITION BY hash_key ORDER BY start_date)"
    levels = vault.entries(type_mapping).selectExpr(
        "hash_key AS type_hash_key", "type_level"
    )
    versions = vault.entries(event_mapping).selectExpr(
        f"'{event_mapping.name}' AS event_type",
        "type_hash_key",
        "start_date",
        "end_date",
        f"{pending_expr} AS is_pending",
        f"lag({pending_expr}, 1, false) {version_window} AS was_pending",
        f"int({overdue_expr}) AS overdue",
        f"unix_date(min(start_date) {version_window}) AS first_day",
    )
    return versions.join(levels, "type_hash_key")
