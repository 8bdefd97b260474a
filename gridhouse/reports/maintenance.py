"""Reports on work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.functions.numbers import safe_divide
from gridhouse.functions.times import month_key
from gridhouse.galaxy.facts import MAINTENANCE, OCCURRENCES
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.ordering import preceding_rows_window
from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.scratch import materialize


def overdue_maintenance(galaxy: GalaxyReader) -> DataFrame:
    """Return overdue orders, costs and actual-to-planned hours per month, category and priority."""
    group_columns = ["year_month", "category", "priority_level"]
    orders = galaxy.fact(MAINTENANCE).selectExpr(
        "order_number",
        f"{month_key('day')} AS year_month",
        "category",
        "type_level AS priority_level",
        "overdue_flag = 'Y' AS is_overdue",
        "cost",
        "planned_duration_hours AS planned",
        "actual_duration_hours AS actual",
    )
    valid_hours_filter = "FILTER (WHERE actual IS NOT NULL AND planned > 0)"
    return aggregate(
        orders.distinct(),
        group_columns,
        orders="count(*)",
        overdue_orders="count_if(is_overdue)",
        overdue_share=safe_divide("count_if(is_overdue)", "count(*)"),
        total_cost="nvl(sum(cost), 0)",
        overdue_cost="nvl(sum(cost) FILTER (WHERE is_overdue), 0)",
        hours_ratio=safe_divide(
            f"sum(actual) {valid_hours_filter}", f"sum(planned) {valid_hours_filter}"
        ),
    )


def failures_after_maintenance(galaxy: GalaxyReader) -> DataFrame:
    """Join each equipment failure to the asset's latest completed maintenance before that day.

    Both sides are first aggregated to one row per asset and day, which avoids join fan-out and
    large window partitions for assets with many failures and orders.
    """
    asset_key = ["asset_type", "asset_code"]
    failures = materialize(
        galaxy.fact(OCCURRENCES)
        .filter("category = 'Equipment Failure'")
        .selectExpr("ticket_number", *asset_key, "day"),
        "failures",
    )
    completed_orders = (
        galaxy.fact(MAINTENANCE)
        .filter("actual_duration_hours IS NOT NULL")
        .selectExpr(*asset_key, "day", "struct(day, order_number, category) AS work")
    )
    asset_days = aggregate(
        union_by_name([failures, completed_orders]),
        [*asset_key, "day"],
        work="max(work)",
    )
    last_maintenance = asset_days.selectExpr(
        *asset_key,
        "day",
        f"max(work) {preceding_rows_window(asset_key, 'day')} AS last_work",
    )
    return failures.join(last_maintenance, [*asset_key, "day"]).selectExpr(
        "ticket_number",
        *asset_key,
        "day AS failure_date",
        "last_work.order_number",
        "last_work.category AS maintenance_category",
        "datediff(day, last_work.day) AS days_since",
    )
