"""Reports on asset availability and status history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.functions.numbers import ratio_sort_key, safe_divide
from gridhouse.galaxy.dimensions import label_versions, get_tracked_attributes
from gridhouse.galaxy.facts import ASSET_STATUS
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.ordering import top_k
from gridhouse.operators.relational import aggregate
from gridhouse.operators.temporal import valid_on
from gridhouse.sources.assets import ALL_KINDS, PLANT, asset_type_in
from gridhouse.vault.readers import ASSET_KEY_COLUMNS


def lowest_availability_assets(galaxy: GalaxyReader, places: int = 10) -> DataFrame:
    """Return the least available assets per type, breaking ties by most days, then lowest code."""
    totals = aggregate(
        galaxy.fact(ASSET_STATUS).filter("availability_pct IS NOT NULL"),
        ["asset_type", "asset_code"],
        availability="sum(availability_pct)",
        days="count(*)",
        days_out="count_if(in_operation_flag = 'N')",
    )
    order_by = f"{ratio_sort_key('availability * 100', 'days')}, days DESC, asset_code"
    return top_k(totals, places, order_by, per=["asset_type"]).selectExpr(
        "asset_type",
        "position",
        "asset_code",
        f"{safe_divide('availability', 'days')} AS mean_availability_pct",
        "days",
        "days_out",
    )


def assets_in_operation(galaxy: GalaxyReader) -> DataFrame:
    """Count operating assets per day and asset type, and sum the operating capacity of plants."""
    is_operating = "in_operation_flag = 'Y'"
    capacity = f"nvl(sum(rating) FILTER (WHERE {is_operating}), 0)"
    return aggregate(
        galaxy.fact(ASSET_STATUS),
        ["day", "asset_type"],
        assets="count(*)",
        in_operation=f"count_if({is_operating})",
        in_operation_pct=safe_divide(f"100 * count_if({is_operating})", "count(*)"),
        operating_capacity_mw=f"if({asset_type_in([PLANT])}, {capacity}, NULL)",
    )


def assets_as_of_date(galaxy: GalaxyReader, day: date) -> DataFrame:
    """Return each asset's status and rating as of `day`, alongside the current values."""
    latest_version = "max(struct(version_start AS start, status, rating))"
    assets = aggregate(
        label_versions(galaxy.asset_versions(ALL_KINDS), "hash_key"),
        [*ASSET_KEY_COLUMNS, "asset_code"],
        past=f"{latest_version} FILTER (WHERE {valid_on(literal(day), 'version_start', 'version_end')})",
        present=f"{latest_version} FILTER (WHERE version_end IS NULL)",
    )
    fields = ("start", "status", "rating")
    return assets.selectExpr(
        "asset_type",
        "asset_code",
        *(f"past.{name} AS {name}_then" for name in fields),
        *(f"present.{name} AS {name}_now" for name in fields),
        "past.start IS DISTINCT FROM present.start AS changed",
    )


def asset_change_log(galaxy: GalaxyReader) -> DataFrame:
    """Return one row per tracked attribute that changed between consecutive dimension versions.

    Values are cast to strings. `days_since_previous` is how long the previous version was valid.
    """
    version_window = (
        f"OVER (PARTITION BY {', '.join(ASSET_KEY_COLUMNS)} ORDER BY start_date)"
    )
    comparisons = ", ".join(
        f"struct('{name}' AS attribute, string(lag({name}) {version_window}) AS old_value, "
        f"string({name}) AS new_value)"
        for name in get_tracked_attributes(ALL_KINDS)
    )
    return (
        galaxy.asset_versions(ALL_KINDS)
        .selectExpr(
            "asset_type",
            "asset_code",
            "start_date AS changed_on",
            f"datediff(start_date, lag(start_date) {version_window}) AS days_since_previous",
            f"array({comparisons}) AS comparisons",
        )
        .selectExpr("* EXCEPT (comparisons)", "inline(comparisons)")
        .filter(
            "days_since_previous IS NOT NULL AND old_value IS DISTINCT FROM new_value"
        )
    )
