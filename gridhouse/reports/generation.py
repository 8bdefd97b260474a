"""Reports on plant generation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.functions.numbers import mean, megawatt_hours, safe_divide
from gridhouse.functions.times import (
    GRAIN_FORMATS,
    minute_number,
    minute_number_to_timestamp,
    month_key,
    periods_of,
)
from gridhouse.galaxy.facts import GENERATION
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.ordering import top_k
from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.operators.series import interpolate
from gridhouse.sources.assets import PLANT
from gridhouse.storage.warehouse import Warehouse


def plant_energy(galaxy: GalaxyReader) -> DataFrame:
    """Return energy, peak output and mean capacity factor per plant and month."""
    return aggregate(
        galaxy.fact(GENERATION),
        ["asset_code AS plant_code", f"{month_key('day')} AS year_month"],
        minutes="count(*)",
        energy_mwh=megawatt_hours("sum(generation_output_mw)"),
        peak_output_mw="max(generation_output_mw)",
        mean_capacity_factor_pct=mean("capacity_factor_pct"),
    )


def plant_generation_ranking(galaxy: GalaxyReader, places: int = 10) -> DataFrame:
    """Return the top and bottom plants by total generation, breaking ties by lowest code."""
    totals = aggregate(
        galaxy.fact(GENERATION),
        ["asset_code AS plant_code"],
        output="sum(generation_output_mw)",
    )
    totals_by_side = totals.selectExpr(
        "*", "explode(array('highest', 'lowest')) AS side"
    )
    order_by = "if(side = 'highest', -output, output), plant_code"
    ranked = materialize(
        top_k(totals_by_side, places, order_by, per=["side"]), "ranked"
    )
    plants = galaxy.current_versions(
        PLANT, {row.plant_code for row in ranked.collect()}
    )
    return ranked.join(plants, "plant_code").selectExpr(
        "side",
        "position",
        "plant_code",
        "plant_name",
        "plant_type",
        f"{megawatt_hours('output')} AS energy_mwh",
    )


def generation_trend(galaxy: GalaxyReader) -> DataFrame:
    """Return daily energy, day-over-day change, 7-day moving average and share per plant type.

    Windows range over calendar days; days without readings are skipped, not treated as zero.
    """
    daily = aggregate(
        galaxy.fact(GENERATION),
        ["day", "plant_type"],
        output="sum(generation_output_mw)",
    )
    window_prefix = "PARTITION BY plant_type ORDER BY unix_date(day) RANGE BETWEEN"
    previous_day_output = (
        f"max(output) OVER ({window_prefix} 1 PRECEDING AND 1 PRECEDING)"
    )
    moving_avg_7d = (
        f"avg(double(output)) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW)"
    )
    return daily.selectExpr(
        "day",
        "plant_type",
        f"{megawatt_hours('output')} AS energy_mwh",
        f"{megawatt_hours(f'output - {previous_day_output}')} AS change_mwh",
        f"{megawatt_hours(moving_avg_7d)} AS mean_7d_mwh",
        f"{safe_divide('output', 'sum(output) OVER (PARTITION BY day)')} AS share",
    )


def generation_rollup(galaxy: GalaxyReader) -> DataFrame:
    """Roll up generation per state by day, month, year and overall.

    The fact is scanned once and pre-aggregated per plant and day; all four grains derive from that.
    """
    plant_days = aggregate(
        galaxy.fact(GENERATION, with_states=True),
        ["state_code", "asset_code", "day"],
        minutes="count(*)",
        output="sum(generation_output_mw)",
        available="sum(available_capacity_mw)",
        factor_sum="sum(capacity_factor_pct)",
        factor_count="count(capacity_factor_pct)",
    )
    return aggregate(
        plant_days.selectExpr("*", periods_of("day")),
        ["state_code", "grain", "period"],
        minutes="sum(minutes)",
        plants="count(DISTINCT asset_code)",
        energy_mwh=megawatt_hours("sum(output)"),
        available_mwh=megawatt_hours("sum(available)"),
        mean_capacity_factor_pct=safe_divide("sum(factor_sum)", "sum(factor_count)"),
    )


def store_generation_rollup(galaxy: GalaxyReader, warehouse: Warehouse) -> DataFrame:
    """Write each grain of the rollup to `agg_generation_<grain>`, and return their union."""
    rollup = materialize(generation_rollup(galaxy), "rollup")
    outputs = {
        f"agg_generation_{grain}": rollup.filter(f"grain = '{grain}'")
        for grain in GRAIN_FORMATS
    }
    return union_by_name(warehouse.write_together(outputs).values())


def generation_interpolation(galaxy: GalaxyReader, longest_hole: int = 5) -> DataFrame:
    """Linearly interpolate gaps of up to `longest_hole` minutes in each plant's output series."""
    series = galaxy.fact(GENERATION).selectExpr(
        "asset_code AS plant_code",
        f"{minute_number('day', 'sk_time_of_day')} AS minute",
        "generation_output_mw AS output_mw",
    )
    return interpolate(
        series, "plant_code", "minute", "output_mw", longest_hole
    ).selectExpr(
        "plant_code",
        f"{minute_number_to_timestamp('minute')} AS minute_start",
        "output_mw",
        "interpolated",
    )
