"""Reports on frequency, voltage and load."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.numbers import mean, safe_divide
from gridhouse.galaxy.facts import MONITORING
from gridhouse.galaxy.generated import is_peak, is_weekend, period_of_day, shift_of
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.relational import aggregate
from gridhouse.sources.assets import SUBSTATION
from gridhouse.sources.tables import (
    MAX_NORMAL_HZ,
    MIN_NORMAL_HZ,
    PLAUSIBLE_FREQUENCY,
    PLAUSIBLE_RELIABILITY,
)

_VALID_FREQUENCY = f"if(frequency_hz {PLAUSIBLE_FREQUENCY}, frequency_hz, NULL)"


def frequency_compliance(
    galaxy: GalaxyReader,
    lowest_hz: Decimal = MIN_NORMAL_HZ,
    highest_hz: Decimal = MAX_NORMAL_HZ,
) -> DataFrame:
    """Count invalid readings and readings below, within and above the limits, per day and shift."""
    within_count = (
        f"count_if({_VALID_FREQUENCY} BETWEEN {lowest_hz:f} AND {highest_hz:f})"
    )
    return aggregate(
        galaxy.fact(MONITORING).filter("frequency_hz IS NOT NULL"),
        ["day", f"{shift_of('(sk_time_of_day DIV 60)')} AS shift"],
        invalid_readings=f"count_if({_VALID_FREQUENCY} IS NULL)",
        below_readings=f"count_if({_VALID_FREQUENCY} < {lowest_hz:f})",
        within_readings=within_count,
        above_readings=f"count_if({_VALID_FREQUENCY} > {highest_hz:f})",
        within_pct=safe_divide(f"100 * {within_count}", f"count({_VALID_FREQUENCY})"),
    )


def grid_stability_daily(galaxy: GalaxyReader) -> DataFrame:
    """Return daily frequency statistics, mean reliability and voltage deviation from nominal."""
    reliability = (
        f"if(reliability_index {PLAUSIBLE_RELIABILITY}, reliability_index, NULL)"
    )
    deviation = safe_divide("100 * abs(double(voltage_kv) - double(rating))", "rating")
    return aggregate(
        galaxy.fact(MONITORING),
        ["day"],
        readings="count(*)",
        mean_frequency_hz=mean(_VALID_FREQUENCY),
        stddev_frequency_hz=f"stddev_samp(double({_VALID_FREQUENCY}))",
        mean_reliability=mean(reliability),
        mean_voltage_deviation_pct=f"avg(if(voltage_kv > 0 AND rating > 0, {deviation}, NULL))",
    )


def area_restricted_monitoring(galaxy: GalaxyReader, areas: Sequence[str]) -> DataFrame:
    """Return monitoring rows for the given control areas. Rows without an area are excluded."""
    area_filter = F.col("control_area").isin(list(areas))
    versions = galaxy.asset_lookup(MONITORING.kinds, with_states=True).filter(
        area_filter
    )
    # Filter again, since a line has no area on dates before its origin's first version.
    readings = galaxy.fact_about(MONITORING, versions).filter(area_filter)
    return readings.selectExpr(
        *MONITORING.time_keys,
        "asset_type",
        "asset_code",
        "state_code",
        "control_area",
        *MONITORING.measures,
    )


def area_peak_load(galaxy: GalaxyReader) -> DataFrame:
    """Return each control area's daily coincident peak load and the first minute it occurred."""
    peaks = aggregate(
        _area_loads(galaxy),
        ["control_area", "day"],
        peak="max(struct(load, -sk_time_of_day AS earliness, sk_time_of_day, substations))",
    )
    return peaks.selectExpr(
        "control_area",
        "day",
        "peak.load AS peak_load_mw",
        "peak.sk_time_of_day AS peak_time_of_day",
        "peak.substations AS substations_at_peak",
        f"{is_peak('peak.sk_time_of_day DIV 60')} AS in_peak_period",
    )


def area_load_profile(galaxy: GalaxyReader) -> DataFrame:
    """Return each control area's coincident load by period of day, for weekdays and weekends.

    `load_factor` is the ratio of mean to peak load; lower values indicate sharper demand peaks.
    """
    return aggregate(
        _area_loads(galaxy),
        [
            "control_area",
            f"{is_weekend('day')} AS is_weekend",
            f"{period_of_day('sk_time_of_day DIV 60')} AS period_of_day",
        ],
        minutes="count(*)",
        mean_load_mw=mean("load"),
        peak_load_mw="max(load)",
        load_factor=safe_divide(mean("load"), "max(load)"),
    )


def _area_loads(galaxy: GalaxyReader) -> DataFrame:
    """Sum the load of reporting substations per control area and minute."""
    loads = galaxy.fact(MONITORING, [SUBSTATION], with_states=True).filter(
        "system_load_mw IS NOT NULL AND control_area IS NOT NULL"
    )
    return aggregate(
        loads,
        ["control_area", "day", "sk_time_of_day"],
        load="sum(system_load_mw)",
        substations="count(*)",
    )
