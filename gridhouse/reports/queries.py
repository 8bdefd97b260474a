"""Report entry points that query a landing directory directly, without a warehouse load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridhouse.galaxy.readers import LiveGalaxy
from gridhouse.reports import (
    backlog,
    estimates,
    fleet,
    generation,
    incidents,
    maintenance,
    monitoring,
    scorecards,
    transmission,
)
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.readers import LiveVault


def plant_energy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return energy, peak output and mean capacity factor per plant and month.

    Each one-minute reading contributes 1/60 MWh per MW; missing minutes contribute nothing.
    """
    return generation.plant_energy(LiveGalaxy.over(spark, landing_dir))


def plant_generation_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top ten and bottom ten plants by energy generated.

    Plants without readings are excluded. Names and types come from each plant's current version.
    """
    return generation.plant_generation_ranking(LiveGalaxy.over(spark, landing_dir))


def generation_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return daily energy per plant type, with its change, seven-day mean and share of the mix.

    Days without readings are skipped so that missing data is not mistaken for a drop in output.
    """
    return generation.generation_trend(LiveGalaxy.over(spark, landing_dir))


def generation_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write generation per state by day, month, year and overall to a scratch warehouse.

    Dashboards read these small aggregates instead of minute-level data. Energy is additive across
    levels; the capacity factor is always averaged over the minute-level readings.
    """
    galaxy = LiveGalaxy.over(spark, landing_dir)
    return generation.store_generation_rollup(galaxy, Warehouse.in_scratch(spark))


def generation_interpolation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each plant's minute-level time series, with gaps of up to five minutes filled.

    Warehouse loads do not fill gaps. Short gaps are treated as dropped messages and linearly
    interpolated; longer gaps could indicate an outage and are left unfilled.
    """
    return generation.generation_interpolation(LiveGalaxy.over(spark, landing_dir))


def top_flow_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top twenty lines by peak flow.

    Each row includes the line's endpoints, its mean flow and the first minute it reached its peak.
    """
    return transmission.top_flow_lines(LiveGalaxy.over(spark, landing_dir))


def transmission_bottlenecks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flag lines in the top quartile for both flow and loss ratio.

    The source has no line ratings, so each line is compared with other lines rather than with its
    capacity.
    """
    return transmission.transmission_bottlenecks(LiveGalaxy.over(spark, landing_dir))


def frequency_compliance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the share of frequency readings within operating limits per day and shift.

    Readings outside 45 to 65 Hz are sensor faults. They are counted separately and do not lower the
    compliance rate.
    """
    return monitoring.frequency_compliance(LiveGalaxy.over(spark, landing_dir))


def grid_stability_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return daily frequency spread, reliability and voltage deviation.

    Voltage is compared with the asset's nominal voltage as of that day. Implausible values are
    excluded independently for each measure.
    """
    return monitoring.grid_stability_daily(LiveGalaxy.over(spark, landing_dir))


def area_restricted_monitoring(
    spark: SparkSession, landing_dir: str, *, areas: Sequence[str] = ("Coast", "Delta")
) -> DataFrame:
    """Return the monitoring rows visible to a user authorized for the given control areas.

    Rows without a state or area are excluded. If `areas` is empty, no rows are returned.
    """
    return monitoring.area_restricted_monitoring(
        LiveGalaxy.over(spark, landing_dir), areas
    )


def area_peak_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the daily coincident peak load for each control area.

    Load is summed across substations per minute. Summing individual peaks would overstate the
    result because substations peak at different times.
    """
    return monitoring.area_peak_load(LiveGalaxy.over(spark, landing_dir))


def area_load_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return mean and peak load per control area, time-of-day period and day type."""
    return monitoring.area_load_profile(LiveGalaxy.over(spark, landing_dir))


def occurrence_type_frequency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank occurrence types by ticket count.

    Each ticket is counted once, under its latest type, regardless of how many assets it affects.
    """
    return incidents.occurrence_type_frequency(LiveGalaxy.over(spark, landing_dir))


def outage_duration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return mean, median and maximum outage duration, per severity and overall.

    Each ticket is counted once. Open tickets and tickets that end before they start are included in
    the counts but excluded from the duration statistics.
    """
    return incidents.outage_duration(LiveGalaxy.over(spark, landing_dir))


def occurrence_telemetry(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return frequency and voltage extremes for each affected asset during each incident.

    Use this to cross-check tickets against telemetry. Tickets without readings are retained with a
    count of 0.
    """
    return incidents.occurrence_telemetry(LiveGalaxy.over(spark, landing_dir))


def asset_downtime(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return downtime and mean time between outages for each asset.

    Overlapping or adjacent outage intervals are merged first to avoid double counting.
    """
    return incidents.asset_downtime(Landing(spark, landing_dir))


def overdue_maintenance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize overdue work orders and their cost by month, category and priority.

    Each order is counted once, regardless of how many assets it affects. An `hours_ratio` above 1
    means that completed work took longer than planned.
    """
    return maintenance.overdue_maintenance(LiveGalaxy.over(spark, landing_dir))


def failures_after_maintenance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Match each equipment failure to the last completed maintenance on the same asset.

    A short gap suggests poor work quality; a long gap suggests maintenance is too infrequent.
    """
    return maintenance.failures_after_maintenance(LiveGalaxy.over(spark, landing_dir))


def lowest_availability_assets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ten plants, substations and lines with the lowest availability.

    Assets are ranked by mean availability, ignoring days without a value.
    """
    return fleet.lowest_availability_assets(LiveGalaxy.over(spark, landing_dir))


def assets_in_operation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize the assets in operation and their plant capacity per day.

    Operating status comes from the daily snapshot, not from the master data.
    """
    return fleet.assets_in_operation(LiveGalaxy.over(spark, landing_dir))


def assets_as_of_date(
    spark: SparkSession, landing_dir: str, *, day: date = date(2026, 1, 7)
) -> DataFrame:
    """Return each asset's version as of `day` alongside its current version.

    The as-of columns are null for assets that had no version on that day.
    """
    return fleet.assets_as_of_date(LiveGalaxy.over(spark, landing_dir), day)


def asset_change_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return every change to capacity, voltage, operator or status, with old and new values."""
    return fleet.asset_change_log(LiveGalaxy.over(spark, landing_dir))


def critical_substations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank substations by incidents, overdue maintenance and days out of service.

    Critical incident count is the primary sort key. Substations without fact rows are included, and
    ties share a rank.
    """
    return scorecards.critical_substations(LiveGalaxy.over(spark, landing_dir))


def state_daily_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write a daily scorecard per state, built from all six fact tables, to a scratch warehouse.

    Each incident or work order is counted once in every state it affects.
    """
    galaxy = LiveGalaxy.over(spark, landing_dir)
    return scorecards.store_state_daily_scorecard(galaxy, Warehouse.in_scratch(spark))


def state_monthly_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a monthly scorecard per state, built from all six fact tables."""
    return scorecards.state_monthly_scorecard(LiveGalaxy.over(spark, landing_dir))


def event_backlog_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return historical daily counts of unresolved incidents and open or overdue work orders.

    Fact tables hold only an event's latest state, so this reads version history from the vault. A
    reopened ticket counts as new again, but its age is measured from its first version.
    """
    return backlog.event_backlog_daily(LiveVault(Landing(spark, landing_dir)))


def approx_telemetry_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return approximate daily percentiles of frequency, load and line flow from current readings.

    Each estimate is an observed value with a rank error of at most 0.1% of that day's reading
    count.
    """
    return estimates.telemetry_quantiles(
        Landing(spark, landing_dir).current(tables.MEASUREMENT)
    )


def approx_reporting_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate distinct reporting points and point-minutes per day, per month and overall.

    Duplicates and corrections do not inflate the estimates. The standard error is under 1%.
    """
    return estimates.reporting_coverage(
        Landing(spark, landing_dir).read(tables.MEASUREMENT)
    )
