"""Reports on incidents. A ticket has one fact row per asset, so ticket counts must be distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.functions.numbers import safe_divide
from gridhouse.functions.times import minute_number, seconds_between
from gridhouse.galaxy.dimensions import OCCURRENCE_TYPES
from gridhouse.galaxy.facts import MONITORING, OCCURRENCES
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.intervals import aggregate_ranges, sessionize_intervals
from gridhouse.operators.ordering import exact_median
from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.sources import tables
from gridhouse.sources.assets import METERED_KINDS
from gridhouse.sources.landing import Landing

IS_OUTAGE = "category = 'Outage'"

# Block sizes of 1, 16, 256, 4,096 and 65,536 minutes cover even decades-long tickets in few blocks.
_BLOCK_LEVELS = 5


def occurrence_type_frequency(galaxy: GalaxyReader) -> DataFrame:
    """Rank all occurrence types by ticket count, including types with no tickets."""
    counts = aggregate(
        galaxy.fact(OCCURRENCES),
        ["type_code"],
        tickets="count(DISTINCT ticket_number)",
        asset_rows="count(*)",
    )
    types = galaxy.entries(OCCURRENCE_TYPES).join(counts, "type_code", "left")
    # Unpartitioned windows are safe here: there is only one row per type catalogue entry.
    return types.fillna(0, ["tickets", "asset_rows"]).selectExpr(
        "type_code",
        "category",
        "subtype",
        "type_level AS severity_level",
        "tickets",
        "asset_rows",
        f"{safe_divide('tickets', 'sum(tickets) OVER ()')} AS share",
        "rank() OVER (ORDER BY tickets DESC) AS frequency_rank",
    )


def outage_duration(galaxy: GalaxyReader) -> DataFrame:
    """Return the mean, exact median and maximum outage duration, per severity and overall."""
    outages = galaxy.fact(OCCURRENCES).filter(IS_OUTAGE)
    per_severity = aggregate(
        outages,
        ["type_level", "if(duration_minutes >= 0, duration_minutes, NULL) AS minutes"],
        tickets="count(DISTINCT ticket_number)",
    )
    group_columns = ["is_total", "severity_level"]
    total_exprs = "true AS is_total, 'ALL' AS severity_level"
    rollup_levels = f"array(struct(false AS is_total, type_level AS severity_level), struct({total_exprs}))"
    histogram = materialize(
        aggregate(
            per_severity.selectExpr("*", f"inline({rollup_levels})"),
            [*group_columns, "minutes"],
            tickets="sum(tickets)",
        ),
        "durations",
    )
    timed_ticket_count = "sum(if(minutes IS NULL, 0, tickets))"
    summary = aggregate(
        union_by_name(
            [
                histogram,
                outages.sparkSession.sql(f"SELECT {total_exprs}, 0L AS tickets"),
            ]
        ),
        group_columns,
        tickets="sum(tickets)",
        timed_tickets=timed_ticket_count,
        mean_minutes=safe_divide("sum(minutes * tickets)", timed_ticket_count),
        max_minutes="max(minutes)",
    )
    medians = exact_median(
        histogram.filter("minutes IS NOT NULL"),
        group_columns,
        "minutes",
        "tickets",
        bucket_width=100,
    )
    return summary.join(medians, group_columns, "left").selectExpr(
        *group_columns,
        "tickets",
        "timed_tickets",
        "mean_minutes",
        "median AS median_minutes",
        "max_minutes",
    )


def occurrence_telemetry(galaxy: GalaxyReader) -> DataFrame:
    """Aggregate the telemetry of each affected substation or line over an incident's duration."""
    asset_key = ["asset_code", "asset_type"]
    minute_expr = minute_number("day", "sk_time_of_day")
    incidents = (
        galaxy.fact(OCCURRENCES, METERED_KINDS)
        .filter("duration_minutes >= 0")
        .selectExpr(
            "ticket_number",
            *asset_key,
            f"{minute_expr} AS low",
            f"{minute_expr} + bigint(floor(duration_minutes)) AS high",
        )
    )
    incidents = materialize(incidents, "incidents")
    affected_assets = galaxy.asset_lookup(METERED_KINDS).join(
        incidents, asset_key, "left_semi"
    )
    readings = galaxy.fact_about(MONITORING, affected_assets).selectExpr(
        *asset_key,
        f"{minute_expr} AS position",
        "1L AS readings",
        "frequency_hz AS min_frequency_hz",
        "frequency_hz AS max_frequency_hz",
        "voltage_kv AS min_voltage_kv",
    )
    readings = materialize(readings, "readings")
    min_max_measures = {
        "min_frequency_hz": "min",
        "max_frequency_hz": "max",
        "min_voltage_kv": "min",
    }
    measures = {"readings": "sum", **min_max_measures}
    incident_stats = aggregate_ranges(
        incidents, readings, asset_key, measures, levels=_BLOCK_LEVELS
    )
    return incident_stats.selectExpr(
        "ticket_number",
        "asset_type",
        "asset_code",
        "nvl(readings, 0) AS readings",
        *min_max_measures,
    )


def asset_downtime(landing: Landing) -> DataFrame:
    """Return each asset's downtime and mean time between outages, merging overlapping tickets.

    Reads the latest landed version of each ticket, so assets not in the warehouse are included.
    """
    outage_types = (
        landing.current(tables.TYPE_CATALOG)
        .filter(f"{tables.OCCURRENCE_TYPES.where} AND {IS_OUTAGE}")
        .selectExpr("type_id AS occurrence_type_id")
    )
    outages = (
        landing.current(tables.GRID_OCCURRENCE)
        .filter("end_datetime > start_datetime")
        .join(outage_types, "occurrence_type_id", "left_semi")
        .selectExpr("occurrence_id", "start_datetime", "end_datetime")
    )
    asset_key = ["asset_type", "asset_id"]
    occurrence_assets = (
        landing.read(tables.OCCURRENCE_ASSET).drop("extracted_at").distinct()
    )
    intervals = aggregate(
        occurrence_assets.join(materialize(outages, "outages"), "occurrence_id"),
        [*asset_key, "start_datetime"],
        end_datetime="max(end_datetime)",
        tickets="count(*)",
    )
    merged_intervals = aggregate(
        sessionize_intervals(
            materialize(intervals, "intervals"),
            asset_key,
            "start_datetime",
            "end_datetime",
        ),
        [*asset_key, "spell"],
        spell_end="max(end_datetime)",
        tickets="sum(tickets)",
    )
    duration_seconds = seconds_between("spell", "spell_end")
    uptime_seconds = (
        f"{seconds_between('min(spell)', 'max(spell_end)')} - sum({duration_seconds})"
    )
    return aggregate(
        merged_intervals,
        asset_key,
        tickets="sum(tickets)",
        spells="count(*)",
        downtime_minutes=f"double(sum({duration_seconds})) / 60",
        longest_spell_minutes=f"double(max({duration_seconds})) / 60",
        mean_minutes_between=safe_divide(uptime_seconds, "60 * (count(*) - 1)"),
    )
