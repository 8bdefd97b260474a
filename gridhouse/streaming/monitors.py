"""Streaming jobs that maintain operational metrics: hourly load and frequency alerts."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.numbers import mean
from gridhouse.functions.times import truncate_to_hour, timestamp_to_minute_number
from gridhouse.operators.intervals import sessionize_intervals
from gridhouse.operators.joins import broadcast_if_small, get_affected_rows
from gridhouse.operators.merge import (
    diff_rows,
    union_with_delivered_flag,
    union_with_stored,
)
from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.plans.steps import PreparedStep
from gridhouse.session import run_concurrently
from gridhouse.sources import tables
from gridhouse.sources.assets import SUBSTATION, asset_type_in
from gridhouse.sources.landing import Landing
from gridhouse.storage.manifest import StagedChange
from gridhouse.storage.warehouse import Warehouse
from gridhouse.streaming.sink import StreamJob

LOAD_READINGS = "substation_load_readings"
HOURLY_LOAD = "agg_substation_hourly_load"
FREQUENCY_ALERTS = "frequency_alerts"
FREQUENCY_EPISODES = "frequency_episodes"

_POINT_KEY = ("asset_type", "asset_id")


def hourly_load(
    landing: Landing, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Maintain the count, mean and peak of load readings per substation and clock hour.

    A correction can lower a peak or retract a reading, which running aggregates cannot undo. The
    latest value of every reading is therefore stored too, and used to recompute only the
    (substation, hour) groups affected by each micro-batch.
    """
    readings_df = (
        landing.stream(tables.MEASUREMENT, files_per_batch)
        .filter(asset_type_in([SUBSTATION]))
        .selectExpr(
            "asset_id AS substation_id",
            "reading_timestamp",
            "extracted_at",
            "system_load_mw",
        )
    )
    return StreamJob(
        "hourly_load",
        landing,
        [tables.MEASUREMENT],
        warehouse,
        readings_df,
        _stage_hourly_load,
    )


def frequency_excursions(
    landing: Landing,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    *,
    lowest_hz: Decimal = tables.MIN_NORMAL_HZ,
    highest_hz: Decimal = tables.MAX_NORMAL_HZ,
    longest_pause_minutes: int = 5,
) -> StreamJob:
    """Sessionize out-of-range frequency readings into episodes per monitoring point.

    New alerts are merged with stored episodes within the session gap, so a late reading can bridge
    two episodes. Alert timestamps are stored for deduplication, so redelivered readings are not
    counted twice. A correction never retracts an alert.
    """
    if longest_pause_minutes < 1:
        raise ValueError("An episode must be allowed to pause for at least a minute")
    alerts_df = (
        landing.stream(tables.MEASUREMENT, files_per_batch)
        .filter(f"frequency_hz {tables.PLAUSIBLE_FREQUENCY}")
        .filter(f"frequency_hz NOT BETWEEN {lowest_hz:f} AND {highest_hz:f}")
        .selectExpr(*_POINT_KEY, "reading_timestamp AS first_timestamp", "frequency_hz")
    )
    session_gap = f"INTERVAL '{longest_pause_minutes:d}' MINUTE"
    sources = [tables.MEASUREMENT]
    stage = partial(_stage_alerts, session_gap)
    return StreamJob(
        "frequency_excursions", landing, sources, warehouse, alerts_df, stage
    )


def _stage_hourly_load(warehouse: Warehouse, batch: DataFrame) -> PreparedStep:
    time_column = "reading_timestamp"
    reading_key = ["substation_id", time_column]
    hourly_key = ["substation_id", "hour_start"]
    period_counts = warehouse.periods_of(batch, time_column)
    hourly_key_exprs = ["substation_id", truncate_to_hour(time_column)]
    stored_readings_df = warehouse.stored(LOAD_READINGS, period_counts)
    latest_df = aggregate(
        union_with_delivered_flag(
            get_affected_rows(
                stored_readings_df, batch, hourly_key_exprs, period_counts.total()
            ),
            batch,
        ),
        reading_key,
        system_load_mw="max_by(system_load_mw, extracted_at)",
        stored_until="max(if(delivered, NULL, extracted_at))",
        extracted_at="max(extracted_at)",
    )
    latest_df = materialize(latest_df, "readings")
    reading_changes_df = latest_df.filter(
        "extracted_at IS DISTINCT FROM stored_until"
    ).selectExpr(
        "* EXCEPT (stored_until)",
        "if(stored_until IS NULL, 'inserted', 'updated') AS change",
    )
    hourly_df = aggregate(
        latest_df.filter("system_load_mw >= 0"),
        ["substation_id", f"{truncate_to_hour(time_column)} AS hour_start"],
        readings="count(*)",
        mean_load_mw=mean("system_load_mw"),
        peak_load_mw="max(system_load_mw)",
    )
    affected_hours_df = batch.selectExpr(*hourly_key_exprs).toDF(*hourly_key)
    stored_hourly_df = warehouse.stored(HOURLY_LOAD, period_counts)
    stored_hourly_df = get_affected_rows(
        stored_hourly_df, affected_hours_df, hourly_key, period_counts.total()
    )
    writes = [
        partial(
            warehouse.stage_changes, table, changes_df, key, dated_by=key[-1], order=key
        )
        for table, changes_df, key in (
            (LOAD_READINGS, reading_changes_df, reading_key),
            (
                HOURLY_LOAD,
                diff_rows(stored_hourly_df, hourly_df, hourly_key),
                hourly_key,
            ),
        )
    ]
    return PreparedStep(run_concurrently(warehouse.spark, writes))


def _stage_alerts(pause: str, warehouse: Warehouse, batch: DataFrame) -> PreparedStep:
    """Stage alerts and episodes, counting each timestamp as one reading, or zero if seen before."""
    time_column = "first_timestamp"
    alert_key = [*_POINT_KEY, time_column]
    period_counts = warehouse.periods_of(batch, time_column)
    stored_alerts_df = warehouse.stored(FREQUENCY_ALERTS, period_counts)
    stored_alerts_df = get_affected_rows(
        stored_alerts_df, batch, alert_key, period_counts.total()
    )
    deduplicated_df = aggregate(
        batch if stored_alerts_df is None else union_by_name([batch, stored_alerts_df]),
        alert_key,
        last_timestamp=time_column,
        readings="if(count(frequency_hz) = count(*), 1L, 0L)",
        min_frequency_hz="min(frequency_hz)",
        max_frequency_hz="max(frequency_hz)",
    )
    alerts_df = materialize(
        deduplicated_df.filter("min_frequency_hz IS NOT NULL"), "alerts"
    )
    new_alerts_df = alerts_df.filter("readings = 1").selectExpr(*alert_key)
    layout = {"dated_by": time_column, "order": alert_key}
    writes = [
        partial(
            warehouse.stage, FREQUENCY_ALERTS, new_alerts_df, append=True, **layout
        ),
        partial(_stage_episodes, pause, warehouse, alerts_df, period_counts.total()),
    ]
    return PreparedStep(run_concurrently(warehouse.spark, writes))


def _stage_episodes(
    pause: str, warehouse: Warehouse, alerts: DataFrame, size: int
) -> StagedChange:
    """Sessionize alerts together with nearby stored episodes and stage the resulting changes."""
    episode_aggs = {
        "first_timestamp": "min(first_timestamp)",
        "last_timestamp": "max(last_timestamp)",
        "readings": "sum(readings)",
        "min_frequency_hz": "min(min_frequency_hz)",
        "max_frequency_hz": "max(max_frequency_hz)",
    }
    # Alerts in one minute share an episode, so pre-aggregate to at most 60 rows per point per hour.
    per_minute_df = aggregate(
        alerts,
        [*_POINT_KEY, timestamp_to_minute_number("first_timestamp")],
        **episode_aggs,
    )
    stored_df = _find_nearby_episodes(pause, warehouse, alerts, size)
    intervals_df = union_with_stored(
        stored_df, per_minute_df.selectExpr(*_POINT_KEY, *episode_aggs)
    )
    sessions_df = sessionize_intervals(
        intervals_df, _POINT_KEY, "first_timestamp", f"last_timestamp + {pause}"
    )
    episodes_df = aggregate(sessions_df, [*_POINT_KEY, "spell"], **episode_aggs).drop(
        "spell"
    )
    key = [*_POINT_KEY, "last_timestamp"]
    changes_df = diff_rows(stored_df, episodes_df, key)
    return warehouse.stage_changes(
        FREQUENCY_EPISODES, changes_df, key, dated_by=key[-1], order=key
    )


def _find_nearby_episodes(
    pause: str, warehouse: Warehouse, alerts: DataFrame, size: int
) -> DataFrame | None:
    """Return stored episodes within `pause` of their monitoring point's alert time range."""
    if not (periods := warehouse.periods(FREQUENCY_EPISODES)):
        return None
    lookback_periods = warehouse.periods_of(alerts, f"first_timestamp - {pause}")
    candidate_periods = [
        period
        for period in periods
        if lookback_periods and period >= min(lookback_periods)
    ]
    time_ranges_df = aggregate(
        alerts,
        [f"{name} AS alerting_{name}" for name in _POINT_KEY],
        earliest=f"min(first_timestamp) - {pause}",
        latest=f"max(last_timestamp) + {pause}",
    )
    key_condition = " AND ".join(f"{name} = alerting_{name}" for name in _POINT_KEY)
    join_condition = F.expr(
        f"{key_condition} AND last_timestamp >= earliest AND first_timestamp <= latest"
    )
    episodes_df = warehouse.read(FREQUENCY_EPISODES, candidate_periods)
    return materialize(
        episodes_df.join(
            broadcast_if_small(time_ranges_df, size), join_condition, "left_semi"
        ),
        "near",
    )
