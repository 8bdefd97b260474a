"""Source-to-fact reconciliation: count readings and snapshots as loaded or dropped, by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.functions.times import (
    MINUTES_PER_HOUR,
    day_of,
    minute_bitmask,
    timestamp_to_minute_number,
    minute_number_to_timestamp,
    time_into_minute,
)
from gridhouse.galaxy import facts
from gridhouse.galaxy.readers import GalaxyReader
from gridhouse.operators.relational import aggregate, union_by_name, with_columns
from gridhouse.operators.sizing import repartition_by_size
from gridhouse.sources import tables
from gridhouse.sources.assets import ALL_KINDS, PLANT, asset_type_in
from gridhouse.sources.declarations import SourceTable
from gridhouse.sources.landing import Landing

METER_KEY = ("feed", "asset_type", "asset_id")
_RECONCILED_FACTS = (facts.GENERATION, facts.MONITORING, facts.ASSET_STATUS)


def read_feed_with_meter_key(landing: Landing, feed: SourceTable) -> DataFrame:
    """Read a feed's raw rows with the `METER_KEY` columns, including rows for unknown assets."""
    df = landing.read(feed)
    if feed is tables.GENERATION_READING:
        df = df.selectExpr("*", PLANT.label, "plant_id AS asset_id")
    return df.selectExpr(f"'{feed.name}' AS feed", "*")


def reconcile(landing: Landing, galaxy: GalaxyReader) -> DataFrame:
    """Count delivered rows per feed and day, by the first reason that excludes them from a fact.

    In order, the reasons are: a duplicate, a superseded delivery, an unknown asset, a date before
    the asset's first version, and a later reading in the same minute. All other rows are `loaded`.
    """
    first_versions = aggregate(
        galaxy.asset_versions(ALL_KINDS),
        ["asset_type", "source_id AS id"],
        first_version="min(start_date)",
    )
    assets = (
        landing.known_assets(ALL_KINDS)
        .join(first_versions, ["asset_type", "id"], "left")
        .selectExpr("asset_type", "id AS asset_id", "first_version", "true AS is_known")
    )
    classified = (
        _hourly_counts(landing)
        .join(assets, ["asset_type", "asset_id"], "left")
        .selectExpr(
            "*",
            """CASE WHEN NOT is_allowed OR is_known IS NULL THEN 'unresolved'
                    WHEN day >= first_version THEN 'versioned'
                    ELSE 'no_version' END AS verdict""",
        )
    )
    return aggregate(
        classified,
        ["feed", "day"],
        delivered="sum(copies)",
        repeated="sum(copies - deliveries)",
        superseded="sum(deliveries - records)",
        unresolved="sum(if(verdict = 'unresolved', records, 0))",
        no_version="sum(if(verdict = 'no_version', records, 0))",
        same_minute="sum(if(verdict = 'versioned', records - slots, 0))",
        loaded="sum(if(verdict = 'versioned', slots, 0))",
    )


def _hourly_counts(landing: Landing) -> DataFrame:
    """Count total rows and distinct deliveries, records and minute slots per meter and hour.

    Distinct counts use a bitmask with one bit per minute of the hour. This does not compress
    snapshots or readings that are not minute-aligned, so the input is repartitioned to bound the
    task size of all three aggregations.
    """
    delivered = union_by_name(
        read_feed_with_meter_key(landing, fact.feed.source).selectExpr(
            *METER_KEY,
            f"{asset_type_in(fact.kinds)} AS is_allowed",
            f"CAST({fact.moment} AS TIMESTAMP_NTZ) AS moment",
            "extracted_at",
        )
        for fact in _RECONCILED_FACTS
    )
    with_time_parts = with_columns(
        delivered,
        minute=timestamp_to_minute_number("moment"),
        delay=time_into_minute("moment"),
    )
    with_time_parts = with_columns(
        with_time_parts, hour=f"minute DIV {MINUTES_PER_HOUR}"
    )
    meter_columns = [*METER_KEY, "is_allowed"]
    per_extract = aggregate(
        repartition_by_size(with_time_parts, ["asset_id", "hour"], delivered.count()),
        [*meter_columns, "hour", "delay", "extracted_at"],
        copies="count(*)",
        mask=minute_bitmask("minute"),
    )
    per_delay = aggregate(
        per_extract,
        [*meter_columns, "hour", "delay"],
        copies="sum(copies)",
        deliveries="sum(bit_count(mask))",
        mask="bit_or(mask)",
    )
    return aggregate(
        per_delay,
        [*meter_columns, "hour"],
        day=day_of(minute_number_to_timestamp(f"hour * {MINUTES_PER_HOUR}")),
        copies="sum(copies)",
        deliveries="sum(deliveries)",
        records="sum(bit_count(mask))",
        slots="bit_count(bit_or(mask))",
    )
