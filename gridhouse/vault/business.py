"""The business vault: point-in-time (PIT) and bridge tables that precompute raw vault joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.operators.relational import aggregate, union_by_name, with_columns
from gridhouse.sources.assets import ALL_KINDS, LINE, SUBSTATION, asset_type_in
from gridhouse.vault.mappings import EVENT_KINDS
from gridhouse.vault.readers import (
    ASSET_KEY_COLUMNS,
    LINK_RECENCY,
    SATELLITE_SUBJECTS,
    Vault,
)

POINT_IN_TIME = "pit_asset"
EVENT_BRIDGE = "bridge_event_asset"


def add_is_latest(links: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add `is_latest`, true for the most recently created link in each window partition.

    A partition holds one asset's links for one role. Each extract adds at most one link to it.
    """
    latest = f"max({LINK_RECENCY}) OVER (PARTITION BY {', '.join(partition_by)})"
    return links.selectExpr("*", f"{LINK_RECENCY} = {latest} AS is_latest")


def add_line_origin_state(assets: DataFrame) -> DataFrame:
    """Set each line's `state_hash_key` from its origin, and add `state_since` to all assets.

    `assets` holds effective-dated rows and must include substations if it includes lines. A line
    belongs to a state only on days when its origin substation has a version. A substation's
    versions are contiguous and share one state, so a single start date defines that range.
    """
    if "origin_hash_key" not in assets.columns:
        return with_columns(assets, state_since="start_date")
    origins = aggregate(
        assets.filter(asset_type_in([SUBSTATION])),
        [*ASSET_KEY_COLUMNS, "state_hash_key AS origin_state"],
        origin_since="min(start_date)",
    ).selectExpr("hash_key AS origin", "origin_state", "origin_since")
    is_line = asset_type_in([LINE])
    # Other assets join on their own key and ignore the result; a null join key would cause skew.
    keyed = with_columns(assets, origin=f"if({is_line}, origin_hash_key, hash_key)")
    return with_columns(
        keyed.join(origins, "origin", "left"),
        state_hash_key=f"if({is_line}, origin_state, state_hash_key)",
        state_since=f"if({is_line}, origin_since, start_date)",
    ).drop(*origins.columns)


def build_point_in_time_table(
    vault: Vault, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Build one row per asset and day with the start dates of the satellite versions in effect.

    Intervals between changes are exploded into days after the last shuffle, so the large result
    is never shuffled. The result is empty if the date range has no bounds.
    """
    start, end = (
        literal(day) if day else "date(NULL)" for day in (first_day, last_day)
    )
    window = f"OVER (PARTITION BY {', '.join(ASSET_KEY_COLUMNS)} ORDER BY start_date)"
    # Extend each asset's first interval to cover the days before its first version.
    intervals = with_columns(
        vault.asset_timeline(ALL_KINDS, attributes=()),
        from_day=f"if(lag(start_date) {window} IS NULL, {start}, greatest(start_date, {start}))",
        to_day=f"least(date_sub(lead(start_date) {window}, 1), {end})",
    )
    return (
        intervals.filter(f"from_day BETWEEN {start} AND to_day")
        .selectExpr("*", "explode(sequence(from_day, to_day)) AS pit_date")
        .selectExpr(
            "asset_type",
            "asset_code",
            "pit_date",
            *(
                f"if(start_date <= pit_date, {subject}_start, NULL) AS {subject}_start"
                for subject in SATELLITE_SUBJECTS
            ),
        )
    )


def build_event_bridge(vault: Vault) -> DataFrame:
    """Build one row per event and asset with the asset's state. Lines use their origin's state."""
    assets = aggregate(
        vault.asset_changes(ALL_KINDS, attributes=()),
        [*ASSET_KEY_COLUMNS, "state_hash_key", "origin_hash_key"],
        start_date="min(start_date)",
    )
    asset_states = add_line_origin_state(assets).withColumnRenamed(
        "hash_key", "asset_hash_key"
    )
    links = union_by_name(
        vault.event_links(event_kind).selectExpr(
            f"'{event_kind.name}' AS event_type", "*"
        )
        for event_kind in EVENT_KINDS
    )
    return links.join(
        asset_states, ["asset_type", "asset_hash_key"], "left"
    ).selectExpr(*links.columns, "origin_hash_key", "state_hash_key")
