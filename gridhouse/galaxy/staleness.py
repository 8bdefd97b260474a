"""Detect which rows of a stored fact an incremental load must rebuild.

A minute or snapshot fact row depends on the satellite rows for its asset and day, and on the asset
version valid that day. An event fact row depends on the event's latest details, its links and its
assets' versions. If none of these inputs changed since the fact was built, the rebuilt row would be
identical, so it is not built, compared or written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.functions.times import day_of
from gridhouse.galaxy.dimensions import STATES, include_parent_kinds
from gridhouse.galaxy.facts import EventFact, Fact, SeriesFact
from gridhouse.galaxy.readers import StoredGalaxy, with_asset_columns
from gridhouse.galaxy.tables import FACT_DAY, UpsertScope
from gridhouse.operators.joins import semi_join_keys
from gridhouse.operators.relational import (
    aggregate,
    observe,
    union_by_name,
    with_columns,
)
from gridhouse.operators.scratch import materialize, materialize_and_count
from gridhouse.operators.sizing import is_large_batch
from gridhouse.operators.temporal import as_of_join
from gridhouse.storage.upkeep import is_readable
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.readers import ASSET_KEY_COLUMNS, StoredVault


@dataclass(frozen=True)
class StaleSubset:
    """The subset of the `vault` to rebuild from, and the matching upsert `scope` in the fact.

    A large batch dated after the fact's last day is `appended` instead, as no stored row can match.
    """

    vault: StoredVault
    scope: UpsertScope
    size: int
    appended: StoredVault | None = None


def tables_unchanged(
    current: Warehouse, baseline: Warehouse, tables: Iterable[str]
) -> bool:
    """Return whether the given tables have had no writes since the baseline snapshot."""
    return all(current.folders(table) == baseline.folders(table) for table in tables)


def get_version_tables(fact: Fact) -> list[str]:
    """Return the dimension tables that provide a fact's asset versions and states."""
    return [STATES.name, *(kind.dimension for kind in include_parent_kinds(fact.kinds))]


def can_diff_snapshot(baseline: Warehouse, fact: Fact) -> bool:
    """Return whether the snapshot a fact was built from still has the files needed for a diff."""
    tables = get_version_tables(fact)
    if isinstance(fact, EventFact):
        tables.append(fact.events.details.satellite.name)
    return all(is_readable(baseline, table) for table in tables)


def find_stale_subset(
    current: Warehouse, baseline: Warehouse, fact: Fact
) -> StaleSubset:
    """Find the asset-days or events whose inputs changed since the baseline snapshot."""
    intervals_df = _find_changed_intervals(current, baseline, fact)
    versions_unchanged = tables_unchanged(current, baseline, get_version_tables(fact))
    intervals_df = (
        intervals_df.filter("false")
        if versions_unchanged
        else materialize(intervals_df, "changed-versions")
    )
    if isinstance(fact, SeriesFact):
        return _find_stale_days(current, baseline, fact, intervals_df)
    return _find_stale_events(current, baseline, fact, intervals_df)


def _find_stale_days(
    current: Warehouse, baseline: Warehouse, fact: SeriesFact, intervals_df: DataFrame
) -> StaleSubset:
    day_expr = day_of(fact.moment)
    changed_dfs = [
        current.written_since(table, baseline).selectExpr(
            "hash_key", kind.label, f"{day_expr} AS day"
        )
        for kind, table in zip(fact.kinds, fact.source)
    ]
    if first_period := intervals_df.selectExpr(
        current.period_of("min(start_date)")
    ).first()[0]:
        periods = {period for table in fact.source for period in current.periods(table)}
        pruned_vault = StoredVault(
            current, [period for period in periods if period >= first_period]
        )
        days_df = pruned_vault.series(fact.feed, fact.kinds).selectExpr(
            *ASSET_KEY_COLUMNS, f"{day_expr} AS day"
        )
        changed_dfs.append(
            as_of_join(days_df, intervals_df, ASSET_KEY_COLUMNS, "day", how="left_semi")
        )

    versions_df = (
        StoredGalaxy(current)
        .every_version(fact.kinds)
        .select(*ASSET_KEY_COLUMNS, "sk_asset")
    )
    last_day, appended = _find_appended_rows(current, fact)
    stale_df, observation = observe(
        union_by_name(changed_dfs)
        .filter(f"day <= {literal(last_day)}")
        .distinct()
        .join(versions_df, list(ASSET_KEY_COLUMNS)),
        size="count(*)",
        periods=f"collect_set({current.period_of('day')})",
    )
    stale_df, count, periods = (
        materialize(stale_df, "stale-days"),
        observation.get["size"],
        observation.get["periods"],
    )
    if appended and not count:
        return appended

    def filter_to_stale(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        return semi_join_keys(
            df, stale_df.select(*join_keys, "day"), count, sift=True
        ).drop("day")

    vault = StoredVault(
        current,
        periods,
        lambda df: filter_to_stale(with_columns(df, day=day_expr), ASSET_KEY_COLUMNS),
    )
    scope = UpsertScope(
        periods,
        lambda df: filter_to_stale(
            with_asset_columns(df, fact.kinds), ["asset_type", "sk_asset"]
        ),
    )
    return StaleSubset(vault, scope, count, appended.vault if appended else None)


def _find_appended_rows(
    current: Warehouse, fact: SeriesFact
) -> tuple[date, StaleSubset | None]:
    """Return the fact's last day and the vault rows after it, if they form a large batch.

    Otherwise, return `(date.max, None)`.
    """
    if latest_period := max(current.periods(fact.name), default=None):
        last_day = (
            current.read(fact.name, [latest_period])
            .selectExpr(f"max({FACT_DAY})")
            .first()[0]
        )
        predicate = f"{day_of(fact.moment)} > {literal(last_day or date.max)}"
        periods = {
            period
            for table in fact.source
            for period in current.periods(table)
            if period >= latest_period
        }
        append_vault = StoredVault(current, periods, lambda df: df.filter(predicate))
        if is_large_batch(count := append_vault.series(fact.feed, fact.kinds).count()):
            return last_day, StaleSubset(
                append_vault, UpsertScope((), lambda df: df), count
            )
    return date.max, None


def _find_stale_events(
    current: Warehouse, baseline: Warehouse, fact: EventFact, intervals_df: DataFrame
) -> StaleSubset:
    details = fact.events.details
    links = fact.events.links
    current_df, baseline_df = (
        snapshot.read(details.satellite.name)
        .filter("end_date IS NULL")
        .select("hash_key", "hash_diff")
        for snapshot in (current, baseline)
    )
    assets_df = intervals_df.selectExpr("hash_key AS asset_hash_key", "asset_type")
    affected_link_dfs = [
        StoredVault(current)
        .all_kinds(links)
        .join(assets_df, assets_df.columns, "left_semi"),
        *(current.written_since(table, baseline) for table in links.tables),
    ]
    changed_df = union_by_name(affected_link_dfs).selectExpr(
        f"{fact.events.name}_hash_key AS hash_key"
    )
    changed_df = changed_df.union(
        current_df.join(baseline_df, current_df.columns, "left_anti").select("hash_key")
    )
    business_keys_df = (
        current.read(details.hub.name)
        .join(changed_df, "hash_key", "left_semi")
        .select(*fact.identity)
    )
    stale_df, count = materialize_and_count(business_keys_df, "stale-events")

    def filter_to_stale(df: DataFrame) -> DataFrame:
        return semi_join_keys(df, stale_df, count, sift=True)

    return StaleSubset(
        StoredVault(current, narrow=filter_to_stale),
        UpsertScope(None, filter_to_stale),
        count,
    )


def _find_changed_intervals(
    current: Warehouse, baseline: Warehouse, fact: Fact
) -> DataFrame:
    """Return each asset's `start_date`/`end_date` intervals where data the fact uses changed."""
    combined_df = union_by_name(
        StoredGalaxy(snapshot).placed_versions(fact.kinds, "hash_key")
        for snapshot in (current, baseline)
    )
    # A version that was only closed or reopened is unchanged up to the earlier of its end dates.
    intervals_df = aggregate(
        combined_df,
        [column for column in combined_df.columns if column != "version_end"],
        start_date="if(count(*) = 1, version_start, min(version_end))",
        end_date="if(count(*) = count(version_end), max(version_end), NULL)",
    )
    changed_df = intervals_df.filter("start_date IS DISTINCT FROM end_date")
    return changed_df.selectExpr(*ASSET_KEY_COLUMNS, "start_date", "end_date")
