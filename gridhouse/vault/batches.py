"""Merge a batch of source rows into its vault tables. Used by both batch and streaming loads."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.operators.joins import semi_join_keys, split_by_batch, get_affected_rows
from gridhouse.operators.merge import (
    select_new_rows,
    count_changes,
    diff_rows,
    union_with_delivered_flag,
    union_with_untouched,
)
from gridhouse.operators.relational import (
    aggregate,
    observe,
    union_by_name,
    with_columns,
)
from gridhouse.operators.scratch import materialize, materialize_and_count
from gridhouse.operators.sizing import is_large_batch, repartition_by_size
from gridhouse.plans.steps import PreparedStep
from gridhouse.session import run_concurrently
from gridhouse.sources.assets import AssetKind, asset_type_in
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.model import Mapping
from gridhouse.vault.targets import (
    SERIES_PARTITION_COLUMNS,
    RecordSatellite,
    SeriesSatellite,
    Target,
    with_time_bucket,
)

RECORD_SOURCE = "OLTP"

_QUARANTINE_KEY = ("business_key", "satellite", "extracted_at")


@dataclass(frozen=True)
class Batch:
    """Source rows split into `resolved` rows, ready to merge, and `orphans` missing a parent.

    A `replay` batch contains the full history of its records and replaces their stored rows.

    Optional hints make merges cheaper: `size` is the row count, `periods` lists the periods
    covered per asset type, and `one_extract` means all rows come from the same extract.

    For time series, `appends` writes rows newer than the latest stored timestamp without merging
    them with existing rows. `shared_codes` means several ids map to the same asset.
    """

    resolved: DataFrame
    orphans: DataFrame
    size: int | None = None
    periods: dict[str, Collection[int]] | None = None
    one_extract: bool = False
    replay: bool = False
    appends: bool = False
    shared_codes: bool = False


def stage_batch(
    warehouse: Warehouse,
    landing: Landing,
    mapping: Mapping,
    deliveries: DataFrame,
    *,
    one_extract: bool = False,
    replay: bool = False,
) -> PreparedStep:
    """Stage all target tables of a step, along with its quarantine and waiting tables.

    `deliveries` is the output of `Mapping.select`. Parents are looked up in `landing`.
    """
    rows = union_with_delivered_flag(
        warehouse.stored(mapping.waiting_table), deliveries
    )
    batch = _resolve_parents(warehouse, mapping, rows, landing)
    batch = replace(batch, one_extract=one_extract and not replay, replay=replay)
    jobs = [
        partial(stage_target, warehouse, target, batch) for target in mapping.targets
    ]
    if mapping.versioned:
        jobs.append(partial(_stage_quarantine, warehouse, mapping, batch))
    if mapping.waits:
        table = mapping.waiting_table
        columns = deliveries.columns
        jobs.append(partial(stage_waiting, warehouse, table, columns, mapping, batch))
    return PreparedStep.together(run_concurrently(warehouse.spark, jobs))


def stage_target(warehouse: Warehouse, target: Target, batch: Batch) -> PreparedStep:
    """Merge a batch into one target table and count the changes.

    For hubs, links and time series, only changed rows are written. Record satellites are no
    larger than the master data, so they are rewritten in full. Existing rows unaffected by a
    small batch are never shuffled.
    """
    periods = None
    time_column = target.moment if isinstance(target, SeriesSatellite) else None
    if time_column and batch.periods is not None:
        periods = batch.periods.get(target.kind.asset_type, ())
        if not periods and target.name in warehouse.tables:
            return PreparedStep.nothing([target.name])
    existing = warehouse.stored(target.name, periods)
    incoming = target.offered(batch.resolved)
    full_rewrite = isinstance(target, RecordSatellite) and not batch.replay
    if full_rewrite:
        key = target.record_key
        affected, unaffected = split_by_batch(
            existing, incoming, key, batch.size, sift=True
        )
        merged = union_with_untouched(target.merge(affected, incoming), unaffected)
    else:
        # A replay changes few of the rows it merges, so its tasks do not reflect the output size.
        output_periods = None if batch.replay else periods
        merged = warehouse.gather(
            _compute_changes(target, existing, incoming, batch),
            time_column,
            output_periods,
        )

    merged, observation = count_changes(merged)
    rows = with_columns(merged, record_source=f"'{RECORD_SOURCE}'")
    layout = {"dated_by": time_column, "order": target.key, "gathered": True}
    if full_rewrite:
        staged = warehouse.stage(target.name, rows.drop("change"), **layout)
    else:
        staged = warehouse.stage_changes(target.name, rows, target.key, **layout)
    counts = observation.get
    return PreparedStep(
        [staged], {target.name: counts}, sum(counts.values()) - counts["unchanged"]
    )


def stage_waiting(
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str],
    mapping: Mapping,
    batch: Batch,
) -> PreparedStep:
    """Insert new orphans into the waiting table and delete rows whose parents now all resolve."""
    join_keys = [column for lookup in mapping.lookups for column in lookup.on]
    inserts = batch.orphans.filter("delivered").selectExpr(
        *columns, "'inserted' AS change"
    )
    deletes = batch.resolved.filter("NOT delivered").selectExpr(
        *join_keys, "'deleted' AS change"
    )
    return PreparedStep(
        [
            warehouse.stage_changes(
                table, union_by_name([inserts, deletes]).distinct(), join_keys
            )
        ]
    )


def find_rejected_changes(
    warehouse: Warehouse | None,
    mapping: Mapping,
    resolved: DataFrame,
    row_count: int | None = None,
) -> DataFrame:
    """Return the backdated changes in `resolved`. Without a `warehouse`, assume an empty vault."""
    rejected = []
    for satellite in mapping.versioned:
        existing = warehouse.stored(satellite.name) if warehouse else None
        affected, _ = split_by_batch(
            existing, resolved, satellite.record_key, row_count, sift=True
        )
        rejected.append(
            satellite.refused(affected, resolved, screen=is_large_batch(row_count))
        )
    return union_by_name(rejected).selectExpr(
        f"'{mapping.source.name}' AS table_name", "*"
    )


def materialize_batch(mapping: Mapping, joined: DataFrame) -> Batch:
    """Materialize rows outer-joined to their parents, so all tables of a step can reuse them."""
    rows, row_count = materialize_and_count(joined, "batch")
    resolved = mapping.stamp(rows.filter(mapping.has_parents))
    return Batch(resolved, rows.filter(f"NOT ({mapping.has_parents})"), row_count)


def _compute_changes(
    target: Target, existing: DataFrame | None, incoming: DataFrame, batch: Batch
) -> DataFrame:
    """Compute the changes to a target. A replay rebuilds its records as an initial load would."""
    if batch.appends and not batch.replay and existing is not None:
        return _compute_series_changes(target, existing, incoming, batch)
    existing = get_affected_rows(
        existing, incoming, target.record_key, batch.size, sift=True
    )
    # With no existing table, a time series merges by id; an empty one forces a merge by hash key.
    empty_base = (
        incoming.drop(*SERIES_PARTITION_COLUMNS).filter("false")
        if batch.shared_codes
        else None
    )
    if batch.replay:
        if existing is not None:
            existing = existing.join(
                incoming.select(*target.record_key), target.record_key, "left_semi"
            )
        return diff_rows(
            existing, target.merge(empty_base, incoming).drop("change"), target.key
        )
    if isinstance(target, SeriesSatellite):
        return target.merge(
            empty_base if existing is None else existing, incoming, batch.one_extract
        )
    return target.merge(existing, incoming)


def _compute_series_changes(
    target: SeriesSatellite, existing: DataFrame, incoming: DataFrame, batch: Batch
) -> DataFrame:
    """Compute time series changes. Only late rows and corrections can match an existing key."""
    watermark = existing.selectExpr(f"max({target.moment})").first()[0]
    is_newer = f"{target.moment} > {literal(watermark)}" if watermark else "false"
    late_rows = incoming.filter(f"NOT {is_newer} OR {target.moment} IS NULL")
    late_rows, late_count = materialize_and_count(late_rows, "late-rows")
    merged = _compute_changes(
        target, existing, late_rows, replace(batch, size=late_count, appends=False)
    )
    return union_by_name(
        [target.merge(None, incoming.filter(is_newer), batch.one_extract), merged]
    )


def _codes_are_unique(assets: DataFrame) -> bool:
    """Check that each asset code has one id, so merging by id equals merging by hash key."""
    codes = aggregate(
        assets, ["asset_type", "asset_code"], shared="min(asset_id) < max(asset_id)"
    )
    return codes.filter("shared").isEmpty()


def _stage_quarantine(
    warehouse: Warehouse, mapping: Mapping, batch: Batch
) -> PreparedStep:
    existing = warehouse.stored(mapping.quarantine_table)
    baseline = None if batch.replay else warehouse
    rejected = find_rejected_changes(baseline, mapping, batch.resolved, batch.size)
    if existing is None:
        changes = rejected.selectExpr("*", "'inserted' AS change")
    elif batch.replay:
        existing = existing.join(
            batch.resolved.select("business_key"), "business_key", "left_semi"
        )
        changes = diff_rows(existing, rejected, _QUARANTINE_KEY)
    else:
        changes = select_new_rows(existing, rejected, _QUARANTINE_KEY, "effective_date")
    return PreparedStep(
        [warehouse.stage_changes(mapping.quarantine_table, changes, _QUARANTINE_KEY)]
    )


def _resolve_parents(
    warehouse: Warehouse, mapping: Mapping, rows: DataFrame, landing: Landing
) -> Batch:
    """Resolve parent lookups once for all tables of a step."""
    if not mapping.lookups:
        return Batch(mapping.stamp(rows), rows.filter("false"))
    if not mapping.moment:
        return materialize_batch(mapping, mapping.look_up(rows, landing, "left"))

    # Time series have many rows per parent, so only distinct ids are looked up and materialized.
    join_keys = [column for lookup in mapping.lookups for column in lookup.on]
    is_orphan = f"NOT ({mapping.has_parents})"
    period = warehouse.period_of(mapping.moment)
    bucketed = with_time_bucket(rows, mapping.moment, period)
    bucket_period = warehouse.period_of(f"min({mapping.moment})")
    buckets = aggregate(
        bucketed, [*join_keys, "stretch"], period=bucket_period, size="count(*)"
    )
    kinds = [target.kind.asset_type for target in mapping.targets]
    bucket_stats, observation = observe(
        mapping.look_up(buckets, landing, "left"),
        unknown=f"count_if({is_orphan})",
        size="nvl(sum(size), 0)",
        **{
            f"{kind}_size": f"nvl(sum(if(asset_type = '{kind}', size, 0)), 0)"
            for kind in kinds
        },
        **{
            kind: f"collect_set(if(asset_type = '{kind}' AND {mapping.has_parents}, period, NULL))"
            for kind in kinds
        },
    )
    parents = materialize(bucket_stats, "census")
    metrics = observation.get

    def resolve_asset_kind(kind: AssetKind) -> DataFrame:
        """Join one asset kind to its parents, shuffling before the hash key widens the rows."""
        sides = bucketed, parents.filter(mapping.has_parents)
        series, assets = (
            side.filter(asset_type_in([kind])).drop("asset_type") for side in sides
        )
        partitioned = repartition_by_size(
            series, SERIES_PARTITION_COLUMNS, metrics[f"{kind.asset_type}_size"]
        )
        joined = partitioned.join(
            assets.hint("shuffle_hash"), list(SERIES_PARTITION_COLUMNS)
        )
        return joined.selectExpr(kind.label, "*")

    resolved = union_by_name(
        map(
            resolve_asset_kind, dict.fromkeys(target.kind for target in mapping.targets)
        )
    )
    orphans = semi_join_keys(
        rows, parents.filter(is_orphan).select(*join_keys), metrics["unknown"]
    )
    is_large_increment = is_large_batch(metrics["size"]) and any(
        map(warehouse.folders, mapping.tables)
    )
    shared_codes = not _codes_are_unique(parents.filter(mapping.has_parents))
    return Batch(
        mapping.stamp(resolved),
        orphans if metrics["unknown"] else rows.filter("false"),
        metrics["size"],
        {kind: set(metrics[kind]) for kind in kinds},
        appends=is_large_increment and not shared_codes,
        shared_codes=shared_codes,
    )
