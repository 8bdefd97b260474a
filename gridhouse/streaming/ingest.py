"""Streaming ingestion into the Data Vault and galaxy schema, sharing merge logic with batch loads.

Each micro-batch is merged only with stored rows that match its keys, and writes only the changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridhouse.functions.hashing import hash_diff, hash_key
from gridhouse.galaxy.facts import GENERATION
from gridhouse.galaxy.readers import StoredGalaxy
from gridhouse.galaxy.tables import stage_fact_batch
from gridhouse.operators.history import find_backdated_deliveries, merge_versions
from gridhouse.operators.joins import get_affected_rows
from gridhouse.operators.merge import (
    select_new_rows,
    union_with_delivered_flag,
    union_with_stored,
)
from gridhouse.operators.relational import union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.plans.steps import PreparedStep
from gridhouse.session import run_concurrently
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing, utc_now
from gridhouse.storage.warehouse import Warehouse
from gridhouse.streaming.sink import StreamJob
from gridhouse.vault import mappings
from gridhouse.vault.batches import (
    stage_batch,
    stage_target,
    stage_waiting,
    materialize_batch,
)
from gridhouse.vault.targets import EFFECTIVE_DAY

WORK_ORDER_DETAILS = ("maintenance_type_id", *mappings.WORK_ORDER_DETAILS)

WORK_ORDER_HISTORY = "work_order_history"
WORK_ORDER_QUARANTINE = "backdated_work_order_history"
RECEIVED_TICKETS = "arrived_tickets"
PENDING_LINKS = "waiting_streamed_occurrence_asset"


def measurement_vault(
    landing: Landing, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Upsert telemetry into the two measurement satellites, deferring rows for unknown assets.

    Files may arrive out of order: an older extract never overwrites a newer one.
    """
    feed = mappings.MEASUREMENT

    def stage_measurements(snapshot: Warehouse, batch: DataFrame) -> PreparedStep:
        return stage_batch(snapshot, landing.reopened(), feed, batch)

    stream_df = feed.select(landing.stream(feed.source, files_per_batch))
    return StreamJob(
        "measurement_vault",
        landing,
        [feed.source],
        warehouse,
        stream_df,
        stage_measurements,
    )


def generation_fact(
    landing: Landing, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Upsert readings into the generation fact, using the plant dimension as of each micro-batch.

    Files may arrive out of order: each minute keeps the most recent extract of its latest reading.
    """
    feed = GENERATION.feed
    stream_df = feed.select(landing.stream(feed.source, files_per_batch))
    readings_df = stream_df.withColumnRenamed("asset_id", "source_id")
    return StreamJob(
        "generation_fact",
        landing,
        [feed.source],
        warehouse,
        readings_df,
        _stage_generation,
    )


def work_order_history(
    landing: Landing, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Maintain SCD Type 2 history for work orders and quarantine backdated changes.

    Extracts must arrive in order, but a micro-batch may contain a partial extract or several.
    """
    source = tables.WORK_ORDER
    orders_df = landing.stream(source, files_per_batch).selectExpr(
        "order_number",
        f"{EFFECTIVE_DAY} AS start_date",
        f"{hash_diff(*WORK_ORDER_DETAILS)} AS hash_diff",
        *WORK_ORDER_DETAILS,
        "extracted_at",
    )
    return StreamJob(
        "work_order_history",
        landing,
        [source],
        warehouse,
        orders_df,
        _stage_work_orders,
    )


def occurrence_links(
    landing: Landing, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Link incidents to assets from two streams, regardless of arrival order.

    Link rows are buffered in a pending table until their ticket and asset are known. A
    stream-stream join would instead keep every row of both streams in state indefinitely.
    """
    feed = mappings.OCCURRENCE_ASSET
    tickets_df = landing.stream(tables.GRID_OCCURRENCE, files_per_batch).selectExpr(
        "occurrence_id", "ticket_number", "extracted_at"
    )
    stream_df = union_by_name(
        [tickets_df, feed.select(landing.stream(feed.source, files_per_batch))]
    )
    sources = [tables.GRID_OCCURRENCE, feed.source]
    stage = partial(_stage_links, landing)
    return StreamJob("occurrence_links", landing, sources, warehouse, stream_df, stage)


def _stage_generation(warehouse: Warehouse, batch: DataFrame) -> PreparedStep:
    versions_df = StoredGalaxy(warehouse).placed_versions(GENERATION.kinds, "source_id")
    plants_df = materialize(
        get_affected_rows(versions_df, batch, ["source_id"], batch.count()), "plants"
    )
    fact_df = GENERATION.stored_form(
        GENERATION.from_series(batch, plants_df, "source_id")
    )
    return stage_fact_batch(
        warehouse, GENERATION, materialize(fact_df, "readings"), utc_now()
    )


def _stage_work_orders(warehouse: Warehouse, batch: DataFrame) -> PreparedStep:
    """Merge the micro-batch into the current versions of the affected work orders."""
    key, row_count = "order_number", batch.count()
    existing_df = get_affected_rows(
        warehouse.stored(WORK_ORDER_HISTORY), batch, [key], row_count
    )
    if existing_df is not None:
        existing_df = materialize(
            existing_df.filter("end_date IS NULL"), "open-versions"
        )
    changes_df = merge_versions(existing_df, batch, key).filter("change != 'unchanged'")
    quarantine_df = select_new_rows(
        get_affected_rows(
            warehouse.stored(WORK_ORDER_QUARANTINE), batch, [key], row_count
        ),
        find_backdated_deliveries(existing_df, batch, key),
        [key, "extracted_at"],
        "start_date",
    )
    version_key = [key, "start_date"]
    layout = {"dated_by": "start_date", "order": version_key}
    writes = [
        partial(
            warehouse.stage_changes,
            WORK_ORDER_HISTORY,
            changes_df,
            version_key,
            **layout,
        ),
        partial(
            warehouse.stage,
            WORK_ORDER_QUARANTINE,
            quarantine_df.drop("change"),
            append=True,
        ),
    ]
    return PreparedStep(run_concurrently(warehouse.spark, writes))


def _stage_links(
    landing: Landing, warehouse: Warehouse, batch: DataFrame
) -> PreparedStep:
    feed = mappings.OCCURRENCE_ASSET
    link_columns = [*feed.source.columns, "extracted_at"]

    stored_tickets_df = warehouse.stored(RECEIVED_TICKETS)
    pending_links_df = warehouse.stored(PENDING_LINKS)
    if stored_tickets_df is not None:
        keys_df = union_with_stored(pending_links_df, batch.selectExpr("occurrence_id"))
        stored_tickets_df = get_affected_rows(
            stored_tickets_df, keys_df, keys_df.columns, keys_df.count()
        )
    incoming_tickets_df = batch.filter("ticket_number IS NOT NULL").selectExpr(
        "occurrence_id", "ticket_number", "extracted_at AS occurrence_since"
    )
    new_tickets_df = select_new_rows(
        stored_tickets_df, incoming_tickets_df, ["occurrence_id"], "occurrence_since"
    ).selectExpr(
        "* EXCEPT (change)", f"{hash_key('ticket_number')} AS occurrence_hash_key"
    )
    staged_tickets = warehouse.stage(RECEIVED_TICKETS, new_tickets_df, append=True)

    asset_lookup, _ = feed.lookups
    incoming_links_df = batch.filter("asset_id IS NOT NULL").selectExpr(*link_columns)
    candidates_df = (
        union_with_delivered_flag(pending_links_df, incoming_links_df)
        .join(
            union_with_stored(stored_tickets_df, warehouse.preview(staged_tickets)),
            "occurrence_id",
            "left",
        )
        .join(asset_lookup.parents(landing.reopened()), asset_lookup.on, "left")
    )
    link_batch = materialize_batch(feed, candidates_df)
    writes = [
        partial(stage_target, warehouse, target, link_batch) for target in feed.targets
    ]
    writes.append(
        partial(stage_waiting, warehouse, PENDING_LINKS, link_columns, feed, link_batch)
    )
    return PreparedStep.together(
        [PreparedStep([staged_tickets]), *run_concurrently(warehouse.spark, writes)]
    )
