"""Queries that load all or part of the galaxy schema and return the stored rows.

They upsert into the given `warehouse`, or into a new one in the scratch directory if none is given.
Facts are returned with business keys in place of surrogate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.literals import literal
from gridhouse.galaxy import facts
from gridhouse.galaxy.dimensions import LOOKUP_DIMENSIONS
from gridhouse.galaxy.facts import Fact, SeriesFact
from gridhouse.galaxy.generated import DEFAULT_BOUNDS, CalendarBounds
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.galaxy.readers import StoredGalaxy
from gridhouse.galaxy.tables import AUDIT_COLUMNS, DIM_DATE, GALAXY_TABLES
from gridhouse.galaxy.upkeep import archive_superseded
from gridhouse.operators.relational import union_by_name
from gridhouse.operators.temporal import as_of_join
from gridhouse.sources import tables
from gridhouse.sources.assets import ALL_KINDS, LINE, PLANT, SUBSTATION, AssetKind
from gridhouse.sources.declarations import SourceTable
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.loader import load_vault
from gridhouse.vault.readers import LiveVault


def dim_date(
    spark: SparkSession,
    landing_dir: str,
    *,
    warehouse: Warehouse | None = None,
    bounds: CalendarBounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Load the date dimension (2000 to 2050 by default), extended to cover all dates in the vault.

    Work orders can be dated decades ahead and tickets decades back, and each needs a matching date
    row. Loads preserve manually set holiday flags.
    """
    warehouse = _load_from_landing(
        spark, landing_dir, warehouse, DIM_DATE.name, bounds=bounds
    )
    return warehouse.read(DIM_DATE.name).drop(*AUDIT_COLUMNS)


def dim_reference_lists(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the states, occurrence types and maintenance types, with their surrogate keys.

    These are SCD Type 1 dimensions: rows are overwritten in place and keep their surrogate keys.
    """
    table_names = [dimension.name for dimension in LOOKUP_DIMENSIONS]
    warehouse = _load_from_landing(spark, landing_dir, warehouse, *table_names)
    return union_by_name(
        warehouse.read(dimension.name).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.labels[0]} AS code",
            f"{dimension.surrogate_key} AS surrogate_key",
            "hash_key",
            *dimension.labels[1:],
        )
        for dimension in LOOKUP_DIMENSIONS
    )


def dim_power_plant(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the plant dimension, tracking capacity, operator and status as SCD Type 2.

    These attributes affect how a reading is interpreted. Name and type changes overwrite the
    current version instead. All versions show the plant's latest state.
    """
    columns = [
        "plant_name",
        "plant_type",
        "installed_capacity_mw",
        "commissioning_date",
        "operator_name",
        "status",
        "state_code",
        "state_name",
    ]
    return _load_asset_versions(spark, landing_dir, warehouse, PLANT, *columns)


def dim_substation(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the substation dimension, tracking voltage and status as SCD Type 2.

    Name and type changes overwrite the current version instead.
    """
    columns = [
        "substation_name",
        "voltage_level_kv",
        "substation_type",
        "status",
        "state_code",
        "state_name",
    ]
    return _load_asset_versions(spark, landing_dir, warehouse, SUBSTATION, *columns)


def dim_transmission_line(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the transmission line dimension, tracking voltage and status as SCD Type 2.

    Each version includes the names of the line's latest origin and destination substations, as of
    that version's last change.
    """
    columns = [
        "voltage_level_kv",
        "length_km",
        "circuit_type",
        "origin_substation_name",
        "destination_substation_name",
        *(coordinate.name for coordinate in tables.COORDINATES),
        "status",
    ]
    return _load_asset_versions(spark, landing_dir, warehouse, LINE, *columns)


def fact_energy_generation(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load output and capacity factor per plant and minute.

    The capacity factor uses the installed capacity as of the reading date. Readings that predate
    a plant's first version are excluded.
    """
    return _load_fact(spark, landing_dir, warehouse, facts.GENERATION)


def fact_energy_transmission(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load flow and losses per line and minute, attributed to the origin substation's state.

    The state is null for dates before the origin's first version.
    """
    return _load_fact(spark, landing_dir, warehouse, facts.TRANSMISSION)


def fact_power_system_monitoring(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load frequency, voltage, reliability and load readings per substation or line and minute.

    Both asset kinds share one fact table so that grid stability can be queried in one place.
    """
    return _load_fact(spark, landing_dir, warehouse, facts.MONITORING)


def fact_grid_occurrence(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one row per incident ticket and affected asset, using the ticket's latest details.

    Duration, load and customers are repeated in full on each asset's row, so deduplicate by ticket
    before summing them.
    """
    return _load_fact(spark, landing_dir, warehouse, facts.OCCURRENCES)


def fact_maintenance(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one row per scheduled work order and asset, using the order's latest details.

    Hours and cost are repeated in full on each asset's row. Orders that are no longer scheduled
    are excluded.
    """
    return _load_fact(spark, landing_dir, warehouse, facts.MAINTENANCE)


def fact_asset_status(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load availability per asset and day, including plant age.

    Age is in years since commissioning, and is negative for a plant under construction.
    """
    return _load_fact(spark, landing_dir, warehouse, facts.ASSET_STATUS)


def monitoring_fact_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert the latest extract into the monitoring fact and return each row with its change type.

    `change` is 'inserted', 'updated', 'unchanged', or 'kept' for a stored row missing from the new
    build. Rows still match even though the surrogate key for the other asset kind is null.
    """
    fact = facts.MONITORING
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse.in_scratch(spark)
    for snapshot in landing.as_it_grew(_get_source_tables(fact))[-2:]:
        load_galaxy(warehouse, LiveVault(snapshot), only=[fact.name])
    labelled_df = StoredGalaxy(warehouse).label(fact, warehouse.read(fact.name))
    return fact.readable_form(labelled_df, "last_change AS change")


def dimension_stable_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh the asset dimensions after each extract and return the surrogate keys per refresh.

    Facts reference these keys, so a version's key must never change or be reused.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse.in_scratch(spark)
    dimensions = [kind.dimension for kind in ALL_KINDS]
    key_dfs = []
    for snapshot in landing.as_it_grew(_get_master_tables(ALL_KINDS)):
        load_galaxy(warehouse, LiveVault(snapshot), only=dimensions)
        key_dfs += [
            warehouse.read(kind.dimension).selectExpr(
                f"{literal(snapshot.cutoff or datetime.min)} AS extracted_at",
                kind.label,
                f"{kind.code} AS asset_code",
                "start_date",
                "first_loaded_at",
                f"{kind.surrogate_key} AS surrogate_key",
            )
            for kind in ALL_KINDS
        ]
    return union_by_name(key_dfs)


def fact_superseded_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh the status fact after each extract, then archive and return its superseded rows.

    When a version is backdated or reverted, the same status snapshot is stored under two versions
    and would be double-counted. `current_version_start` identifies the version that now applies.
    """
    fact = facts.ASSET_STATUS
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse.in_scratch(spark)
    for snapshot in landing.as_it_grew(_get_source_tables(fact)):
        load_galaxy(warehouse, LiveVault(snapshot), only=[fact.name])
    galaxy = StoredGalaxy(warehouse)
    archived_df = galaxy.label(fact, archive_superseded(warehouse, fact))
    join_keys = ["asset_type", "asset_code"]
    versions_df = galaxy.asset_versions(fact.kinds).selectExpr(
        *join_keys, "start_date", "end_date"
    )
    return as_of_join(
        archived_df, versions_df, join_keys, "day", how="left"
    ).selectExpr(
        "sk_date",
        *join_keys,
        "version_start",
        "superseded_after AS last_loaded_at",
        "start_date AS current_version_start",
    )


def _load_from_landing(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse | None,
    *only: str,
    bounds: CalendarBounds = DEFAULT_BOUNDS,
) -> Warehouse:
    warehouse = warehouse or Warehouse.in_scratch(spark)
    load_galaxy(
        warehouse, LiveVault(Landing(spark, landing_dir)), bounds=bounds, only=only
    )
    return warehouse


def _load_asset_versions(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse | None,
    kind: AssetKind,
    *more: str,
) -> DataFrame:
    versions_df = StoredGalaxy(
        _load_from_landing(spark, landing_dir, warehouse, kind.dimension)
    ).versions(kind)
    key_expr = f"{kind.surrogate_key} AS surrogate_key"
    return versions_df.selectExpr(
        kind.code, "start_date", "end_date", key_expr, "hash_key", *more
    )


def _load_fact(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None, fact: Fact
) -> DataFrame:
    galaxy = StoredGalaxy(_load_from_landing(spark, landing_dir, warehouse, fact.name))
    return fact.readable_form(galaxy.fact(fact))


def _get_master_tables(kinds: Sequence[AssetKind]) -> list[SourceTable]:
    return [tables.GRID_STATE, *(kind.records.table for kind in kinds)]


def _get_source_tables(fact: SeriesFact) -> list[SourceTable]:
    return [fact.feed.source, *_get_master_tables(fact.kinds)]
