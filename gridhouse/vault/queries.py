"""Queries that load all or part of the vault and return the stored rows.

Each query loads into the given `warehouse`. If none is given, it creates one in the scratch
directory, so a load can be previewed without touching a live warehouse.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.hashing import hash_key
from gridhouse.functions.literals import is_in
from gridhouse.operators.relational import union_by_name
from gridhouse.plans.audit import AuditTable
from gridhouse.sources import tables
from gridhouse.sources.assets import LINE, PLANT, SUBSTATION
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import PERIOD_COLUMNS, Warehouse
from gridhouse.vault import business, mappings
from gridhouse.vault.customers import CUSTOMER
from gridhouse.vault.loader import STAGE, load_vault, get_source_tables
from gridhouse.vault.mappings import ALL_MAPPINGS, LINE_END_LINK, state_link_name
from gridhouse.vault.model import Mapping
from gridhouse.vault.readers import LiveVault, StoredVault
from gridhouse.vault.targets import Hub, Link, Target

MEASUREMENT_COLUMNS = (
    "asset_type",
    "hash_key",
    "reading_timestamp",
    "power_flow_mw",
    "losses_mw",
    "frequency_hz",
    "voltage_kv",
    "system_load_mw",
    "reliability_index",
)


def vault_change_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the rows inserted, closed and updated per extract and table.

    The counts come from the audit table. Duplicates, unchanged rows and rejected changes are
    excluded, so an unusual count indicates an unusual extract.
    """
    warehouse = Warehouse.in_scratch(spark)
    for snapshot in Landing(spark, landing_dir).as_it_grew(tables.ALL_TABLES):
        load_vault(snapshot, warehouse)
    changes = AuditTable(warehouse).table_changes(STAGE)
    return changes.filter("extracted_at IS NOT NULL").selectExpr(
        "extracted_at",
        "table_name",
        "inserted",
        "closed",
        "updated",
        "inserted + closed + updated AS rows_processed",
    )


def vault_new_domain_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load customers and their nation links, a domain defined entirely by a mapping.

    The loader has no customer-specific logic; `gridhouse.vault.customers` is the only addition.
    Customers without a known nation are skipped.
    """
    warehouse = _load(spark, landing_dir, warehouse, CUSTOMER)
    _, satellite, link = CUSTOMER.targets
    nation_links = warehouse.read(link.name).withColumnRenamed(
        "customer_hash_key", "hash_key"
    )
    return (
        StoredVault(warehouse)
        .entries(CUSTOMER)
        .join(nation_links, "hash_key")
        .select(
            "c_custkey",
            "hash_key",
            *satellite.attributes,
            "hash_diff",
            "nation_hash_key",
            "link_hash_key",
        )
    )


def vault_state_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load states and return their current attributes, with the load date of the last change.

    States keep no history (SCD Type 1): changed values overwrite the stored ones.
    """
    warehouse = _load(spark, landing_dir, warehouse, mappings.STATE)
    return _read_current_attributes(warehouse, mappings.STATE)


def vault_type_lists_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load occurrence types and maintenance types and return their current attributes.

    The source keeps both lists in one table and reuses codes between them, so each gets its own hub
    and satellite.
    """
    type_mappings = (mappings.OCCURRENCE_TYPE, mappings.MAINTENANCE_TYPE)
    warehouse = _load(spark, landing_dir, warehouse, *type_mappings)
    return union_by_name(
        _read_current_attributes(warehouse, mapping).selectExpr(
            f"'{mapping.name}' AS list_name", "*"
        )
        for mapping in type_mappings
    )


def vault_plant_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load plants and return the version history of their attributes and status.

    The source overwrites its records, so the vault preserves their history. Status has its own
    satellite, and each row has nulls in the other satellite's columns. The load also populates the
    hub and the state link.
    """
    return _load_asset_history(spark, landing_dir, warehouse, mappings.POWER_PLANT)


def vault_substation_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load substations and return the version history of their attributes and status.

    A move to another state adds a link without creating a new version.
    """
    return _load_asset_history(spark, landing_dir, warehouse, mappings.SUBSTATION)


def vault_line_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load transmission lines and return the version history of their attributes and status.

    The load also links each line to its two endpoints, and skips rows with an unknown endpoint.
    """
    return _load_asset_history(
        spark, landing_dir, warehouse, mappings.TRANSMISSION_LINE
    )


def vault_occurrence_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load incident tickets and return their daily versions, including duration.

    Tickets can be closed, reclassified and reopened; the versions show what was known on each day.
    Rows with an unknown type are skipped.
    """
    return _load_event_history(spark, landing_dir, warehouse, mappings.OCCURRENCE)


def vault_work_order_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load work orders and return their daily versions.

    Orders can be rescheduled, costed and cancelled; unscheduled orders are kept too. Rows with an
    unknown type are skipped.
    """
    return _load_event_history(spark, landing_dir, warehouse, mappings.WORK_ORDER)


def vault_generation_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one row per plant and reading, applying late-arriving data and corrections.

    Readings keep their exact timestamp and values, even if out of range. `load_date` is the time of
    the extract that last changed the reading or first delivered its plant, whichever is later.
    """
    (satellite,) = mappings.GENERATION_READING.targets
    readings = _load_all_asset_kinds(
        spark, landing_dir, warehouse, mappings.GENERATION_READING
    )
    return readings.select(*satellite.key, *satellite.measures, "load_date")


def vault_measurement_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one row per substation or line and reading, applying late-arriving data and corrections.

    Each asset kind has its own satellite with only the measures that apply to it: lines have no
    system load, and substations have no power flow.
    """
    readings = _load_all_asset_kinds(
        spark, landing_dir, warehouse, mappings.MEASUREMENT
    )
    return readings.select(*MEASUREMENT_COLUMNS, "load_date")


def vault_asset_status_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one status snapshot per asset and day, applying late-arriving data and corrections.

    Each asset kind has its own satellite. Days without a snapshot are not filled in.
    """
    feed = mappings.ASSET_STATUS
    satellite = feed.target_for(PLANT)
    snapshots = _load_all_asset_kinds(spark, landing_dir, warehouse, feed)
    return snapshots.select(
        "asset_type", *satellite.key, *satellite.measures, "load_date"
    )


def vault_occurrence_asset_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the links from incidents to their affected assets.

    A link is created by the first load in which its source row, ticket and asset are all available.
    """
    links = _load_all_asset_kinds(
        spark, landing_dir, warehouse, mappings.OCCURRENCE_ASSET
    )
    return links.drop("record_source")


def vault_work_order_asset_load(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the links from work orders to their affected assets.

    A link is created by the first load in which its source row, order and asset are all available.
    """
    links = _load_all_asset_kinds(
        spark, landing_dir, warehouse, mappings.WORK_ORDER_ASSET
    )
    return links.drop("record_source")


def vault_hubs(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the eight hubs and return each business key with its hash key and first load date.

    Keys are not trimmed or case-folded, because the source treats such variants as different
    records.
    """
    steps = [
        _filter_mapping_targets(mapping, Hub)
        for mapping in ALL_MAPPINGS
        if mapping.business_key
    ]
    warehouse = _load(spark, landing_dir, warehouse, *steps)
    return union_by_name(
        warehouse.read(hub).selectExpr(
            f"'{hub}' AS hub",
            f"{step.business_key} AS business_key",
            "hash_key",
            "load_date",
            "record_source",
        )
        for step in steps
        for hub in step.tables
    )


def vault_state_links(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return all state links of plants and substations, flagging the latest per asset.

    The latest link determines the state used in the dimensions and facts.
    """
    steps = (mappings.STATE, mappings.POWER_PLANT, mappings.SUBSTATION)
    warehouse = _load(
        spark,
        landing_dir,
        warehouse,
        *(_filter_mapping_targets(step, Hub, Link) for step in steps),
    )
    links = union_by_name(
        business.add_is_latest(
            warehouse.read(state_link_name(kind)), ["asset_hash_key"]
        )
        .join(
            _read_hub_codes(warehouse, kind.hub, kind.code, "asset"), "asset_hash_key"
        )
        .selectExpr(kind.label, "*")
        for kind in (PLANT, SUBSTATION)
    )
    states = _read_hub_codes(warehouse, "hub_state", "state_code", "state")
    return links.join(states, "state_hash_key").select(
        "asset_type",
        "asset_code",
        "state_code",
        "link_hash_key",
        "load_date",
        "is_latest",
    )


def vault_line_role_links(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return all origin and destination links, flagging the latest per line and role.

    The latest origin determines which state a line's facts are attributed to.
    """
    warehouse = _load(
        spark,
        landing_dir,
        warehouse,
        _filter_mapping_targets(mappings.TRANSMISSION_LINE, Hub, Link),
    )
    # A line may end at a substation that is missing from the hub because its state is unknown.
    substations = (
        Landing(spark, landing_dir)
        .known(tables.SUBSTATIONS)
        .selectExpr(
            f"{hash_key('code')} AS substation_hash_key", "code AS substation_code"
        )
    )
    return (
        business.add_is_latest(
            warehouse.read(LINE_END_LINK), ["line_hash_key", "role_code"]
        )
        .join(_read_hub_codes(warehouse, LINE.hub, LINE.code, "line"), "line_hash_key")
        .join(substations, "substation_hash_key")
        .select(
            "line_code",
            "role_code",
            "substation_code",
            "link_hash_key",
            "load_date",
            "is_latest",
        )
    )


def vault_point_in_time(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the point-in-time (PIT) table of the satellite versions in effect per asset and day.

    It covers the date range of the status snapshots and reduces an as-of query on the vault to an
    equi-join on the start dates.
    """
    landing = Landing(spark, landing_dir)
    date_range = landing.read(tables.ASSET_STATUS).selectExpr(
        "min(snapshot_date)", "max(snapshot_date)"
    )
    pit_df = business.build_point_in_time_table(LiveVault(landing), *date_range.first())
    warehouse = warehouse or Warehouse.in_scratch(spark)
    stored_df = warehouse.write(business.POINT_IN_TIME, pit_df, dated_by="pit_date")
    return stored_df.drop(*PERIOD_COLUMNS)


def vault_event_bridge(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the bridge table from incidents and work orders to their assets and states.

    It saves consumers from joining three link tables. An event whose asset has no state is kept
    with a null state.
    """
    bridge_df = business.build_event_bridge(LiveVault(Landing(spark, landing_dir)))
    return (warehouse or Warehouse.in_scratch(spark)).write(
        business.EVENT_BRIDGE, bridge_df
    )


def _load(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None, *steps: Mapping
) -> Warehouse:
    """Load as a new installation would: backfill in one pass, then load the latest extract."""
    warehouse = warehouse or Warehouse.in_scratch(spark)
    for snapshot in Landing(spark, landing_dir).as_it_grew(get_source_tables(steps))[
        -2:
    ]:
        load_vault(snapshot, warehouse, steps)
    return warehouse


def _filter_mapping_targets(mapping: Mapping, *kinds: type[Target]) -> Mapping:
    """Restrict a mapping to the given insert-only target types, with its own load watermark."""
    suffix = "_".join(kind.__name__.lower() for kind in kinds)
    targets = [target for target in mapping.targets if isinstance(target, kinds)]
    return replace(mapping, name=f"{mapping.name}_{suffix}", targets=targets)


def _read_hub_codes(warehouse: Warehouse, hub: str, code: str, role: str) -> DataFrame:
    return warehouse.read(hub).selectExpr(
        f"hash_key AS {role}_hash_key", f"{code} AS {role}_code"
    )


def _load_all_asset_kinds(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None, mapping: Mapping
) -> DataFrame:
    return StoredVault(_load(spark, landing_dir, warehouse, mapping)).all_kinds(mapping)


def _read_current_attributes(warehouse: Warehouse, mapping: Mapping) -> DataFrame:
    satellite_df = StoredVault(warehouse).entries(mapping)
    return satellite_df.select(
        mapping.business_key,
        "hash_key",
        *mapping.satellite.attributes,
        "hash_diff",
        "load_date",
    )


def _load_asset_history(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None, mapping: Mapping
) -> DataFrame:
    vault = StoredVault(_load(spark, landing_dir, warehouse, mapping))
    return union_by_name(
        vault.described(mapping, satellite.name).selectExpr(
            mapping.business_key,
            f"'{satellite.subject}' AS satellite",
            "start_date",
            "end_date",
            "hash_key",
            "hash_diff",
            *(name for name in satellite.attributes if name != mapping.business_key),
        )
        for satellite in mapping.versioned
    )


def _load_event_history(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse | None, mapping: Mapping
) -> DataFrame:
    detail_columns = [*mapping.satellite.attributes, *mapping.satellite.derived]
    versions = StoredVault(_load(spark, landing_dir, warehouse, mapping)).entries(
        mapping
    )
    return versions.select(
        mapping.business_key,
        "start_date",
        "end_date",
        "hash_key",
        "type_hash_key",
        "hash_diff",
        *(
            name
            for name in detail_columns
            if name not in ("type_code", "type_hash_key")
        ),
    )
