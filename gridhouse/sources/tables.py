"""Schema definitions for the twelve tables in the grid's operational database."""

from __future__ import annotations

from decimal import Decimal

from gridhouse.functions.literals import is_in
from gridhouse.sources.declarations import Entity, Field, ForeignKey, Rule, SourceTable

POSITIVE = "> 0"
NON_NEGATIVE = ">= 0"
PERCENTAGE = "BETWEEN 0 AND 100"
PLAUSIBLE_FREQUENCY = "BETWEEN 45 AND 65"
PLAUSIBLE_RELIABILITY = "BETWEEN 0 AND 1"

# Inclusive operating limits around the nominal 60 Hz.
MIN_NORMAL_HZ = Decimal("59.90")
MAX_NORMAL_HZ = Decimal("60.10")

# Allowed values for enum columns shared by several source tables.
ASSET_TYPES = ("plant", "substation", "transmission_line")
NETWORK_STATUSES = ("Active", "Decommissioned", "Planned")

# Allowed column values for each list_name in type_catalog.
TYPE_LISTS = {
    "occurrence_type": {
        "category": ("Outage", "Equipment Failure", "Alarm", "Emergency"),
        "type_level": ("Low", "Medium", "High", "Critical"),
    },
    "maintenance_type": {
        "category": ("Preventive", "Corrective"),
        "type_level": ("Low", "Medium", "High", "Urgent"),
    },
}

COORDINATES = tuple(
    Field(
        f"{point}_{axis}",
        "decimal(9,6)",
        nullable=True,
        bounds=f"BETWEEN -{limit} AND {limit}",
    )
    for point in ("origin", "destination", "midpoint")
    for axis, limit in (("latitude", 90), ("longitude", 180))
)

GRID_STATE = SourceTable(
    "grid_state",
    key=("state_id",),
    fields=(
        Field("state_id", "bigint"),
        Field("state_code", length=10),
        Field("state_name", length=50),
        Field("control_area", length=50, nullable=True),
    ),
)

TYPE_CATALOG = SourceTable(
    "type_catalog",
    key=("list_name", "type_id"),
    fields=(
        Field("type_id", "bigint"),
        Field("list_name", allowed=tuple(TYPE_LISTS)),
        Field("type_code", length=10),
        Field("category"),
        Field("subtype", length=50, nullable=True),
        Field("type_level"),
    ),
    row_rules=tuple(
        Rule(
            column,
            "list",
            f"list_name = '{list_name}' AND NOT {is_in(column, allowed)}",
        )
        for list_name, columns in TYPE_LISTS.items()
        for column, allowed in columns.items()
    ),
)

PLANT = SourceTable(
    "plant",
    key=("plant_id",),
    fields=(
        Field("plant_id", "bigint"),
        Field("plant_code", length=20),
        Field("plant_name", length=100),
        Field("plant_type", allowed=("Hydro", "Thermal", "Wind", "Solar", "Nuclear")),
        Field("installed_capacity", "decimal(10,2)", bounds=POSITIVE),
        Field("commissioning_date", "date", nullable=True),
        Field("operator_name", length=100, nullable=True),
        Field("state_id", "bigint"),
        Field("status", allowed=("Active", "Decommissioned", "Under Construction")),
        Field("last_updated", "timestamp_ntz"),
    ),
)

SUBSTATION = SourceTable(
    "substation",
    key=("substation_id",),
    fields=(
        Field("substation_id", "bigint"),
        Field("substation_code", length=20),
        Field("substation_name", length=100),
        Field("voltage_level_kv", "decimal(6,1)", bounds=POSITIVE),
        Field("substation_type", allowed=("Step-up", "Step-down", "Switching")),
        Field("state_id", "bigint"),
        Field("status", allowed=NETWORK_STATUSES),
        Field("last_updated", "timestamp_ntz"),
    ),
)

TRANSMISSION_LINE = SourceTable(
    "transmission_line",
    key=("line_id",),
    fields=(
        Field("line_id", "bigint"),
        Field("line_code", length=20),
        Field("line_name", length=100),
        Field("voltage_level_kv", "decimal(6,1)", bounds=POSITIVE),
        Field("length_km", "decimal(8,2)", bounds=POSITIVE),
        Field("circuit_type", allowed=("AC", "DC")),
        Field("origin_substation_id", "bigint"),
        Field("destination_substation_id", "bigint"),
        Field("status", allowed=NETWORK_STATUSES),
        Field("last_updated", "timestamp_ntz"),
        *COORDINATES,
    ),
)

GENERATION_READING = SourceTable(
    "generation_reading",
    key=("reading_timestamp", "plant_id"),
    row_id="reading_id",
    fields=(
        Field("reading_id", "bigint"),
        Field("plant_id", "bigint"),
        Field("reading_timestamp", "timestamp_ntz"),
        Field("generation_output_mw", "decimal(10,2)", bounds=NON_NEGATIVE),
        Field("available_capacity_mw", "decimal(10,2)", bounds=NON_NEGATIVE),
    ),
)

MEASUREMENT = SourceTable(
    "measurement",
    key=("reading_timestamp", "asset_id", "asset_type"),
    row_id="measurement_id",
    fields=(
        Field("measurement_id", "bigint"),
        Field("asset_type", allowed=("substation", "transmission_line")),
        Field("asset_id", "bigint"),
        Field("reading_timestamp", "timestamp_ntz"),
        Field("power_flow_mw", "decimal(10,2)", nullable=True, bounds=NON_NEGATIVE),
        Field("losses_mw", "decimal(10,2)", nullable=True, bounds=NON_NEGATIVE),
        Field(
            "frequency_hz", "decimal(6,2)", nullable=True, bounds=PLAUSIBLE_FREQUENCY
        ),
        Field("voltage_kv", "decimal(6,1)", nullable=True, bounds=POSITIVE),
        Field("system_load_mw", "decimal(10,2)", nullable=True, bounds=NON_NEGATIVE),
        Field(
            "reliability_index",
            "decimal(6,4)",
            nullable=True,
            bounds=PLAUSIBLE_RELIABILITY,
        ),
    ),
    row_rules=tuple(
        Rule(
            column,
            "substation_power",
            f"asset_type = 'substation' AND {column} IS NOT NULL",
        )
        for column in ("power_flow_mw", "losses_mw")
    ),
)

GRID_OCCURRENCE = SourceTable(
    "grid_occurrence",
    key=("occurrence_id",),
    fields=(
        Field("occurrence_id", "bigint"),
        Field("ticket_number", length=20),
        Field("occurrence_type_id", "bigint"),
        Field("start_datetime", "timestamp_ntz"),
        Field("end_datetime", "timestamp_ntz", nullable=True),
        Field("resolved_flag", "boolean"),
        Field("affected_load_mw", "decimal(10,2)", nullable=True, bounds=NON_NEGATIVE),
        Field("customers_affected", "int", nullable=True, bounds=NON_NEGATIVE),
        Field("last_updated", "timestamp_ntz"),
    ),
)

OCCURRENCE_ASSET = SourceTable(
    "occurrence_asset",
    key=("occurrence_id", "asset_type", "asset_id"),
    fields=(
        Field("occurrence_id", "bigint"),
        Field("asset_type", allowed=ASSET_TYPES),
        Field("asset_id", "bigint"),
    ),
)

WORK_ORDER = SourceTable(
    "work_order",
    key=("work_order_id",),
    fields=(
        Field("work_order_id", "bigint"),
        Field("order_number", length=20),
        Field("maintenance_type_id", "bigint"),
        Field("scheduled_date", "date", nullable=True),
        Field("planned_duration_hours", "decimal(6,2)", nullable=True, bounds=POSITIVE),
        Field(
            "actual_duration_hours", "decimal(6,2)", nullable=True, bounds=NON_NEGATIVE
        ),
        Field("cost", "decimal(12,2)", nullable=True, bounds=NON_NEGATIVE),
        Field("overdue_flag", "boolean"),
        Field(
            "asset_availability_pct", "decimal(5,2)", nullable=True, bounds=PERCENTAGE
        ),
        Field("last_updated", "timestamp_ntz"),
    ),
)

WORK_ORDER_ASSET = SourceTable(
    "work_order_asset",
    key=("work_order_id", "asset_type", "asset_id"),
    fields=(
        Field("work_order_id", "bigint"),
        Field("asset_type", allowed=ASSET_TYPES),
        Field("asset_id", "bigint"),
    ),
)

ASSET_STATUS = SourceTable(
    "asset_status",
    key=("asset_id", "asset_type", "snapshot_date"),
    fields=(
        Field("snapshot_date", "date"),
        Field("asset_type", allowed=ASSET_TYPES),
        Field("asset_id", "bigint"),
        Field("availability_pct", "decimal(5,2)", nullable=True, bounds=PERCENTAGE),
        Field("in_operation_flag", "boolean"),
    ),
)

ALL_TABLES = (
    GRID_STATE,
    TYPE_CATALOG,
    PLANT,
    SUBSTATION,
    TRANSMISSION_LINE,
    GENERATION_READING,
    MEASUREMENT,
    GRID_OCCURRENCE,
    OCCURRENCE_ASSET,
    WORK_ORDER,
    WORK_ORDER_ASSET,
    ASSET_STATUS,
)

STATES = Entity(GRID_STATE, "state_id", "state_code")
OCCURRENCE_TYPES = Entity(
    TYPE_CATALOG, "type_id", "type_code", "list_name = 'occurrence_type'"
)
MAINTENANCE_TYPES = Entity(
    TYPE_CATALOG, "type_id", "type_code", "list_name = 'maintenance_type'"
)
PLANTS = Entity(PLANT, "plant_id", "plant_code")
SUBSTATIONS = Entity(SUBSTATION, "substation_id", "substation_code")
LINES = Entity(TRANSMISSION_LINE, "line_id", "line_code")
OCCURRENCES = Entity(GRID_OCCURRENCE, "occurrence_id", "ticket_number")
WORK_ORDERS = Entity(WORK_ORDER, "work_order_id", "order_number")

FOREIGN_KEYS = (
    ForeignKey(PLANT, "state_id", STATES),
    ForeignKey(SUBSTATION, "state_id", STATES),
    ForeignKey(TRANSMISSION_LINE, "origin_substation_id", SUBSTATIONS),
    ForeignKey(TRANSMISSION_LINE, "destination_substation_id", SUBSTATIONS),
    ForeignKey(GENERATION_READING, "plant_id", PLANTS),
    ForeignKey(GRID_OCCURRENCE, "occurrence_type_id", OCCURRENCE_TYPES),
    ForeignKey(WORK_ORDER, "maintenance_type_id", MAINTENANCE_TYPES),
    ForeignKey(OCCURRENCE_ASSET, "occurrence_id", OCCURRENCES),
    ForeignKey(WORK_ORDER_ASSET, "work_order_id", WORK_ORDERS),
)
