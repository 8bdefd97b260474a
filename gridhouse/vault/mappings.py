"""Mappings for the 13 vault load steps, which populate 8 hubs, 9 links and 17 satellites.

Satellite attributes are hashed in the order they are listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from gridhouse.functions.literals import literal
from gridhouse.functions.times import seconds_between
from gridhouse.sources import assets, tables
from gridhouse.sources.assets import ALL_KINDS, METERED_KINDS, AssetKind, asset_type_in
from gridhouse.sources.declarations import Entity, SourceTable
from gridhouse.vault.model import AssetLookup, IdLookup, Mapping
from gridhouse.vault.targets import (
    Hub,
    Link,
    OverwritingSatellite,
    SeriesSatellite,
    Target,
    VersionedSatellite,
)

LINE_ENDS = ("origin", "destination")
LINE_END_LINK = "link_transmission_line_substation"


def state_link_name(kind: AssetKind) -> str:
    """Return the name of the link table between a plant or substation and its state."""
    return f"link_{kind.name}_state"


def _build_type_mapping(name: str, order: int, entity: Entity) -> Mapping:
    return Mapping(
        name,
        order,
        entity.table,
        where=entity.where,
        business_key=entity.code_column,
        targets=[
            Hub(f"hub_{name}", entity),
            OverwritingSatellite(
                f"sat_{name}_attributes", ["category", "subtype", "type_level"]
            ),
        ],
    )


def _build_asset_targets(kind: AssetKind, attributes: list[str]) -> list[Target]:
    return [
        Hub(kind.hub, kind.records),
        VersionedSatellite(kind.satellite("attributes"), attributes),
        VersionedSatellite(kind.satellite("status"), ["status"]),
    ]


def _build_located_asset_mapping(
    kind: AssetKind, order: int, attributes: list[str], **computed: str
) -> Mapping:
    link_keys = {"asset_hash_key": "hash_key", "state_hash_key": "state_hash_key"}
    hubs = {"asset_hash_key": kind.hub, "state_hash_key": "hub_state"}
    return Mapping(
        kind.name,
        order,
        kind.records.table,
        business_key=kind.code,
        lookups=[IdLookup("state", "state_id", tables.STATES)],
        computed=computed,
        targets=[
            *_build_asset_targets(kind, attributes),
            Link(state_link_name(kind), [link_keys], hubs),
        ],
    )


def _build_event_asset_mapping(
    event: str, order: int, source: SourceTable, entity: Entity
) -> Mapping:
    def build_link(kind: AssetKind) -> Link:
        hubs = {f"{event}_hash_key": f"hub_{event}", "asset_hash_key": kind.hub}
        return Link(
            f"link_{event}_{kind.name}", [{key: key for key in hubs}], hubs, kind=kind
        )

    return Mapping(
        source.name,
        order,
        source,
        where=asset_type_in(ALL_KINDS),
        lookups=[AssetLookup(ALL_KINDS), IdLookup(event, entity.id_column, entity)],
        waits=True,
        targets=[build_link(kind) for kind in ALL_KINDS],
    )


STATE = Mapping(
    "state",
    10,
    tables.GRID_STATE,
    business_key="state_code",
    targets=[
        Hub("hub_state", tables.STATES),
        OverwritingSatellite("sat_state_attributes", ["state_name", "control_area"]),
    ],
)

OCCURRENCE_TYPE = _build_type_mapping("occurrence_type", 20, tables.OCCURRENCE_TYPES)

MAINTENANCE_TYPE = _build_type_mapping("maintenance_type", 30, tables.MAINTENANCE_TYPES)

POWER_PLANT = _build_located_asset_mapping(
    assets.PLANT,
    40,
    [
        "plant_name",
        "plant_type",
        "installed_capacity_mw",
        "commissioning_date",
        "operator_name",
    ],
    installed_capacity_mw="installed_capacity",
)

SUBSTATION = _build_located_asset_mapping(
    assets.SUBSTATION, 50, ["substation_name", "voltage_level_kv", "substation_type"]
)

TRANSMISSION_LINE = Mapping(
    assets.LINE.name,
    60,
    tables.TRANSMISSION_LINE,
    business_key="line_code",
    lookups=[
        IdLookup(end, f"{end}_substation_id", tables.SUBSTATIONS) for end in LINE_ENDS
    ],
    targets=[
        *_build_asset_targets(
            assets.LINE,
            ["line_code", "voltage_level_kv", "length_km", "circuit_type"]
            + [coordinate.name for coordinate in tables.COORDINATES],
        ),
        Link(
            LINE_END_LINK,
            [
                {
                    "line_hash_key": "hash_key",
                    "substation_hash_key": f"{end}_hash_key",
                    "role_code": f"'{end.upper()}'",
                }
                for end in LINE_ENDS
            ],
            {
                "line_hash_key": assets.LINE.hub,
                "substation_hash_key": assets.SUBSTATION.hub,
            },
        ),
    ],
)

GENERATION_READING = Mapping(
    "generation_reading",
    70,
    tables.GENERATION_READING,
    computed={"asset_type": literal(assets.PLANT.asset_type), "asset_id": "plant_id"},
    lookups=[AssetLookup([assets.PLANT])],
    waits=True,
    targets=[
        SeriesSatellite(
            "sat_gen_reading",
            "reading_timestamp",
            ["generation_output_mw", "available_capacity_mw"],
            kind=assets.PLANT,
        )
    ],
)

MEASUREMENT = Mapping(
    "measurement",
    80,
    tables.MEASUREMENT,
    where=asset_type_in(METERED_KINDS),
    lookups=[AssetLookup(METERED_KINDS)],
    waits=True,
    targets=[
        SeriesSatellite(
            "sat_substation_measurement",
            "reading_timestamp",
            ["frequency_hz", "voltage_kv", "system_load_mw", "reliability_index"],
            kind=assets.SUBSTATION,
        ),
        SeriesSatellite(
            "sat_line_measurement",
            "reading_timestamp",
            ["power_flow_mw", "losses_mw", "frequency_hz", "voltage_kv"],
            kind=assets.LINE,
        ),
    ],
)

OCCURRENCE = Mapping(
    "occurrence",
    90,
    tables.GRID_OCCURRENCE,
    business_key="ticket_number",
    lookups=[IdLookup("type", "occurrence_type_id", tables.OCCURRENCE_TYPES)],
    targets=[
        Hub("hub_occurrence", tables.OCCURRENCES),
        VersionedSatellite(
            "sat_occurrence_detail",
            [
                "type_code",
                "start_datetime",
                "end_datetime",
                "resolved_flag",
                "affected_load_mw",
                "customers_affected",
            ],
            derived={
                "type_hash_key": "type_hash_key",
                "duration_minutes": (
                    f"double({seconds_between('start_datetime', 'end_datetime')}) / 60"
                ),
            },
        ),
    ],
)

OCCURRENCE_ASSET = _build_event_asset_mapping(
    "occurrence", 100, tables.OCCURRENCE_ASSET, tables.OCCURRENCES
)

WORK_ORDER_DETAILS = (
    "scheduled_date",
    "planned_duration_hours",
    "actual_duration_hours",
    "cost",
    "overdue_flag",
    "asset_availability_pct",
)

WORK_ORDER = Mapping(
    "work_order",
    110,
    tables.WORK_ORDER,
    business_key="order_number",
    lookups=[IdLookup("type", "maintenance_type_id", tables.MAINTENANCE_TYPES)],
    targets=[
        Hub("hub_work_order", tables.WORK_ORDERS),
        VersionedSatellite(
            "sat_work_order_detail",
            ["type_code", *WORK_ORDER_DETAILS],
            derived={"type_hash_key": "type_hash_key"},
        ),
    ],
)

WORK_ORDER_ASSET = _build_event_asset_mapping(
    "work_order", 120, tables.WORK_ORDER_ASSET, tables.WORK_ORDERS
)

ASSET_STATUS = Mapping(
    "asset_status",
    130,
    tables.ASSET_STATUS,
    where=asset_type_in(ALL_KINDS),
    lookups=[AssetLookup(ALL_KINDS)],
    waits=True,
    targets=[
        SeriesSatellite(
            kind.satellite("daily_snapshot"),
            "snapshot_date",
            ["availability_pct", "in_operation_flag"],
            kind=kind,
        )
        for kind in ALL_KINDS
    ],
)

ALL_MAPPINGS = (
    STATE,
    OCCURRENCE_TYPE,
    MAINTENANCE_TYPE,
    POWER_PLANT,
    SUBSTATION,
    TRANSMISSION_LINE,
    GENERATION_READING,
    MEASUREMENT,
    OCCURRENCE,
    OCCURRENCE_ASSET,
    WORK_ORDER,
    WORK_ORDER_ASSET,
    ASSET_STATUS,
)

# The mapping that loads the master data for each asset kind.
ASSET_MAPPINGS = {
    assets.PLANT: POWER_PLANT,
    assets.SUBSTATION: SUBSTATION,
    assets.LINE: TRANSMISSION_LINE,
}

TIME_SERIES_MAPPINGS = (GENERATION_READING, MEASUREMENT, ASSET_STATUS)


@dataclass(frozen=True)
class EventKind:
    """A type of asset event: its detail and link mappings, and its event time column."""

    details: Mapping
    links: Mapping
    moment: str

    @property
    def name(self) -> str:
        """The name of the event type."""
        return self.details.name


OCCURRENCES = EventKind(OCCURRENCE, OCCURRENCE_ASSET, "start_datetime")
WORK_ORDERS = EventKind(WORK_ORDER, WORK_ORDER_ASSET, "scheduled_date")
EVENT_KINDS = (OCCURRENCES, WORK_ORDERS)
