"""A small synthetic power grid dataset that overrepresents the edge cases found in real extracts.

Values are sampled from small pools to produce reverted, same-day, backdated and tied changes.
The data also includes orphaned foreign keys, late-arriving parent records, strings that contain
delimiters, and duplicate rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from gridhouse.sources import tables
from gridhouse.sources.declarations import SourceTable
from gridhouse.vault.customers import CUSTOMER_TABLE, NATION_TABLE
from tests.support import land

EXTRACTS = [datetime(2026, 3, day, 12) for day in (10, 11, 12, 13)]
# These dates cover a year boundary and the North American DST gap (02:00 to 03:00).
DAYS = [
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 1, 7),
    date(2026, 1, 8),
    date(2026, 3, 8),
]
MINUTES = [0, 1, 4, 10, 11, 62, 65, 125, 130, 360, 1085, 1437, 1439]
UNKNOWN_ID = 99

Rows = list[dict[str, object]]


def _decimals(*values: str | None) -> list[Decimal | None]:
    return [None if value is None else Decimal(value) for value in values]


_VALUE_POOLS = {
    "state_name": ["North", "North|", "Süd 🌍"],
    "control_area": ["Coast", "Coast", "Delta", "coast", "∅", None],
    "category": ["Outage", "Outage", "Equipment Failure", "Preventive"],
    "subtype": ["Relay", "∅", None],
    "type_level": ["Critical", "Low", "low", "ALL"],
    "plant_name": ["Mill", "Mill ", "O'Mill|", "M" * 150],
    "plant_type": ["Hydro", "Wind", "wind"],
    "installed_capacity": _decimals("300.00", "300.00", "64.00", "0.05", "0.00"),
    "commissioning_date": [date(1980, 2, 29), date(2026, 6, 1), None],
    "operator_name": ["Volt", "Volt", "", None],
    "status": ["Active", "Active", "Active", "Active", "Planned", "active"],
    "substation_name": ["Hub", "Spur", "Ünter"],
    "voltage_level_kv": _decimals("230.0", "230.0", "500.0", "0.0"),
    "substation_type": ["Step-up", "Switching"],
    "line_name": ["Tie", "Link"],
    "length_km": _decimals("12.50", "0.00"),
    "circuit_type": ["AC"],
    **{
        field.name: _decimals("0.000000", "-91.000001", None)
        for field in tables.COORDINATES[:1]
    },
    **{field.name: _decimals("1.500000") for field in tables.COORDINATES[1:]},
    "generation_output_mw": _decimals(
        "0.00", "0.01", "0.01", "-0.03", "150.10", "320.00"
    ),
    "available_capacity_mw": _decimals("64.00", "64.00", "300.01"),
    "power_flow_mw": _decimals("10.00", "10.00", "30.00", "0.00", "-5.00", None),
    "losses_mw": _decimals("0.10", "0.30", "-0.10", None),
    "frequency_hz": _decimals(
        "60.00", "59.90", "59.89", "60.11", "45.00", "65.01", None
    ),
    "voltage_kv": _decimals("229.5", "0.0", None),
    "system_load_mw": _decimals("40.00", "40.00", "0.00", "-1.00", None),
    "reliability_index": _decimals("0.9990", "1.0001", None),
    "resolved_flag": [True, False],
    "affected_load_mw": _decimals("5.00", None),
    "customers_affected": [7, 7, -1, None],
    "scheduled_date": [*DAYS, *DAYS, date(2052, 2, 29), None],
    "planned_duration_hours": _decimals("4.00", "4.00", "0.00", None),
    "actual_duration_hours": _decimals("6.50", "6.50", None),
    "cost": _decimals("100.00", None),
    "overdue_flag": [True, False],
    "asset_availability_pct": _decimals("50.00"),
    "availability_pct": _decimals("100.00", "100.00", "33.33", "101.00", "-1.00", None),
    "in_operation_flag": [True, False],
}


class MessyGrid:
    """Seeded test data generator for all twelve source tables."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self.rows: dict[SourceTable, Rows] = {}
        self._add_master_data()
        self._add_series()
        self._add_events()

    def land(self, landing_dir: Path) -> str:
        """Write all grid tables, plus the two customer domain tables, to a landing directory."""
        for table, rows in self.rows.items():
            land(landing_dir, table, rows)
        land(landing_dir, NATION_TABLE, [{"n_nationkey": 1, "n_name": "Atlantis"}])
        customers = [
            (1, "A|", 1, None),
            (2, None, 1, "Home"),
            (3, "C", 2, ""),
            (4, "D", None, ""),
        ]
        land(
            landing_dir,
            CUSTOMER_TABLE,
            (dict(zip(CUSTOMER_TABLE.columns, c)) for c in customers),
        )
        return str(landing_dir)

    def _add_master_data(self) -> None:
        states = [
            {"state_id": n, "state_code": code}
            for n, code in enumerate(["N", "n", "N "])
        ]
        self._deliver(tables.GRID_STATE, states, late=0)
        list_names = [*tables.TYPE_LISTS, "other"]
        types = [
            {"list_name": name, "type_id": n, "type_code": f"T{n}"}
            for name in list_names
            for n in range(5)
        ]
        self._deliver(tables.TYPE_CATALOG, types, late=0)
        state_pool = {"state_id": [0, 0, 1, 1, 2, UNKNOWN_ID]}
        self._deliver(
            tables.PLANT, _make_keyed_records("plant_id", "plant_code", 8), **state_pool
        )
        substations = _make_keyed_records("substation_id", "substation_code", 8)
        self._deliver(tables.SUBSTATION, substations[:6], late=0, **state_pool)
        self._deliver(tables.SUBSTATION, substations[6:], late=1, **state_pool)
        endpoint_ids = [*range(6), *range(6), UNKNOWN_ID]
        self._deliver(
            tables.TRANSMISSION_LINE,
            _make_keyed_records("line_id", "line_code", 8),
            origin_substation_id=endpoint_ids,
            destination_substation_id=endpoint_ids,
        )

    def _add_series(self) -> None:
        readings = [
            {"plant_id": self._asset()["asset_id"], "reading_timestamp": self._moment()}
            for _ in range(500)
        ]
        self._deliver(tables.GENERATION_READING, readings, reading_id=range(9))
        telemetry = [
            {**self._asset(), "reading_timestamp": self._moment()} for _ in range(4000)
        ]
        self._deliver(tables.MEASUREMENT, telemetry, measurement_id=range(9))
        snapshots = [
            {**self._asset(), "snapshot_date": self._random.choice(DAYS)}
            for _ in range(300)
        ]
        self._deliver(tables.ASSET_STATUS, snapshots)

    def _add_events(self) -> None:
        timestamps = [self._moment() for _ in range(40)]
        type_ids = [*range(4), *range(4), UNKNOWN_ID]
        self._deliver(
            tables.GRID_OCCURRENCE,
            _make_keyed_records("occurrence_id", "ticket_number", 80),
            occurrence_type_id=type_ids,
            start_datetime=[*timestamps, datetime(1998, 5, 5)],
            end_datetime=[*timestamps, *[None] * 4, *[datetime(2300, 1, 1)] * 2],
        )
        orders = _make_keyed_records("work_order_id", "order_number", 80)
        self._deliver(tables.WORK_ORDER, orders, maintenance_type_id=type_ids)
        for table in (tables.OCCURRENCE_ASSET, tables.WORK_ORDER_ASSET):
            event_key, randrange = table.key[0], self._random.randrange
            links = [{**self._asset(), event_key: randrange(84)} for _ in range(260)]
            self._deliver(table, links)

    def _asset(self) -> dict[str, object]:
        types = [*tables.ASSET_TYPES * 6, "Substation", "transmission_line "]
        return {
            "asset_type": self._random.choice(types),
            "asset_id": self._random.randrange(9),
        }

    def _moment(self) -> datetime:
        choice = self._random.choice
        offset = timedelta(
            minutes=choice(MINUTES), seconds=choice([0, 0, 0, 0.3, 30, 59.999999])
        )
        return datetime.combine(choice(DAYS), datetime.min.time()) + offset

    def _deliver(
        self, table: SourceTable, records: Rows, late: float = 0.4, **pool_overrides
    ) -> None:
        """Add each record to its first extract and some later ones, randomly updating values."""
        choice = self._random.choice
        rand = self._random.random
        update_times = [datetime(2025, 1, 1)] * 2 + [
            datetime(d.year, d.month, d.day, 1) for d in DAYS
        ]
        pools = {**_VALUE_POOLS, "last_updated": update_times, **pool_overrides}
        rows = self.rows.setdefault(table, [])
        for record in {tuple(r[k] for k in table.key): r for r in records}.values():
            first_extract, *later_extracts = EXTRACTS[
                choice([1, 2, 3]) if rand() < late else 0 :
            ]
            row = dict(record)
            for extracted_at in [
                first_extract,
                *(ts for ts in later_extracts if rand() < 0.7),
            ]:
                for column in table.columns:
                    should_resample = column == "last_updated" or rand() < 0.2
                    if column not in row or (should_resample and column not in record):
                        row[column] = choice(pools[column])
                rows += [{**row, "extracted_at": extracted_at}] * choice([1, 1, 1, 3])
        self._random.shuffle(rows)


def _make_keyed_records(id_column: str, code_column: str, count: int) -> Rows:
    """Build pairs of records whose codes differ by a trailing space and repeat across tables."""
    return [
        {id_column: n, code_column: f"É{n // 2}" + " " * (n % 2)} for n in range(count)
    ]
