"""The six fact tables: how they are built from the vault, and their storage schemas.

A *labelled* row has the fact's own columns plus these dimension attributes: `day`, `asset_type`,
`asset_code`, `version_start`, `rating`, `plant_type`, its flag as 'Y' or 'N', for events
`type_code`, `category` and `type_level`, and optionally `state_code` and `control_area`. A *stored*
row replaces these attributes with surrogate keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from gridhouse.functions.numbers import round_to_decimal
from gridhouse.functions.times import (
    date_key,
    day_of,
    timestamp_to_minute_number,
    minute_of_day,
    seconds_between,
)
from gridhouse.galaxy.dimensions import (
    MAINTENANCE_TYPES,
    OCCURRENCE_TYPES,
    STATE_ATTRIBUTES,
    LookupDimension,
)
from gridhouse.galaxy.generated import junk_key
from gridhouse.operators.joins import reduce_and_join, splittable_join
from gridhouse.operators.relational import latest_per_key, with_columns
from gridhouse.operators.temporal import valid_on
from gridhouse.sources.assets import ALL_KINDS, LINE, METERED_KINDS, PLANT, AssetKind
from gridhouse.vault import mappings
from gridhouse.vault.mappings import EventKind
from gridhouse.vault.model import Mapping
from gridhouse.vault.readers import Vault

DAYS_PER_YEAR = "365.2425"


@dataclass(frozen=True, kw_only=True, eq=False)
class Fact(ABC):
    """Base definition of a fact table covering the given asset `kinds`.

    `by_minute` facts also reference the time-of-day dimension. `derived` defines the `measures`
    that are not in the vault. `flag` is stored as a junk dimension key. `row_key` names the
    fact's own surrogate key, if any. `recency` columns are stored so that a stream can
    distinguish a late-arriving row from a newer one.
    """

    name: str
    kinds: Sequence[AssetKind]
    by_minute: bool
    measures: Sequence[str]
    derived: dict[str, str] = field(default_factory=dict)
    flag: str | None = None
    row_key: str | None = None
    types: LookupDimension | None = None
    recency: Sequence[str] = ()

    @property
    def time_keys(self) -> list[str]:
        """The date key, plus the time-of-day key for minute-grain facts."""
        return ["sk_date", "sk_time_of_day"] if self.by_minute else ["sk_date"]

    @property
    def asset_keys(self) -> list[str]:
        """One foreign key per asset kind; exactly one is non-null in a stored row."""
        return [kind.surrogate_key for kind in self.kinds]

    @property
    def grain(self) -> list[str]:
        """The stored columns that uniquely identify a row."""
        return [*self.identity, *self.asset_keys]

    @property
    def order(self) -> list[str]:
        """The sort columns for data files: asset version, then time."""
        return [*self.asset_keys, *self.time_keys]

    @property
    @abstractmethod
    def moment(self) -> str:
        """The event-time column in the vault."""

    @property
    @abstractmethod
    def identity(self) -> list[str]:
        """The columns that uniquely identify a row within one asset."""

    @property
    @abstractmethod
    def source(self) -> list[str]:
        """The source tables in the vault."""

    @abstractmethod
    def rows(
        self, vault: Vault, assets: DataFrame, kinds: Sequence[AssetKind]
    ) -> DataFrame:
        """Return labelled rows for the given asset kinds, without the event type attributes."""

    def stored_form(self, df: DataFrame) -> DataFrame:
        """Replace dimension attributes with surrogate keys."""
        keys = [
            *dict.fromkeys([*self.identity, *self.time_keys]),
            *(
                f"if(asset_type = '{kind.asset_type}', sk_asset, NULL) AS {kind.surrogate_key}"
                for kind in self.kinds
            ),
            "sk_state",
        ]
        if self.types:
            keys.append(self.types.surrogate_key)
        if self.flag:
            keys.append(f"{junk_key(self.flag)} AS sk_junk_flags")
        return df.selectExpr(*keys, *self.measures, *self.recency)

    def readable_form(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select fact columns from labelled rows, with business keys instead of surrogate keys."""
        first_kind, *other_kinds = self.kinds
        asset_columns = (
            ["asset_type", "asset_code"]
            if other_kinds
            else [f"asset_code AS {first_kind.code}"]
        )
        columns = [
            *self.identity,
            *asset_columns,
            "version_start",
            *self.time_keys,
            "state_code",
        ]
        if self.types:
            columns.append("type_code")
        if self.flag:
            columns.append(self.flag)
        return df.selectExpr(*dict.fromkeys(columns), *self.measures, *extra_columns)

    @property
    def _in_version(self) -> str:
        """SQL predicate matching a row's date to an asset version; unmatched rows are dropped."""
        return valid_on(day_of(self.moment), "version_start", "version_end")

    def _labelled(self, joined_df: DataFrame) -> DataFrame:
        """Add keys, flags and derived measures to rows already joined to their asset version."""
        joined_df = with_columns(joined_df, day=day_of(self.moment))
        columns = {"sk_date": date_key("day"), **self.derived}
        if "state_since" in joined_df.columns:
            columns.update(
                {
                    name: f"if(day >= state_since, {name}, NULL)"
                    for name in STATE_ATTRIBUTES
                }
            )
        if self.by_minute:
            columns["sk_time_of_day"] = minute_of_day(self.moment)
        if self.flag:
            columns[self.flag] = f"if({self.flag}, 'Y', 'N')"
        return with_columns(joined_df, **columns)


@dataclass(frozen=True, kw_only=True, eq=False)
class SeriesFact(Fact):
    """A fact with one row per asset and minute (or day), from a `feed` of readings or snapshots."""

    feed: Mapping

    @property
    def moment(self) -> str:
        return self.feed.moment

    @property
    def identity(self) -> list[str]:
        return self.time_keys

    @property
    def source(self) -> list[str]:
        return [self.feed.target_for(kind).name for kind in self.kinds]

    def rows(
        self, vault: Vault, assets: DataFrame, kinds: Sequence[AssetKind]
    ) -> DataFrame:
        return self.from_series(vault.series(self.feed, kinds), assets, vault.asset_key)

    def from_series(
        self, series: DataFrame, assets: DataFrame, asset_key: str
    ) -> DataFrame:
        """Deduplicate `Vault.series` rows per asset and time bucket (minute or day) and label them.

        Keeps the row with the latest event time, breaking ties by the latest `extracted_at`.
        """
        time_bucket = (
            timestamp_to_minute_number(self.moment) if self.by_minute else self.moment
        )
        join_keys = [asset_key, "asset_type"]
        deduplicate = partial(
            latest_per_key,
            key=[time_bucket, *join_keys],
            order=[self.moment, "extracted_at"],
        )
        return self._labelled(
            reduce_and_join(series, assets, join_keys, self._in_version, deduplicate)
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class EventFact(Fact):
    """A fact with one row per event and asset, built from the event's latest details.

    Measures are repeated in full for each asset, not allocated across assets.
    """

    events: EventKind

    @property
    def moment(self) -> str:
        return self.events.moment

    @property
    def identity(self) -> list[str]:
        return [self.events.details.business_key]

    @property
    def source(self) -> list[str]:
        return [*self.events.details.tables, *self.events.links.tables]

    def rows(
        self, vault: Vault, assets: DataFrame, kinds: Sequence[AssetKind]
    ) -> DataFrame:
        events = vault.event_rows(self.events, kinds).drop("type_code")
        joined_df = splittable_join(events, assets, [vault.asset_key, "asset_type"])
        return self._labelled(joined_df.filter(self._in_version))


GENERATION = SeriesFact(
    name="fact_energy_generation",
    kinds=[PLANT],
    feed=mappings.GENERATION_READING,
    by_minute=True,
    measures=["generation_output_mw", "available_capacity_mw", "capacity_factor_pct"],
    # Two extra decimal places in the dividend prevent double rounding of the quotient.
    derived={
        "capacity_factor_pct": round_to_decimal(
            "try_divide(generation_output_mw * 100.00, rating)", 7, 4
        )
    },
    recency=["reading_timestamp", "extracted_at"],
)

TRANSMISSION = SeriesFact(
    name="fact_energy_transmission",
    kinds=[LINE],
    feed=mappings.MEASUREMENT,
    by_minute=True,
    measures=["power_flow_mw", "line_loading_pct", "losses_mw"],
    # The source has no line ratings, so line loading cannot be computed.
    derived={"line_loading_pct": "CAST(NULL AS DECIMAL(7, 4))"},
)

MONITORING = SeriesFact(
    name="fact_power_system_monitoring",
    kinds=METERED_KINDS,
    feed=mappings.MEASUREMENT,
    by_minute=True,
    measures=["frequency_hz", "voltage_kv", "reliability_index", "system_load_mw"],
    row_key="sk_monitoring_id",
)

OCCURRENCES = EventFact(
    name="fact_grid_occurrence",
    kinds=ALL_KINDS,
    events=mappings.OCCURRENCES,
    types=OCCURRENCE_TYPES,
    by_minute=True,
    measures=["duration_minutes", "affected_load_mw", "customers_affected"],
    derived={
        "duration_minutes": round_to_decimal(
            f"{seconds_between('start_datetime', 'end_datetime')} / 60", 10, 2
        )
    },
    flag="resolved_flag",
    row_key="sk_occurrence_fact",
)

MAINTENANCE = EventFact(
    name="fact_maintenance",
    kinds=ALL_KINDS,
    events=mappings.WORK_ORDERS,
    types=MAINTENANCE_TYPES,
    by_minute=False,
    measures=[
        "planned_duration_hours",
        "actual_duration_hours",
        "cost",
        "asset_availability_pct",
    ],
    flag="overdue_flag",
    row_key="sk_maintenance_fact",
)

ASSET_STATUS = SeriesFact(
    name="fact_asset_status",
    kinds=ALL_KINDS,
    feed=mappings.ASSET_STATUS,
    by_minute=False,
    measures=["availability_pct", "asset_age_years"],
    derived={
        "asset_age_years": round_to_decimal(
            f"datediff(day, commissioning_date) / {DAYS_PER_YEAR}", 6, 2
        )
    },
    flag="in_operation_flag",
    row_key="sk_asset_status_id",
)

ALL_FACTS = (
    GENERATION,
    TRANSMISSION,
    MONITORING,
    OCCURRENCES,
    MAINTENANCE,
    ASSET_STATUS,
)
