"""Vault table types (hubs, links and satellites) and how each merges resolved source rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame

from gridhouse.functions.hashing import hash_diff, link_hash_key
from gridhouse.functions.times import day_of, month_key
from gridhouse.operators.history import find_backdated_deliveries, merge_versions
from gridhouse.operators.merge import select_new_rows, overwrite_changed
from gridhouse.operators.relational import struct_of, with_columns
from gridhouse.sources.assets import AssetKind, asset_type_in
from gridhouse.sources.declarations import Entity

# A change takes effect on the day the source last updated the record.
EFFECTIVE_DAY = day_of("last_updated")
# Partition columns for the resolved rows of a time series feed.
SERIES_PARTITION_COLUMNS = ("asset_id", "stretch")


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


@dataclass(frozen=True)
class Target(ABC):
    """A vault table. If `kind` is set, only that asset kind is loaded from a polymorphic source."""

    name: str
    kind: AssetKind | None = field(default=None, kw_only=True)

    @property
    @abstractmethod
    def key(self) -> list[str]:
        """The columns that uniquely identify a stored row."""

    @property
    def record_key(self) -> list[str]:
        """The columns that match an incoming row to all existing rows it can change."""
        return self.key

    @abstractmethod
    def merge(self, existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        """Merge incoming rows with the existing ones and return the rows to write."""

    @abstractmethod
    def _shape(self, batch: DataFrame) -> DataFrame:
        """Select this table's columns."""

    def offered(self, batch: DataFrame) -> DataFrame:
        """Project resolved source rows onto this table's schema."""
        return self._shape(
            batch.filter(asset_type_in([self.kind])) if self.kind else batch
        )


@dataclass(frozen=True)
class InsertOnlyTarget(Target):
    """An append-only table that keeps the first row loaded for each key."""

    def merge(self, existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return select_new_rows(existing, incoming, self.key, "load_date")


@dataclass(frozen=True)
class Hub(InsertOnlyTarget):
    """Stores each business key once, with the record's source ID."""

    records: Entity

    @property
    def key(self) -> list[str]:
        return ["hash_key"]

    def _shape(self, batch: DataFrame) -> DataFrame:
        source_id = f"{self.records.id_column} AS source_id"
        return batch.selectExpr(
            "hash_key", self.records.code_column, source_id, "load_date"
        )


@dataclass(frozen=True)
class Link(InsertOnlyTarget):
    """Stores each relationship once.

    A source row produces one link per entry of `ends`. Each entry maps the link's columns, in
    hashing order, to expressions on the resolved row. `hubs` names the hub that each column
    references, if the vault has one.
    """

    ends: Sequence[dict[str, str]]
    hubs: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> list[str]:
        return ["link_hash_key"]

    def _shape(self, batch: DataFrame) -> DataFrame:
        link_structs = ", ".join(
            struct_of(_alias_expressions(exprs)) for exprs in self.ends
        )
        return batch.selectExpr(
            f"inline(array({link_structs}))", "load_date"
        ).selectExpr(f"{link_hash_key(*self.ends[0])} AS link_hash_key", "*")


@dataclass(frozen=True)
class RecordSatellite(Target):
    """Stores the descriptive attributes of a hub's records.

    Change detection compares all `attributes`. `derived` columns are stored but not compared.
    """

    attributes: Sequence[str]
    derived: dict[str, str] = field(default_factory=dict)

    @property
    def subject(self) -> str:
        """The satellite's subject, taken from the last word of its name."""
        return self.name.rpartition("_")[2]

    @property
    def fingerprint(self) -> str:
        """The SQL expression for the `hash_diff` of a resolved row."""
        return hash_diff(*self.attributes)

    def carrying(self, *columns: str) -> Self:
        """Return a copy of this satellite that also passes through the given columns."""
        return replace(
            self, derived={**self.derived, **{name: name for name in columns}}
        )

    def _shape(self, batch: DataFrame, *extra_exprs: str) -> DataFrame:
        return batch.selectExpr(
            "hash_key",
            *extra_exprs,
            f"{self.fingerprint} AS hash_diff",
            *self.attributes,
            *_alias_expressions(self.derived),
            "load_date",
            "extracted_at",
        )


@dataclass(frozen=True)
class OverwritingSatellite(RecordSatellite):
    """Stores only the current attributes of each record (SCD Type 1)."""

    @property
    def key(self) -> list[str]:
        return ["hash_key"]

    def merge(self, existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return overwrite_changed(
            existing, incoming, self.key, "extracted_at", ["hash_diff"]
        )


@dataclass(frozen=True)
class VersionedSatellite(RecordSatellite):
    """Stores one version of each record per day on which it changed (SCD Type 2)."""

    @property
    def key(self) -> list[str]:
        return ["hash_key", "start_date"]

    @property
    def record_key(self) -> list[str]:
        return ["hash_key"]

    def merge(self, existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return merge_versions(existing, incoming, "hash_key")

    def refused(
        self, existing: DataFrame | None, batch: DataFrame, screen: bool
    ) -> DataFrame:
        """Return the changes rejected for predating the version they would replace."""
        if existing is not None:
            existing = existing.selectExpr("*", "string(NULL) AS business_key")
        incoming = self.carrying("business_key").offered(batch)
        return find_backdated_deliveries(
            existing, incoming, "hash_key", screen=screen
        ).selectExpr(
            "business_key",
            f"'{self.subject}' AS satellite",
            "extracted_at",
            "start_date AS effective_date",
            "open_start_date",
            f"to_json({struct_of(self.attributes)}) AS refused_values",
        )

    def _shape(self, batch: DataFrame, *extra_exprs: str) -> DataFrame:
        return super()._shape(batch, f"{EFFECTIVE_DAY} AS start_date", *extra_exprs)


@dataclass(frozen=True)
class SeriesSatellite(Target):
    """Stores measures per asset and `moment`, partitioned by month; corrections overwrite rows."""

    moment: str
    measures: Sequence[str]

    @property
    def key(self) -> list[str]:
        return ["hash_key", self.moment]

    def merge(
        self,
        existing: DataFrame | None,
        incoming: DataFrame,
        single_extract: bool = False,
    ) -> DataFrame:
        """Upsert per time bucket, so that rows with the same long hash key stay co-located.

        Incoming rows are already partitioned by `SERIES_PARTITION_COLUMNS`. They are reshuffled
        only to merge with existing rows, which identify their asset by hash key alone.
        """
        partition_columns = SERIES_PARTITION_COLUMNS
        if existing is not None:
            partition_columns = ["stretch"]
            inputs = (existing, incoming.drop(*SERIES_PARTITION_COLUMNS))
            month = month_key(self.moment)
            existing, incoming = (
                with_time_bucket(df, self.moment, month) for df in inputs
            )
        return overwrite_changed(
            existing,
            incoming,
            [*self.key, *partition_columns],
            "extracted_at",
            self.measures,
            one_step=single_extract,
            only_advanced=existing is not None,
            together=() if existing is None else ["hash_key", "stretch"],
        ).drop(*partition_columns)

    def _shape(self, batch: DataFrame) -> DataFrame:
        columns = ["asset_hash_key AS hash_key", self.moment, *self.measures]
        return batch.selectExpr(
            *columns, "load_date", "extracted_at", *SERIES_PARTITION_COLUMNS
        )


def with_time_bucket(df: DataFrame, time_column: str, period_expr: str) -> DataFrame:
    """Add the time bucket column `stretch`: the day for readings, or `period_expr` for snapshots.

    One asset's bucket is small enough for a single task, however long its time series is.
    """
    is_daily = dict(df.dtypes)[time_column] == "date"
    return with_columns(df, stretch=period_expr if is_daily else day_of(time_column))
