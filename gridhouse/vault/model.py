"""Declarative model for mapping source tables to vault tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gridhouse.functions.hashing import hash_key
from gridhouse.operators.relational import with_columns
from gridhouse.sources.assets import AssetKind
from gridhouse.sources.declarations import Entity, SourceTable
from gridhouse.sources.landing import Landing
from gridhouse.vault.targets import (
    Hub,
    RecordSatellite,
    SeriesSatellite,
    Target,
    VersionedSatellite,
)


class Lookup(ABC):
    """Resolves a source row's foreign key to its parent. `role` prefixes the added columns."""

    role: str

    @property
    @abstractmethod
    def on(self) -> list[str]:
        """The join key columns that identify a parent."""

    @property
    @abstractmethod
    def tables(self) -> list[SourceTable]:
        """The source tables that the lookup reads."""

    @abstractmethod
    def _known(self, landing: Landing) -> DataFrame:
        """Return one row per parent with its join keys, `code` and `since`."""

    def parents(self, landing: Landing) -> DataFrame:
        """Return one row per parent with its join keys, code, hash key and first extract time."""
        return self._known(landing).selectExpr(
            *self.on,
            f"code AS {self.role}_code",
            f"{hash_key('code')} AS {self.role}_hash_key",
            f"since AS {self.role}_since",
        )


@dataclass(frozen=True)
class IdLookup(Lookup):
    """Resolves a single-column foreign key."""

    role: str
    column: str
    parent: Entity

    @property
    def on(self) -> list[str]:
        return [self.column]

    @property
    def tables(self) -> list[SourceTable]:
        return [self.parent.table]

    def _known(self, landing: Landing) -> DataFrame:
        return landing.known(self.parent).withColumnRenamed("id", self.column)


@dataclass(frozen=True)
class AssetLookup(Lookup):
    """Resolves the polymorphic foreign key (`asset_type`, `asset_id`)."""

    kinds: Sequence[AssetKind]
    role = "asset"

    @property
    def on(self) -> list[str]:
        return ["asset_type", "asset_id"]

    @property
    def tables(self) -> list[SourceTable]:
        return [kind.records.table for kind in self.kinds]

    def _known(self, landing: Landing) -> DataFrame:
        return landing.known_assets(self.kinds).withColumnRenamed("id", "asset_id")


@dataclass(frozen=True)
class Mapping:
    """A vault load step that loads the `source` rows matching `where` into `targets`.

    `computed` defines derived columns, such as aliases for columns the vault names differently.
    `business_key` is hashed to produce each row's `hash_key`. Rows with an unresolved lookup are
    skipped; if `waits` is set, they are buffered and loaded once their parents arrive.
    """

    name: str
    order: int
    source: SourceTable
    targets: Sequence[Target]
    business_key: str | None = None
    lookups: Sequence[Lookup] = ()
    where: str = "true"
    computed: dict[str, str] = field(default_factory=dict)
    waits: bool = False

    @property
    def tables(self) -> list[str]:
        """The names of the vault tables that the step loads."""
        return [target.name for target in self.targets]

    @property
    def waiting_table(self) -> str:
        """The name of the table that buffers orphan rows until their parents arrive."""
        return f"waiting_{self.name}"

    @property
    def quarantine_table(self) -> str:
        """The name of the table that stores changes rejected as backdated."""
        return f"backdated_{self.name}"

    @property
    def reads(self) -> list[SourceTable]:
        """The source tables that the step reads."""
        return [
            self.source,
            *(table for lookup in self.lookups for table in lookup.tables),
        ]

    @property
    def hub(self) -> Hub:
        """The hub of a step that has a business key."""
        return next(target for target in self.targets if isinstance(target, Hub))

    @property
    def satellite(self) -> RecordSatellite:
        """The step's record satellite. The step must have exactly one."""
        (satellite,) = (
            target for target in self.targets if isinstance(target, RecordSatellite)
        )
        return satellite

    @property
    def versioned(self) -> list[VersionedSatellite]:
        """The targets that keep effective-dated version history."""
        return [
            target for target in self.targets if isinstance(target, VersionedSatellite)
        ]

    @property
    def moment(self) -> str | None:
        """The event time column of a time series (readings or snapshots), otherwise None."""
        time_columns = (
            target.moment
            for target in self.targets
            if isinstance(target, SeriesSatellite)
        )
        return next(time_columns, None)

    @property
    def has_parents(self) -> str:
        """A SQL predicate that is true when `look_up` has resolved all parents of a row."""
        return " AND ".join(
            f"{lookup.role}_since IS NOT NULL" for lookup in self.lookups
        )

    def target_for(self, kind: AssetKind) -> Target:
        """Return the target for the given asset kind."""
        return next(target for target in self.targets if target.kind == kind)

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter batch or streaming source rows, add computed columns and drop any row id."""
        selected = with_columns(rows.filter(self.where), **self.computed)
        return selected.drop(self.source.row_id) if self.source.row_id else selected

    def deliveries(self, landing: Landing) -> DataFrame:
        """Read this step's source rows from the landing zone."""
        return self.select(landing.read(self.source))

    def look_up(self, rows: DataFrame, landing: Landing, how: str) -> DataFrame:
        """Join rows to their parents.

        Hash keys are computed after the last join because they are much longer than codes and do
        not compress.
        """
        hash_exprs = {
            f"{lookup.role}_hash_key": hash_key(f"{lookup.role}_code")
            for lookup in self.lookups
        }
        for lookup in self.lookups:
            rows = rows.join(lookup.parents(landing).drop(*hash_exprs), lookup.on, how)
        return with_columns(rows, **hash_exprs)

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add `load_date` to resolved rows, plus `business_key` and `hash_key` if they have a key.

        `load_date` is the earliest extract time by which a row and all its parents had arrived.
        """
        parent_times = "".join(f", {lookup.role}_since" for lookup in self.lookups)
        columns = {
            "load_date": (
                f"greatest(extracted_at{parent_times})"
                if parent_times
                else "extracted_at"
            )
        }
        if self.business_key:
            columns["business_key"] = f"string({self.business_key})"
            columns["hash_key"] = hash_key(self.business_key)
        return with_columns(rows, **columns)

    def resolve(self, rows: DataFrame, landing: Landing) -> DataFrame:
        """Join rows to their parents, dropping orphans, and add the vault metadata columns."""
        return self.stamp(self.look_up(rows, landing, "inner"))
