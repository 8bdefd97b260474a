"""Two ways to read the vault: from its stored tables, or derived from extracts on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gridhouse.functions.times import day_of
from gridhouse.operators.history import get_open_versions, replay_histories
from gridhouse.operators.joins import splittable_join
from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.temporal import merge_timelines
from gridhouse.sources.assets import ALL_KINDS, LINE, AssetKind, asset_type_in
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.loader import get_load_watermark
from gridhouse.vault.mappings import (
    ALL_MAPPINGS,
    ASSET_MAPPINGS,
    LINE_END_LINK,
    LINE_ENDS,
    EventKind,
    state_link_name,
)
from gridhouse.vault.model import Mapping
from gridhouse.vault.targets import EFFECTIVE_DAY, VersionedSatellite

# Codes, and therefore hash keys, are unique only within an asset kind.
ASSET_KEY_COLUMNS = ("hash_key", "asset_type")
# The subjects of each asset's two versioned satellites.
SATELLITE_SUBJECTS = ("attributes", "status")
# Links are insert-only, so an asset that moves from A to B and back keeps B as its latest link.
LINK_RECENCY = "struct(load_date, link_hash_key)"


class Vault(ABC):
    """Read interface for the second pipeline stage.

    Time series and events identify assets by the hub column named in `asset_key`.
    """

    asset_key: str

    @property
    @abstractmethod
    def as_of(self) -> datetime | None:
        """The timestamp of the latest extract reflected in the vault, if known."""

    @abstractmethod
    def entries(self, mapping: Mapping) -> DataFrame:
        """Return the rows of a mapping's only satellite, with their business key."""

    @abstractmethod
    def asset_changes(
        self, kinds: Sequence[AssetKind], attributes: Collection[str] | None = None
    ) -> DataFrame:
        """Return asset changes, with all attributes or only the given ones.

        Each row has `start_date`, `extracted_at`, and one `<subject>_version` struct per subject,
        which is null if that satellite is unchanged. It also has the `ASSET_KEY_COLUMNS`,
        `asset_code`, `source_id`, and the asset's latest links as `<role>_hash_key`.
        """

    @abstractmethod
    def series(self, feed: Mapping, kinds: Sequence[AssetKind]) -> DataFrame:
        """Return a feed's rows: `asset_type`, asset key, event time, `extracted_at` and measures.

        The result may include duplicates, superseded rows and unknown assets. Every fact keeps
        the latest row per grain and joins it to its assets, which removes these at no extra cost.
        """

    @abstractmethod
    def event_links(self, events: EventKind) -> DataFrame:
        """Return event-to-asset links as `event_hash_key`, `asset_type` and `asset_hash_key`."""

    @abstractmethod
    def event_rows(self, events: EventKind, kinds: Sequence[AssetKind]) -> DataFrame:
        """Return each event's business key and latest details, per `asset_type` and asset key."""

    @abstractmethod
    def days(self, feeds: Sequence[Mapping], events: Sequence[EventKind]) -> DataFrame:
        """Return `day` values that include the first and last date of the feeds and events."""

    def asset_timeline(
        self, kinds: Sequence[AssetKind], attributes: Collection[str] | None = None
    ) -> DataFrame:
        """Return one row per asset and day on which either of its satellites changes.

        Each row has both satellites' values and their version start dates as `<subject>_start`.
        """
        version_columns = [f"{subject}_version" for subject in SATELLITE_SUBJECTS]
        return merge_timelines(
            self.asset_changes(kinds, attributes), ASSET_KEY_COLUMNS, version_columns
        )


class StoredVault(Vault):
    """Reads the vault tables written by `load_vault`.

    `periods` limits the time series partitions read. `narrow` filters time series and event rows.
    """

    asset_key = "hash_key"

    def __init__(
        self,
        warehouse: Warehouse,
        periods: Collection[int] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._warehouse = warehouse
        self._periods = periods
        self._narrow = narrow

    @property
    def as_of(self) -> datetime | None:
        watermarks = (
            get_load_watermark(self._warehouse, mapping) for mapping in ALL_MAPPINGS
        )
        return max(filter(None, watermarks), default=None)

    def described(self, mapping: Mapping, satellite: str) -> DataFrame:
        """Read one of a mapping's satellites, joined to its hub for the business key."""
        hub = self._warehouse.read(mapping.hub.name).selectExpr(
            "hash_key", mapping.business_key
        )
        return (
            self._warehouse.read(satellite)
            .drop(mapping.business_key)
            .join(hub, "hash_key")
        )

    def all_kinds(
        self, mapping: Mapping, kinds: Sequence[AssetKind] = ALL_KINDS
    ) -> DataFrame:
        """Union the per-kind tables of a polymorphic mapping, adding `asset_type`."""
        periods = self._periods if mapping.moment else None
        return union_by_name(
            self._warehouse.read(target.name, periods).selectExpr(
                target.kind.label, "*"
            )
            for target in mapping.targets
            if target.kind in kinds
        )

    def entries(self, mapping: Mapping) -> DataFrame:
        return self.described(mapping, mapping.satellite.name)

    def asset_changes(
        self, kinds: Sequence[AssetKind], attributes: Collection[str] | None = None
    ) -> DataFrame:
        def read_changes(kind: AssetKind) -> DataFrame:
            changes = union_by_name(
                self._warehouse.read(satellite.name).selectExpr(
                    "hash_key",
                    "start_date",
                    "extracted_at",
                    _version_expr(satellite, kind, attributes),
                )
                for satellite in ASSET_MAPPINGS[kind].versioned
            )
            hub = self._warehouse.read(kind.hub).selectExpr(
                "hash_key", kind.label, f"{kind.code} AS asset_code", "source_id"
            )
            return changes.join(hub, "hash_key").join(
                self._latest_links(kind), "hash_key", "left"
            )

        return union_by_name(map(read_changes, kinds))

    def series(self, feed: Mapping, kinds: Sequence[AssetKind]) -> DataFrame:
        return self._narrow(self.all_kinds(feed, kinds))

    def event_links(
        self, events: EventKind, kinds: Sequence[AssetKind] = ALL_KINDS
    ) -> DataFrame:
        return self.all_kinds(events.links, kinds).selectExpr(
            f"{events.name}_hash_key AS event_hash_key", "asset_type", "asset_hash_key"
        )

    def event_rows(self, events: EventKind, kinds: Sequence[AssetKind]) -> DataFrame:
        versions = self.entries(events.details).withColumnRenamed(
            "hash_key", "event_hash_key"
        )
        links = self.event_links(events, kinds).withColumnRenamed(
            "asset_hash_key", self.asset_key
        )
        open_versions = self._narrow(versions.filter("end_date IS NULL"))
        return splittable_join(links, open_versions, ["event_hash_key"])

    def days(self, feeds: Sequence[Mapping], events: Sequence[EventKind]) -> DataFrame:
        def read_boundary_periods(table: str) -> DataFrame:
            periods = sorted(self._warehouse.periods(table))
            return self._warehouse.read(table, periods[:1] + periods[-1:])

        sources = [
            (read_boundary_periods(table), feed.moment)
            for feed in feeds
            for table in feed.tables
        ]
        sources += [
            (self._warehouse.read(event.details.satellite.name), event.moment)
            for event in events
        ]
        return union_by_name(
            df.selectExpr(f"{day_of(time_column)} AS day")
            for df, time_column in sources
        )

    def _latest_links(self, kind: AssetKind) -> DataFrame:
        if kind is not LINE:
            return aggregate(
                self._warehouse.read(state_link_name(kind)),
                ["asset_hash_key AS hash_key"],
                state_hash_key=f"max_by(state_hash_key, {LINK_RECENCY})",
            )
        latest_expr = f"max_by(substation_hash_key, {LINK_RECENCY})"
        endpoint_aggs = {
            f"{role}_hash_key": f"{latest_expr} FILTER (WHERE role_code = '{role.upper()}')"
            for role in LINE_ENDS
        }
        return aggregate(
            self._warehouse.read(LINE_END_LINK),
            ["line_hash_key AS hash_key"],
            **endpoint_aggs,
        )


class LiveVault(Vault):
    """Derives the vault from a landing directory's extracts as lazy DataFrames.

    Intended for ad hoc queries and rebuilds, where writing the vault first would be wasted work.
    Time series and events keep their numeric asset IDs, which avoids hashing them.
    """

    asset_key = "source_id"

    def __init__(self, landing: Landing) -> None:
        self._landing = landing

    @property
    def as_of(self) -> datetime | None:
        return self._landing.cutoff

    def resolved(self, mapping: Mapping) -> DataFrame:
        """Return all of a mapping's source rows whose parent records are known."""
        return mapping.resolve(mapping.deliveries(self._landing), self._landing)

    def entries(self, mapping: Mapping) -> DataFrame:
        satellite = mapping.satellite.carrying(mapping.business_key)
        return satellite.merge(None, satellite.offered(self.resolved(mapping)))

    def asset_changes(
        self, kinds: Sequence[AssetKind], attributes: Collection[str] | None = None
    ) -> DataFrame:
        def read_deliveries(kind: AssetKind) -> DataFrame:
            mapping = ASSET_MAPPINGS[kind]
            return self.resolved(mapping).selectExpr(
                "hash_key",
                kind.label,
                "extracted_at",
                f"{EFFECTIVE_DAY} AS start_date",
                *(
                    _version_expr(sat, kind, attributes, EFFECTIVE_DAY)
                    for sat in mapping.versioned
                ),
                *(
                    f"{sat.fingerprint} AS {sat.subject}_diff"
                    for sat in mapping.versioned
                ),
                f"{kind.code} AS asset_code",
                f"{kind.records.id_column} AS source_id",
                *(f"{lookup.role}_hash_key" for lookup in mapping.lookups),
            )

        deliveries = union_by_name(map(read_deliveries, kinds))
        # With a constant in the key, Spark would not reuse this shuffle for downstream steps.
        key = ASSET_KEY_COLUMNS if len(kinds) > 1 else ["hash_key"]
        link_columns = [
            column for column in deliveries.columns if column.endswith("_hash_key")
        ]
        id_columns = [
            column
            for column in (*ASSET_KEY_COLUMNS, "asset_code", "source_id")
            if column not in key
        ]
        diff_by_version = {
            f"{subject}_version": f"{subject}_diff" for subject in SATELLITE_SUBJECTS
        }
        return replay_histories(
            deliveries, key, diff_by_version, [*id_columns, *link_columns]
        )

    def series(self, feed: Mapping, kinds: Sequence[AssetKind]) -> DataFrame:
        kinds_by_measure: dict[str, list[AssetKind]] = {}
        for kind in kinds:
            for measure in feed.target_for(kind).measures:
                kinds_by_measure.setdefault(measure, []).append(kind)
        measures = (
            f"if({asset_type_in(asset_kinds)}, {m}, NULL) AS {m}"
            for m, asset_kinds in kinds_by_measure.items()
        )
        deliveries = feed.deliveries(self._landing).filter(asset_type_in(kinds))
        return deliveries.selectExpr(
            "asset_type",
            f"asset_id AS {self.asset_key}",
            feed.moment,
            "extracted_at",
            *measures,
        )

    def event_links(self, events: EventKind) -> DataFrame:
        link_columns = [
            f"{events.name}_hash_key AS event_hash_key",
            "asset_type",
            "asset_hash_key",
        ]
        return self.resolved(events.links).selectExpr(*link_columns).distinct()

    def event_rows(self, events: EventKind, kinds: Sequence[AssetKind]) -> DataFrame:
        mapping = events.details
        id_column = mapping.hub.records.id_column
        satellite = mapping.satellite.carrying(id_column, mapping.business_key)
        details = get_open_versions(
            satellite.offered(self.resolved(mapping)), "hash_key"
        )
        return (
            events.links.deliveries(self._landing)
            .filter(asset_type_in(kinds))
            .selectExpr(id_column, "asset_type", f"asset_id AS {self.asset_key}")
            .distinct()
            .join(details.drop("hash_key"), id_column)
        )

    def days(self, feeds: Sequence[Mapping], events: Sequence[EventKind]) -> DataFrame:
        day_dfs = [
            self.entries(event.details).selectExpr(f"{day_of(event.moment)} AS day")
            for event in events
        ]
        if feeds:
            join_keys = ["asset_type", "id"]
            readings = union_by_name(
                feed.deliveries(self._landing).selectExpr(
                    "asset_type", "asset_id AS id", f"{day_of(feed.moment)} AS day"
                )
                for feed in feeds
            )
            kinds = dict.fromkeys(
                target.kind for feed in feeds for target in feed.targets
            )
            date_ranges = aggregate(
                readings, join_keys, ends="array(min(day), max(day))"
            )
            matched = date_ranges.join(
                self._landing.known_assets([*kinds]), join_keys, "left_semi"
            )
            day_dfs.append(matched.selectExpr("explode(ends) AS day"))
        return union_by_name(day_dfs)


def _version_expr(
    satellite: VersionedSatellite,
    kind: AssetKind,
    attributes: Collection[str] | None,
    start_expr: str = "start_date",
) -> str:
    """Build the SQL expression for the `<subject>_version` column of `Vault.asset_changes`."""
    columns = [
        name
        for name in satellite.attributes
        if name != kind.code and (attributes is None or name in attributes)
    ]
    fields = ", ".join([f"{start_expr} AS {satellite.subject}_start", *columns])
    return f"struct({fields}) AS {satellite.subject}_version"
