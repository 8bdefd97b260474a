"""Read the galaxy schema from its stored tables, or derive it from a vault on demand."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.hashing import hash_key
from gridhouse.functions.literals import literal, is_in
from gridhouse.functions.times import date_key, date_from_key, month_key
from gridhouse.galaxy import dimensions
from gridhouse.galaxy.dimensions import (
    PLANT_ATTRIBUTES,
    STATE_ATTRIBUTES,
    STATES,
    LookupDimension,
)
from gridhouse.galaxy.facts import Fact, SeriesFact
from gridhouse.galaxy.generated import JUNK_DIMENSION
from gridhouse.operators.joins import semi_join_keys, splittable_join
from gridhouse.operators.relational import union_by_name
from gridhouse.operators.scratch import materialize, materialize_and_count
from gridhouse.sources.assets import LINE, SUBSTATION, AssetKind
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.mappings import LINE_ENDS
from gridhouse.vault.readers import LiveVault, Vault

# Loads only soft-delete: rows they no longer produce are marked as superseded.
IS_CURRENT = "(superseded_after IS NULL)"


def with_asset_columns(fact_df: DataFrame, kinds: Sequence[AssetKind]) -> DataFrame:
    """Filter stored fact rows to the given kinds and add `day`, `asset_type` and `sk_asset`."""
    key_columns = {kind.asset_type: kind.surrogate_key for kind in kinds}
    when_clauses = " ".join(
        f"WHEN {key} IS NOT NULL THEN '{name}'" for name, key in key_columns.items()
    )
    return fact_df.filter(
        " OR ".join(f"{key} IS NOT NULL" for key in key_columns.values())
    ).selectExpr(
        "*",
        f"{date_from_key('sk_date')} AS day",
        f"CASE {when_clauses} END AS asset_type",
        f"coalesce({', '.join(key_columns.values())}) AS sk_asset",
    )


class GalaxyReader(ABC):
    """Read interface for reports: dimensions, and facts labelled with dimension attributes."""

    def __init__(self) -> None:
        self._lookups: list[tuple[set[AssetKind], DataFrame]] = []
        self._building_lookup = threading.Lock()

    @abstractmethod
    def entries(self, dimension: LookupDimension) -> DataFrame:
        """Return a lookup dimension: states, occurrence types or maintenance types."""

    @abstractmethod
    def versions(self, kind: AssetKind) -> DataFrame:
        """Return the dimension for an asset kind."""

    @abstractmethod
    def asset_versions(self, kinds: Sequence[AssetKind]) -> DataFrame:
        """Return the union of the dimensions for the given asset kinds.

        The result has `asset_type`, `sk_asset`, `asset_code`, each version's keys, links, dates and
        tracked attributes, plus `PLANT_ATTRIBUTES` for plants.
        """

    @abstractmethod
    def fact(
        self,
        fact: Fact,
        kinds: Sequence[AssetKind] | None = None,
        *,
        with_states: bool = False,
    ) -> DataFrame:
        """Return labelled fact rows for the given asset kinds (all kinds by default).

        `STATE_ATTRIBUTES` are only guaranteed if `with_states` is set; deriving them adds overhead.
        """

    @abstractmethod
    def fact_about(self, fact: SeriesFact, versions_df: DataFrame) -> DataFrame:
        """Return labelled fact rows for a subset of `asset_lookup` without shuffling other rows."""

    def current_versions(self, kind: AssetKind, codes: Collection[str]) -> DataFrame:
        """Return the current (open-ended) versions of a small set of assets."""
        return (
            self.versions(kind)
            .filter(_asset_code_predicate(codes))
            .filter("end_date IS NULL")
        )

    def parents(self, kind: AssetKind) -> DataFrame:
        """Return the parent dimension that names are denormalized from: substations or states."""
        return self.versions(SUBSTATION) if kind is LINE else self.entries(STATES)

    def placed_versions(self, kinds: Sequence[AssetKind], key: str) -> DataFrame:
        """Return labelled versions of at least `kinds`, with their states and the `key` column."""
        versions_df = self.asset_versions(dimensions.include_parent_kinds(kinds))
        return dimensions.label_versions_with_state(
            versions_df, self.entries(STATES), key
        )

    def asset_lookup(
        self,
        kinds: Sequence[AssetKind],
        key: str = "source_id",
        *,
        with_states: bool = False,
    ) -> DataFrame:
        """Return labelled versions of at least `kinds`, for joining to facts on `key`.

        The lookup is materialized once and shared by all facts. Spark then knows its size at
        planning time and can choose a broadcast join without first shuffling the fact.
        """
        required_columns = {key, *(STATE_ATTRIBUTES if with_states else ())}
        with self._building_lookup:
            for cached_kinds, lookup_df in self._lookups:
                if cached_kinds.issuperset(kinds) and required_columns.issubset(
                    lookup_df.columns
                ):
                    return lookup_df
            if with_states:
                versions_df = self.placed_versions(kinds, key)
            else:
                versions_df = dimensions.label_versions(self.asset_versions(kinds), key)
            lookup_df = materialize(versions_df, "asset-versions")
            self._lookups.append((set(kinds), lookup_df))
            return lookup_df

    def derive(
        self,
        fact: Fact,
        vault: Vault,
        kinds: Sequence[AssetKind],
        *,
        with_states: bool = True,
    ) -> DataFrame:
        """Build labelled fact rows from a vault using this galaxy's dimensions."""
        lookup_df = self.asset_lookup(kinds, vault.asset_key, with_states=with_states)
        fact_df = fact.rows(vault, lookup_df, kinds)
        if not fact.types:
            return fact_df
        types_df = self.entries(fact.types).selectExpr(
            "hash_key AS type_hash_key", fact.types.surrogate_key, *fact.types.labels
        )
        return fact_df.join(types_df, "type_hash_key")


class StoredGalaxy(GalaxyReader):
    """Reads the tables written by `load_galaxy`, excluding superseded rows.

    Facts are read from `first_day` to `last_day`; partitions for other months are pruned.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        super().__init__()
        self._warehouse = warehouse
        self._fact_filters = [IS_CURRENT]
        for comparison, day in ((">=", first_day), ("<=", last_day)):
            if day:
                self._fact_filters.append(
                    f"year_month {comparison} {month_key(literal(day))}"
                )
                self._fact_filters.append(
                    f"sk_date {comparison} {date_key(literal(day))}"
                )

    def entries(self, dimension: LookupDimension) -> DataFrame:
        return self._warehouse.read(dimension.name)

    def versions(self, kind: AssetKind) -> DataFrame:
        return self._warehouse.read(kind.dimension).filter(IS_CURRENT)

    def asset_versions(self, kinds: Sequence[AssetKind]) -> DataFrame:
        return self.every_version(kinds).filter(IS_CURRENT)

    def fact(
        self,
        fact: Fact,
        kinds: Sequence[AssetKind] | None = None,
        *,
        with_states: bool = False,
    ) -> DataFrame:
        return self.label(fact, self._current_rows(fact), kinds)

    def fact_about(self, fact: SeriesFact, versions_df: DataFrame) -> DataFrame:
        keys_df, count = materialize_and_count(
            versions_df.select("asset_type", "sk_asset"), "versions"
        )
        fact_df = self._current_rows(fact)
        matched_df = semi_join_keys(
            with_asset_columns(fact_df, fact.kinds), keys_df, count
        )
        return self.label(fact, matched_df.select(fact_df.columns))

    def fact_of_asset(self, fact: Fact, kind: AssetKind, code: str) -> DataFrame:
        """Return labelled fact rows for a single asset.

        The surrogate key filter is pushed down, so the scan skips other assets' files and row
        groups.
        """
        keys_df = (
            self.versions(kind)
            .filter(_asset_code_predicate([code]))
            .select(kind.surrogate_key)
        )
        key_literals = ", ".join(f"{key}L" for (key,) in keys_df.collect()) or "NULL"
        fact_df = self._current_rows(fact).filter(
            f"{kind.surrogate_key} IN ({key_literals})"
        )
        return self.label(fact, fact_df, [kind])

    def label(
        self, fact: Fact, fact_df: DataFrame, kinds: Sequence[AssetKind] | None = None
    ) -> DataFrame:
        """Join stored fact rows, including any superseded ones, to their dimensions."""
        df = self._with_versions(fact_df, kinds or fact.kinds)
        df = df.join(
            self.entries(STATES).selectExpr(*STATE_ATTRIBUTES), "sk_state", "left"
        )
        if fact.types:
            key = fact.types.surrogate_key
            df = df.join(
                self.entries(fact.types).selectExpr(key, *fact.types.labels), key
            )
        if fact.flag:
            flags_df = self._warehouse.read(JUNK_DIMENSION).selectExpr(
                "sk_junk_flags", fact.flag
            )
            df = df.join(flags_df, "sk_junk_flags")
        return df

    def _current_rows(self, fact: Fact) -> DataFrame:
        return self._warehouse.read(fact.name).filter(" AND ".join(self._fact_filters))

    def _with_versions(
        self, fact_df: DataFrame, kinds: Sequence[AssetKind]
    ) -> DataFrame:
        """Filter fact rows to the given kinds and add `day` and the asset version's attributes."""
        df = with_asset_columns(fact_df, kinds)
        versions_df = dimensions.label_versions(self.every_version(kinds))
        join_keys = ["sk_asset"]
        if len(kinds) > 1:
            join_keys.append("asset_type")
        else:
            versions_df = versions_df.drop("asset_type")
        # Deduplicating proves the join keys are unique, so Spark can eliminate the outer join
        # when a report uses none of the dimension's columns.
        return splittable_join(
            df, versions_df.dropDuplicates(join_keys), join_keys, "left"
        )

    def every_version(self, kinds: Sequence[AssetKind]) -> DataFrame:
        """Return the same rows as `asset_versions`, plus superseded versions."""
        return union_by_name(
            self._warehouse.read(kind.dimension).selectExpr(
                kind.label,
                f"{kind.surrogate_key} AS sk_asset",
                f"{kind.code} AS asset_code",
                "*",
            )
            for kind in kinds
        )


class LiveGalaxy(GalaxyReader):
    """Derives the galaxy an initial load from the vault would store, with null surrogate keys."""

    def __init__(self, vault: Vault) -> None:
        super().__init__()
        self._vault = vault

    @classmethod
    def over(cls, spark: SparkSession, landing_dir: str) -> LiveGalaxy:
        """Create a reader over all extracts in a landing directory."""
        return cls(LiveVault(Landing(spark, landing_dir)))

    def entries(self, dimension: LookupDimension) -> DataFrame:
        return _with_null_surrogate_key(
            dimension.build(self._vault), dimension.surrogate_key
        )

    def versions(self, kind: AssetKind) -> DataFrame:
        versions_df = dimensions.build_asset_dimension(
            self._vault, kind, self.parents(kind)
        )
        return _with_null_surrogate_key(versions_df, kind.surrogate_key)

    def asset_versions(self, kinds: Sequence[AssetKind]) -> DataFrame:
        return _with_null_surrogate_key(
            dimensions.build_asset_history(self._vault, kinds, PLANT_ATTRIBUTES),
            "sk_asset",
        )

    def fact(
        self,
        fact: Fact,
        kinds: Sequence[AssetKind] | None = None,
        *,
        with_states: bool = False,
    ) -> DataFrame:
        return self.derive(
            fact, self._vault, kinds or fact.kinds, with_states=with_states
        )

    def fact_about(self, fact: SeriesFact, versions_df: DataFrame) -> DataFrame:
        versions_df, count = materialize_and_count(versions_df, "versions")
        key = self._vault.asset_key
        series_df = self._vault.series(fact.feed, fact.kinds)
        matched_df = semi_join_keys(
            series_df, versions_df.select("asset_type", key), count
        )
        return fact.from_series(matched_df, versions_df, key)

    def current_versions(self, kind: AssetKind, codes: Collection[str]) -> DataFrame:
        if kind is not LINE:
            return super().current_versions(kind, codes)
        history_df = dimensions.build_asset_history(self._vault, [LINE]).filter(
            _asset_code_predicate(codes)
        )
        lines_df = materialize(history_df.filter("end_date IS NULL"), "lines")
        endpoint_rows = lines_df.select(
            *(f"{endpoint}_hash_key" for endpoint in LINE_ENDS)
        ).collect()
        substations_df = dimensions.build_asset_history(
            self._vault, [SUBSTATION], ["substation_name"]
        )
        endpoints_df = substations_df.filter(
            is_in("hash_key", {key for row in endpoint_rows for key in row})
        )
        enriched_df = dimensions.with_parent_names(lines_df, LINE, endpoints_df)
        return _with_null_surrogate_key(enriched_df, LINE.surrogate_key)


def _asset_code_predicate(codes: Collection[str]) -> str:
    """Build a SQL predicate on asset hash keys, which Spark applies before building histories."""
    key_exprs = ", ".join(hash_key(literal(code)) for code in codes)
    return f"hash_key IN ({key_exprs or 'NULL'})"


def _with_null_surrogate_key(df: DataFrame, surrogate_key: str) -> DataFrame:
    return df.selectExpr("*", f"bigint(NULL) AS {surrogate_key}")
