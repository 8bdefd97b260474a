"""The three grid asset kinds and their table and column names in each layer."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from gridhouse.functions.literals import is_in
from gridhouse.sources import tables
from gridhouse.sources.declarations import Entity


@dataclass(frozen=True)
class AssetKind:
    """A kind of grid asset. Hubs, links and dimensions use `name`; satellites use `short_name`."""

    name: str
    short_name: str
    records: Entity
    rating: str

    @property
    def asset_type(self) -> str:
        """The discriminator value for this kind in polymorphic source tables."""
        return self.records.table.name

    @property
    def label(self) -> str:
        """A SQL expression that selects this kind's discriminator value as `asset_type`."""
        return f"'{self.asset_type}' AS asset_type"

    @property
    def code(self) -> str:
        """The business key column name."""
        return self.records.code_column

    @property
    def hub(self) -> str:
        """The hub table name."""
        return f"hub_{self.name}"

    @property
    def dimension(self) -> str:
        """The dimension table name."""
        return f"dim_{self.name}"

    @property
    def surrogate_key(self) -> str:
        """The surrogate key column name in the dimension and the fact tables that reference it."""
        return f"sk_{self.name}"

    def satellite(self, subject: str) -> str:
        """Return the satellite table name for `subject`."""
        return f"sat_{self.short_name}_{subject}"


PLANT = AssetKind(
    "power_plant", "power_plant", tables.PLANTS, rating="installed_capacity_mw"
)
SUBSTATION = AssetKind(
    "substation", "substation", tables.SUBSTATIONS, rating="voltage_level_kv"
)
LINE = AssetKind("transmission_line", "line", tables.LINES, rating="voltage_level_kv")

ALL_KINDS = (PLANT, SUBSTATION, LINE)
METERED_KINDS = (SUBSTATION, LINE)


def asset_type_in(kinds: Iterable[AssetKind]) -> str:
    """Return a SQL predicate that is true when `asset_type` exactly matches one of `kinds`."""
    return is_in("asset_type", (kind.asset_type for kind in kinds))
