"""Customer source tables and vault mapping. A new source only needs declarations like these."""

from __future__ import annotations

from gridhouse.sources.declarations import Entity, Field, SourceTable
from gridhouse.vault.model import IdLookup, Mapping
from gridhouse.vault.targets import Hub, Link, OverwritingSatellite

CUSTOMER_TABLE = SourceTable(
    "customer",
    key=("c_custkey",),
    snapshot=True,
    fields=(
        Field("c_custkey", "bigint"),
        Field("c_name", nullable=True),
        Field("c_nationkey", "int", nullable=True),
        Field("c_mktsegment", nullable=True),
    ),
)

NATION_TABLE = SourceTable(
    "nation",
    key=("n_nationkey",),
    snapshot=True,
    fields=(Field("n_nationkey", "int"), Field("n_name")),
)

CUSTOMER = Mapping(
    "customer",
    140,
    CUSTOMER_TABLE,
    business_key="c_custkey",
    lookups=[
        IdLookup("nation", "c_nationkey", Entity(NATION_TABLE, "n_nationkey", "n_name"))
    ],
    targets=[
        Hub("hub_customer", Entity(CUSTOMER_TABLE, "c_custkey", "c_custkey")),
        OverwritingSatellite("sat_customer_attributes", ["c_name", "c_mktsegment"]),
        Link(
            "link_customer_nation",
            [{"customer_hash_key": "hash_key", "nation_hash_key": "nation_hash_key"}],
            {"customer_hash_key": "hub_customer"},
        ),
    ],
)
