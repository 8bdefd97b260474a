"""Dimensions built from the vault: three lookup dimensions and three asset dimensions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridhouse.operators.temporal import as_of_join, collapse_versions
from gridhouse.sources.assets import ALL_KINDS, LINE, PLANT, SUBSTATION, AssetKind
from gridhouse.vault import mappings
from gridhouse.vault.business import add_line_origin_state
from gridhouse.vault.mappings import LINE_ENDS
from gridhouse.vault.model import Mapping
from gridhouse.vault.readers import ASSET_KEY_COLUMNS, SATELLITE_SUBJECTS, Vault

# SCD Type 2 attributes: a change opens a new version. Other attributes are overwritten in place.
TRACKED_ATTRIBUTES = {
    PLANT: ("installed_capacity_mw", "operator_name", "status"),
    SUBSTATION: ("voltage_level_kv", "status"),
    LINE: ("voltage_level_kv", "status"),
}

# Untracked version attributes required by facts and reports, with their data types.
PLANT_ATTRIBUTES = {"plant_type": "string", "commissioning_date": "date"}
STATE_ATTRIBUTES = ("sk_state", "state_code", "control_area")


@dataclass(frozen=True)
class LookupDimension:
    """An SCD Type 1 dimension built from a hub and its overwrite-in-place satellite."""

    step: Mapping

    @property
    def name(self) -> str:
        """The dimension's table name."""
        return f"dim_{self.step.name}"

    @property
    def surrogate_key(self) -> str:
        """The surrogate key column, also used as the foreign key in fact tables."""
        return f"sk_{self.step.name}"

    @property
    def labels(self) -> list[str]:
        """The business key and attribute columns."""
        return [self.step.business_key, *self.step.satellite.attributes]

    def build(self, vault: Vault) -> DataFrame:
        """Return one row per dimension member, with `hash_key`, business key and attributes."""
        return vault.entries(self.step).selectExpr("hash_key", *self.labels)


STATES = LookupDimension(mappings.STATE)
OCCURRENCE_TYPES = LookupDimension(mappings.OCCURRENCE_TYPE)
MAINTENANCE_TYPES = LookupDimension(mappings.MAINTENANCE_TYPE)
LOOKUP_DIMENSIONS = (STATES, OCCURRENCE_TYPES, MAINTENANCE_TYPES)


def get_tracked_attributes(kinds: Sequence[AssetKind]) -> list[str]:
    """Return the union of the kinds' tracked attributes; each is null for kinds not tracking it."""
    return list(
        dict.fromkeys(name for kind in kinds for name in TRACKED_ATTRIBUTES[kind])
    )


def include_parent_kinds(kinds: Collection[AssetKind]) -> list[AssetKind]:
    """Return the given kinds, adding substations when needed to resolve the state of lines."""
    return [
        kind
        for kind in ALL_KINDS
        if kind in kinds or (kind is SUBSTATION and LINE in kinds)
    ]


def build_asset_history(
    vault: Vault, kinds: Sequence[AssetKind], untracked: Collection[str] | None = None
) -> DataFrame:
    """Merge asset attribute and status timelines into SCD Type 2 versions of the tracked values.

    Each version has the asset's type, code, source ID and latest links, plus the untracked
    attributes listed in `untracked` (all of them by default).
    """
    tracked = get_tracked_attributes(kinds)
    timeline = vault.asset_timeline(
        kinds, None if untracked is None else [*tracked, *untracked]
    )
    metadata_columns = [
        "extracted_at",
        *(f"{subject}_start" for subject in SATELLITE_SUBJECTS),
    ]
    return collapse_versions(
        timeline.drop(*metadata_columns), ASSET_KEY_COLUMNS, tracked
    )


def build_asset_dimension(
    vault: Vault, kind: AssetKind, parents: DataFrame
) -> DataFrame:
    """Build an asset dimension. `parents` holds substations for lines, and states otherwise."""
    return with_parent_names(build_asset_history(vault, [kind]), kind, parents)


def with_parent_names(
    history: DataFrame, kind: AssetKind, parents: DataFrame
) -> DataFrame:
    """Join parent attributes onto versions from `build_asset_history` to form dimension rows."""
    history = history.withColumnRenamed("asset_code", kind.code)
    if kind is LINE:
        enriched_df = _with_substation_names(history, parents)
    else:
        enriched_df = _with_state(
            history, parents, ["sk_state", "state_code", "state_name"]
        )
    return enriched_df.drop("asset_type", "last_boundary")


def label_versions(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Project versions of any asset kind onto a common schema, plus `extra_columns`."""
    rating_columns = dict.fromkeys(
        kind.rating for kind in ALL_KINDS if kind.rating in versions.columns
    )
    return versions.selectExpr(
        "asset_type",
        "sk_asset",
        "asset_code",
        "start_date AS version_start",
        "end_date AS version_end",
        "status",
        f"CAST(coalesce({', '.join(rating_columns)}) AS DECIMAL(10, 2)) AS rating",
        *(
            name if name in versions.columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in PLANT_ATTRIBUTES.items()
        ),
        *extra_columns,
    )


def label_versions_with_state(
    versions: DataFrame, states: DataFrame, key: str
) -> DataFrame:
    """Label versions and add state attributes, so that a fact gets both from a single join."""
    versions_with_state = _with_state(
        add_line_origin_state(versions), states, STATE_ATTRIBUTES
    )
    return label_versions(versions_with_state, key, "state_since", *STATE_ATTRIBUTES)


def _with_state(df: DataFrame, states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add or replace the given state columns with a left join on `state_hash_key`."""
    state_lookup = states.selectExpr("hash_key AS state_hash_key", *columns)
    return df.drop(*columns).join(state_lookup, "state_hash_key", "left")


def _with_substation_names(lines: DataFrame, substations: DataFrame) -> DataFrame:
    """Add both endpoint substation names as of each line version's `last_boundary`."""
    for endpoint in LINE_ENDS:
        substation_names = substations.selectExpr(
            f"hash_key AS {endpoint}_hash_key",
            f"substation_name AS {endpoint}_substation_name",
            "start_date AS named_from",
            "end_date AS named_until",
        )
        lines = as_of_join(
            lines,
            substation_names,
            [f"{endpoint}_hash_key"],
            "last_boundary",
            start="named_from",
            end="named_until",
            how="left",
        ).drop("named_from", "named_until")
    return lines
