"""Cross-table checks for referential integrity and readings that exceed plant capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridhouse.operators.joins import semi_join_keys, splittable_join
from gridhouse.operators.relational import aggregate, latest_per_key, union_by_name
from gridhouse.operators.scratch import materialize
from gridhouse.operators.temporal import as_of_join
from gridhouse.sources import tables
from gridhouse.sources.assets import ALL_KINDS, METERED_KINDS, asset_type_in
from gridhouse.sources.declarations import ForeignKey, SourceTable
from gridhouse.sources.landing import Landing

# Tables that reference an asset by type and id, mapped to the asset kinds they may reference.
POLYMORPHIC_TABLES = {
    tables.MEASUREMENT: METERED_KINDS,
    tables.OCCURRENCE_ASSET: ALL_KINDS,
    tables.WORK_ORDER_ASSET: ALL_KINDS,
    tables.ASSET_STATUS: ALL_KINDS,
}


def foreign_key_usage(
    landing: Landing, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the current child `records` per `reference` and `id`, with a `has_parent` flag."""

    def get_child_ids(key: ForeignKey) -> DataFrame:
        child_df = landing.current(key.child)
        return child_df.selectExpr(f"'{key.name}' AS reference", f"{key.column} AS id")

    def get_parent_ids(key: ForeignKey) -> DataFrame:
        parent_df = landing.read(key.parent.table).filter(key.parent.where)
        return parent_df.selectExpr(
            f"'{key.name}' AS reference",
            f"{key.parent.id_column} AS id",
            "true AS is_parent",
        )

    return aggregate(
        union_by_name(
            [*map(get_child_ids, foreign_keys), *map(get_parent_ids, foreign_keys)]
        ),
        ["reference", "id"],
        records="count_if(is_parent IS NULL)",
        has_parent="count(is_parent) > 0",
    )


def orphan_rows(
    landing: Landing, key: ForeignKey, usage_df: DataFrame, max_ids: int
) -> DataFrame:
    """Return the current child rows whose foreign key has no matching parent.

    `usage_df` is the result of `foreign_key_usage`, in which at most `max_ids` ids have no parent.
    """
    orphans_df = usage_df.filter(f"reference = '{key.name}' AND NOT has_parent")
    orphan_ids_df = orphans_df.selectExpr(f"id AS {key.column}")
    if key.column not in key.child.key:
        return semi_join_keys(landing.current(key.child), orphan_ids_df, max_ids)
    # The id is part of the record key, so all versions share it and only orphans need shuffling.
    versions_df = semi_join_keys(landing.read(key.child), orphan_ids_df, max_ids)
    return latest_per_key(versions_df, key.child.key, ["extracted_at"])


def find_unresolved_assets(landing: Landing) -> dict[SourceTable, DataFrame]:
    """Return each polymorphic table's distinct rows that reference no known asset, with a `reason`.

    Only distinct references are joined to the assets. Unresolved references are materialized so
    that Spark knows their size; as long as it is small, the source tables are not shuffled to join.
    """
    asset_key = ["asset_type", "asset_id"]
    references_df = union_by_name(
        landing.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            *asset_key,
            f"if({asset_type_in(kinds)}, 'unknown_id', 'unknown_type') AS reason",
        )
        for table, kinds in POLYMORPHIC_TABLES.items()
    )
    assets_df = landing.known_assets(ALL_KINDS).selectExpr(
        "asset_type", "id AS asset_id", "since"
    )
    joined_df = references_df.distinct().join(assets_df, asset_key, "left")
    unresolved_df = joined_df.filter("since IS NULL OR reason = 'unknown_type'").drop(
        "since"
    )
    unresolved_df = materialize(unresolved_df, "unresolved-assets")

    def get_unresolved_rows(table: SourceTable) -> DataFrame:
        table_refs_df = unresolved_df.filter(f"table_name = '{table.name}'").drop(
            "table_name"
        )
        return splittable_join(landing.read(table), table_refs_df, asset_key).distinct()

    return {table: get_unresolved_rows(table) for table in POLYMORPHIC_TABLES}


def find_capacity_violations(readings_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Return readings that exceed their plant's installed capacity at the time, or have no plant.

    `readings_df` holds current rows and `plants_df` all extracted versions. A plant version is
    valid from its `last_updated`; readings that predate all versions use the first one extracted.
    """
    initial_df = aggregate(
        plants_df,
        ["plant_id"],
        valid_from="TIMESTAMP_NTZ '0001-01-01'",
        installed_capacity="min_by(installed_capacity, extracted_at)",
    )
    changes_df = aggregate(
        plants_df,
        ["plant_id", "last_updated AS valid_from"],
        installed_capacity="max_by(installed_capacity, extracted_at)",
    )
    periods_df = union_by_name([initial_df, changes_df]).selectExpr(
        "*",
        "lead(valid_from) OVER (PARTITION BY plant_id ORDER BY valid_from) AS valid_until",
    )
    joined_df = as_of_join(
        readings_df,
        materialize(periods_df, "capacities"),
        ["plant_id"],
        "reading_timestamp",
        start="valid_from",
        end="valid_until",
        how="left",
    )
    invalid_df = joined_df.filter(
        "valid_from IS NULL OR available_capacity_mw > installed_capacity"
    )
    return invalid_df.selectExpr(
        *readings_df.columns,
        "if(valid_from IS NULL, 'no_plant', 'over_capacity') AS reason",
        "installed_capacity",
        "available_capacity_mw - installed_capacity AS excess_mw",
    )
