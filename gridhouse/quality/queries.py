"""Data quality checks for a landing directory.

Checks that quarantine rows write them to `warehouse`, which defaults to a scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.literals import literal
from gridhouse.galaxy.readers import LiveGalaxy
from gridhouse.operators.relational import aggregate, union_by_name
from gridhouse.operators.scratch import materialize_and_count
from gridhouse.operators.series import find_minute_collisions, find_reading_gaps
from gridhouse.quality import integrity
from gridhouse.quality.profiles import profile_keys, profile_nulls
from gridhouse.quality.reconciliation import (
    METER_KEY,
    read_feed_with_meter_key,
    reconcile,
)
from gridhouse.quality.validation import validate_sources
from gridhouse.quality.vault_integrity import audit_vault_integrity
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.batches import find_rejected_changes
from gridhouse.vault.loader import load_vault
from gridhouse.vault.mappings import ALL_MAPPINGS
from gridhouse.vault.readers import LiveVault


def source_validation(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split all extracts into accepted and quarantined rows, and count violations per rule.

    The vault loads values as is, so allowed values, ranges and lengths are enforced here. An
    invalid row is quarantined once, with all the rules it violates.
    """
    return validate_sources(
        Landing(spark, landing_dir), warehouse or Warehouse.in_scratch(spark)
    )


def check_null_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count nulls per column and extract, and check that required columns have none.

    A spike between extracts indicates that a sensor or an export has stopped populating a
    column.
    """
    landing = Landing(spark, landing_dir)
    return union_by_name(
        profile_nulls(landing.read(table), table) for table in tables.ALL_TABLES
    )


def check_key_uniqueness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count duplicate rows and keys per table, distinguishing harmless redeliveries from changes.

    A key is redelivered if it appears in multiple extracts, and changed if its values also differ.
    """
    landing = Landing(spark, landing_dir)
    extracts = landing.extracts(tables.ALL_TABLES)
    return union_by_name(
        profile_keys(landing.read(table), table, extracts)
        for table in tables.ALL_TABLES
    )


def check_minute_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find meters with multiple readings in a minute; fact tables keep only the latest.

    Duplicates and corrections with the same timestamp count as one reading.
    """
    return find_minute_collisions(
        _read_meter_readings(spark, landing_dir), METER_KEY, "reading_timestamp"
    )


def reading_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find gaps in each meter's readings, which are expected every minute.

    Energy and load are summed over minutes, so every gap understates them. Time before a meter's
    first reading or after its last does not count as a gap.
    """
    return find_reading_gaps(
        _read_meter_readings(spark, landing_dir), METER_KEY, "reading_timestamp"
    )


def check_foreign_keys(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count current records without a parent, and write them to `orphans_<table>_<column>`.

    Loads silently skip orphan records, so this check is needed to detect them.
    """
    landing = Landing(spark, landing_dir)
    foreign_keys = tables.FOREIGN_KEYS
    usage = integrity.foreign_key_usage(landing, foreign_keys)
    usage, orphan_id_count = materialize_and_count(usage, "key-usage", "NOT has_parent")
    orphans = {
        fk: integrity.orphan_rows(landing, fk, usage, orphan_id_count)
        for fk in foreign_keys
    }
    (warehouse or Warehouse.in_scratch(spark)).write_together(
        {f"orphans_{fk.child.name}_{fk.column}": df for fk, df in orphans.items()}
    )
    fk_names = ", ".join(literal(fk.name) for fk in foreign_keys)
    zero_counts = spark.sql(
        f"SELECT explode(array({fk_names})) AS reference, 0L AS records"
    )
    return aggregate(
        union_by_name([usage, zero_counts]),
        ["reference"],
        checked_rows="sum(records)",
        orphan_rows="sum(if(has_parent, 0, records))",
        orphan_ids="count_if(NOT has_parent)",
    )


def check_asset_references(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report unresolved asset references, and write the affected rows to `unresolved_<table>`.

    A database cannot enforce a polymorphic (type, id) reference. Each asset type has its own id
    sequence, so an id is only looked up in the table for its type.
    """
    unresolved_by_table = integrity.find_unresolved_assets(Landing(spark, landing_dir))
    stored = (warehouse or Warehouse.in_scratch(spark)).write_together(
        {f"unresolved_{table.name}": df for table, df in unresolved_by_table.items()}
    )
    unresolved = union_by_name(
        stored[f"unresolved_{table.name}"].selectExpr(
            f"'{table.name}' AS table_name",
            "asset_type",
            "asset_id",
            "reason",
            f"concat_ws('|', {', '.join(table.key)}) AS record",
            "extracted_at",
        )
        for table in unresolved_by_table
    )
    return aggregate(
        unresolved,
        ["table_name", "asset_type", "asset_id", "reason"],
        records="count(DISTINCT record)",
        first_extracted_at="min(extracted_at)",
    )


def check_available_capacity(
    spark: SparkSession, landing_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find and quarantine readings that exceed their plant's capacity or have no matching plant.

    Each reading is compared with the installed capacity as of its timestamp.
    """
    landing = Landing(spark, landing_dir)
    readings = landing.current(tables.GENERATION_READING)
    violations = integrity.find_capacity_violations(
        readings, landing.read(tables.PLANT)
    )
    stored = (warehouse or Warehouse.in_scratch(spark)).write(
        "quarantine_capacity", violations
    )
    return stored.select(
        "plant_id",
        "reading_timestamp",
        "reason",
        "available_capacity_mw",
        "installed_capacity",
        "excess_mw",
    )


def check_backdated_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the changes that a vault load would reject because they predate the open version.

    Applying one would leave a record with two open versions. Backdated rows with unchanged values
    are harmless and not listed.
    """
    vault = LiveVault(Landing(spark, landing_dir))
    mappings = [mapping for mapping in ALL_MAPPINGS if mapping.versioned]
    rejected = union_by_name(
        find_rejected_changes(None, mapping, vault.resolved(mapping))
        for mapping in mappings
    )
    return rejected.drop("refused_values")


def check_vault_integrity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load a scratch vault and audit its key uniqueness, history continuity and hub references."""
    warehouse = Warehouse.in_scratch(spark)
    load_vault(Landing(spark, landing_dir), warehouse)
    return audit_vault_integrity(warehouse)


def reconcile_source_to_facts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile source readings and snapshots with the fact tables, per feed and day.

    Each row is either loaded or dropped for exactly one reason, so the counts sum to the delivered
    total and no row is lost silently.
    """
    landing = Landing(spark, landing_dir)
    return reconcile(landing, LiveGalaxy(LiveVault(landing)))


def _read_meter_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return union_by_name(
        read_feed_with_meter_key(landing, feed).selectExpr(
            *METER_KEY, "reading_timestamp"
        )
        for feed in (tables.GENERATION_READING, tables.MEASUREMENT)
    )
