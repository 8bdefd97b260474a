"""Audit a stored vault for integrity constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from gridhouse.functions.times import timestamp_to_minute_number, time_into_minute
from gridhouse.operators.joins import semi_join_keys
from gridhouse.operators.relational import (
    aggregate,
    count_keys_per_block,
    union_by_name,
    with_columns,
)
from gridhouse.operators.scratch import materialize_and_count
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.mappings import ALL_MAPPINGS
from gridhouse.vault.model import Mapping
from gridhouse.vault.targets import Link, RecordSatellite, SeriesSatellite

# SQL predicate for violations that indicate corruption, since no load can cause them.
IS_CORRUPTION = "violations > 0 AND rule IN ('unique_key', 'unbroken_history')"


def audit_vault_integrity(
    warehouse: Warehouse, mappings: Sequence[Mapping] = ALL_MAPPINGS
) -> DataFrame:
    """Count `checked` keys and `violations` per non-empty table and rule.

    The rules are 'unique_key', 'unbroken_history' and, for each column that holds hash keys of a
    hub, '<column>_in_hub'. Loads guarantee the first two. The last is violated when readings or
    links reference a record that was skipped, such as a plant in an unknown state.
    """
    tables = {
        name: warehouse.read(name) for mapping in mappings for name in mapping.tables
    }
    results = [_check_hub_references(tables, mappings)]
    if any(mapping.versioned for mapping in mappings):
        results.append(_check_history_continuity(tables, mappings))
    counts = aggregate(
        union_by_name(results),
        ["table_name", "rule"],
        checked="count(*)",
        violations="count_if(broken)",
    )
    return union_by_name([counts, _check_unique_keys(tables, mappings)])


def _check_unique_keys(
    tables: dict[str, DataFrame], mappings: Sequence[Mapping]
) -> DataFrame:
    """Count keys per block, then check individual keys only for records with duplicates."""
    keys = union_by_name(
        _select_keys(tables[target.name], target)
        for mapping in mappings
        for target in mapping.targets
    )
    blocks = count_keys_per_block(keys, ["table_name", "hash_key", "delay"], "tick")
    candidate_expr = (
        "if(size > distinct_keys, xxhash64(table_name, hash_key), NULL) AS suspect"
    )
    counts = aggregate(
        blocks, ["table_name", candidate_expr], checked="sum(distinct_keys)"
    )
    counts, candidate_count = materialize_and_count(
        counts, "key-counts", "suspect IS NOT NULL"
    )
    parts = [counts.selectExpr("table_name", "checked", "false AS broken")]
    if candidate_count:
        hashed_keys = with_columns(keys, suspect="xxhash64(table_name, hash_key)")
        candidate_keys = semi_join_keys(
            hashed_keys, counts.select("suspect"), candidate_count
        )
        parts.append(aggregate(candidate_keys, keys.columns, broken="count(*) > 1"))
    results = with_columns(union_by_name(parts), rule="'unique_key'")
    return aggregate(
        results,
        ["table_name", "rule"],
        checked="sum(checked)",
        violations="count_if(broken)",
    )


def _select_keys(df: DataFrame, target: Target) -> DataFrame:
    """Select a table's keys, splitting time into a day or minute (`tick`) and offset (`delay`)."""
    tick_expr, delay_expr = "0", "INTERVAL '0' SECOND"
    for time_column in target.key[1:]:
        if dict(df.dtypes)[time_column] == "date":
            tick_expr = f"unix_date({time_column})"
        else:
            tick_expr = timestamp_to_minute_number(time_column)
            delay_expr = time_into_minute(time_column)
    return df.selectExpr(
        f"'{target.name}' AS table_name",
        f"{target.key[0]} AS hash_key",
        f"bigint({tick_expr}) AS tick",
        f"CAST({delay_expr} AS INTERVAL DAY TO SECOND) AS delay",
    )


def _check_history_continuity(
    tables: dict[str, DataFrame], mappings: Sequence[Mapping]
) -> DataFrame:
    """Check that each version ends where the next starts, and that the last is open."""
    versions = union_by_name(
        tables[satellite.name].selectExpr(
            f"'{satellite.name}' AS table_name", *satellite.key, "end_date"
        )
        for mapping in mappings
        for satellite in mapping.versioned
    )
    next_start = (
        "lead(start_date) OVER (PARTITION BY hash_key, table_name ORDER BY start_date)"
    )
    results = aggregate(
        versions.selectExpr("*", f"{next_start} AS next_start"),
        ["hash_key", "table_name"],
        broken="any(end_date IS DISTINCT FROM next_start)",
    )
    return results.selectExpr("table_name", "'unbroken_history' AS rule", "broken")


def _check_hub_references(
    tables: dict[str, DataFrame], mappings: Sequence[Mapping]
) -> DataFrame:
    references = [
        ref
        for mapping in mappings
        for ref in _iter_hub_references(mapping)
        if ref[2] in tables
    ]
    referenced_keys = union_by_name(
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}_in_hub' AS rule",
            f"'{hub}' AS hub",
            f"{column} AS hash_key",
        )
        for table, column, hub in references
    )
    hub_keys = union_by_name(
        tables[hub].selectExpr(f"'{hub}' AS hub", "hash_key", "true AS is_registered")
        for hub in sorted({hub for _, _, hub in references})
    )
    joined = referenced_keys.distinct().join(hub_keys, ["hash_key", "hub"], "left")
    return joined.selectExpr("table_name", "rule", "is_registered IS NULL AS broken")


def _iter_hub_references(mapping: Mapping) -> Iterator[tuple[str, str, str]]:
    """Yield (table, column, hub) for each hub reference in a mapping's target tables."""
    for target in mapping.targets:
        if isinstance(target, Link):
            yield from (
                (target.name, column, hub) for column, hub in target.hubs.items()
            )
        elif isinstance(target, RecordSatellite):
            yield target.name, "hash_key", mapping.hub.name
        elif isinstance(target, SeriesSatellite):
            yield target.name, "hash_key", target.kind.hub
