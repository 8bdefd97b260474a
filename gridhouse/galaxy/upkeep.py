"""Maintenance operations that run on the galaxy tables between loads."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gridhouse.functions.literals import is_in
from gridhouse.galaxy import facts
from gridhouse.galaxy.facts import ALL_FACTS, Fact
from gridhouse.galaxy.readers import IS_CURRENT, with_asset_columns
from gridhouse.galaxy.tables import DIM_DATE, FACT_DAY
from gridhouse.operators.relational import aggregate, union_by_name, with_columns
from gridhouse.session import run_concurrently
from gridhouse.storage.migrations import widen_decimal
from gridhouse.storage.upkeep import TARGET_FILE_BYTES, compact
from gridhouse.storage.warehouse import Warehouse

# These percentage columns used to be decimal(6,4), which cannot hold 100.
WIDENED_PERCENTAGES = {
    facts.GENERATION: "capacity_factor_pct",
    facts.TRANSMISSION: "line_loading_pct",
}
PERCENTAGE_PRECISION = 7


def upgrade_galaxy(warehouse: Warehouse) -> list[str]:
    """Migrate an older installation's tables to the current schemas.

    Returns the migrated columns. Idempotent: a second run returns an empty list.
    """
    migrated_columns = []
    for fact, column in WIDENED_PERCENTAGES.items():
        existing_tables = [
            name
            for name in (fact.name, _superseded_table_name(fact))
            if name in warehouse.tables
        ]
        for table in existing_tables:
            if widen_decimal(warehouse, table, column, PERCENTAGE_PRECISION):
                migrated_columns.append(f"{table}.{column}")
    return migrated_columns


def mark_holidays(warehouse: Warehouse, dates: Collection[date]) -> None:
    """Flag dates as holidays in the date dimension. Later loads preserve the flags."""
    holiday_expr = f"holiday_flag OR {is_in('full_date', dates)}"
    warehouse.write(
        DIM_DATE.name,
        with_columns(warehouse.read(DIM_DATE.name), holiday_flag=holiday_expr),
    )


def archive_superseded(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Move a fact's superseded rows to the table `superseded_<fact>`, and return them.

    These rows appear when an asset version is backdated or reverted: the same reading is then
    stored under two versions and would be double-counted by direct queries. After archiving, the
    fact table matches a fresh build. Only partitions that contained superseded rows are rewritten.
    """
    superseded_df = warehouse.read(fact.name).filter(f"NOT {IS_CURRENT}")
    staged_archive = warehouse.stage(
        _superseded_table_name(fact), superseded_df, append=True
    )
    changes = [staged_archive]
    if periods := warehouse.periods_of(warehouse.preview(staged_archive), FACT_DAY):
        current_df = warehouse.read(fact.name, periods).filter(IS_CURRENT)
        layout = {"dated_by": FACT_DAY, "order": fact.order}
        changes.append(
            warehouse.stage(fact.name, current_df, periods=periods, **layout)
        )
    warehouse.publish(changes)
    return warehouse.preview(staged_archive)


def compact_facts(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the fact tables, sorting by asset and time, and return stats per table and month.

    `stretches` counts contiguous runs of the same asset version within files. The closer it is to
    `asset_versions`, the less data has to be scanned to find one asset's rows.
    """
    snapshot = warehouse.snapshot()
    jobs = (
        partial(compact, warehouse, fact.name, target_file_bytes) for fact in ALL_FACTS
    )
    run_concurrently(warehouse.spark, jobs)

    group_cols = ["table_name", "year_month"]
    version_expr = "struct(asset_type, sk_asset)"
    before_df, after_df = (
        union_by_name(
            with_asset_columns(source.read_located(fact.name), fact.kinds).selectExpr(
                f"'{fact.name}' AS table_name",
                "year_month",
                "sk_date",
                f"{version_expr} AS version",
                "file",
            )
            for fact in ALL_FACTS
        )
        for source in (snapshot, warehouse)
    )
    # Encode each version's row positions in a file as a bitmap, so 64 rows are shuffled as one.
    blocks_df = aggregate(
        after_df,
        [
            *group_cols,
            "file.path AS path",
            "version",
            "shiftright(file.row, 6) AS block",
        ],
        places="bit_or(shiftleft(1L, int(file.row & 63)))",
        days="bit_or(shiftleft(1L, sk_date % 100))",
        bytes="max(if(file.row = 0, file.bytes, NULL))",
    )
    window_spec = "PARTITION BY version, path ORDER BY block"
    carry_bit = f"lag(if(bit_get(places, 63) = 1, block + 1, NULL)) OVER ({window_spec}) <=> block"
    predecessor_mask = f"shiftleft(places, 1) | bigint({carry_bit})"
    stats_df = aggregate(
        with_columns(blocks_df, starts=f"places & ~({predecessor_mask})"),
        group_cols,
        row_count="sum(bit_count(places))",
        days="bigint(bit_count(bit_or(days)))",
        asset_versions="count(DISTINCT version)",
        files_after="count(bytes)",
        bytes_after="sum(bytes)",
        stretches="sum(bit_count(starts))",
    )
    files_before_df = aggregate(
        before_df, group_cols, files_before="count_if(file.row = 0)"
    )
    return stats_df.join(files_before_df, group_cols).select(
        *stats_df.columns[:5], "files_before", *stats_df.columns[5:]
    )


def _superseded_table_name(fact: Fact) -> str:
    return f"superseded_{fact.name}"
