"""Warehouse maintenance: file compaction and detection of unreferenced folders."""

from __future__ import annotations

from dataclasses import replace

from gridhouse.operators.relational import union_by_name
from gridhouse.storage.warehouse import PERIOD_COLUMNS, Warehouse, get_folder_batch

TARGET_FILE_BYTES = 128 << 20


def compact(
    warehouse: Warehouse,
    table: str,
    file_bytes: int = TARGET_FILE_BYTES,
    most_folders: int = 0,
) -> bool:
    """Atomically rewrite a table's fragmented partitions as sorted files of about `file_bytes`.

    This purges tombstoned rows and range-partitions files on the sort columns, so filters on those
    columns can skip most files. A partition is skipped if it is already compacted, is a single
    file that is not oversized, or has at most `most_folders` folders. Returns whether anything
    was rewritten.
    """
    entry = warehouse.entry(table)
    table_dir = warehouse.root.child(table)
    target_file_counts = {}
    for period in warehouse.periods(table) if entry.dated_by else [None]:
        folders = warehouse.folders(table, period and [period])
        if len(folders) > most_folders and not set(folders) <= set(entry.compacted):
            sizes = [
                size
                for folder in folders
                for size in table_dir.child(folder).file_sizes()
            ]
            if len(sizes) > 1 or sum(sizes) > 2 * file_bytes:
                target_file_counts[period] = max(1, round(sum(sizes) / file_bytes))
    if not target_file_counts:
        return False

    compacted_dfs = []
    if small_periods := [
        period for period, count in target_file_counts.items() if period and count == 1
    ]:
        partition_columns = [name for name in PERIOD_COLUMNS if name in entry.columns]
        compacted_dfs.append(
            warehouse.read(table, small_periods).repartition(
                len(small_periods), *partition_columns
            )
        )
    for period in target_file_counts.keys() - small_periods:
        period_df = warehouse.read(table, period and [period])
        num_files = target_file_counts[period]
        range_columns = entry.order if num_files > 1 else []
        repartition = (
            period_df.repartitionByRange if range_columns else period_df.repartition
        )
        compacted_dfs.append(repartition(num_files, *range_columns))
    staged = warehouse.stage(
        table,
        union_by_name(compacted_dfs),
        dated_by=entry.dated_by,
        order=entry.order,
        periods=target_file_counts if entry.dated_by else None,
        gathered=True,
    )
    new_entry = replace(
        staged.after, compacted=[*staged.after.compacted, *staged.added]
    )
    warehouse.publish([replace(staged, after=new_entry)])
    return True


def find_unreferenced_folders(warehouse: Warehouse, oldest_version: int) -> list[str]:
    """Return the paths of batches not referenced by any version from `oldest_version` onward.

    These were superseded by later loads or orphaned by failed ones. A run deletes only its own,
    via `Warehouse.free_replaced`; an operator may delete the rest while no job is writing.
    """
    snapshots = map(
        warehouse.snapshot, range(max(oldest_version, 1), warehouse.version)
    )
    referenced = {
        (table, get_folder_batch(folder))
        for snapshot in (*snapshots, warehouse)
        for table in snapshot.tables
        for folder in snapshot.folders(table)
    }
    return [
        warehouse.root.child(f"{table}/{batch}").path
        for table in sorted(warehouse.tables)
        for batch in warehouse.root.child(table).names()
        if (table, batch) not in referenced
    ]


def is_readable(warehouse: Warehouse, table: str) -> bool:
    """Return whether the table is in the snapshot and all of its folders still exist."""
    table_dir = warehouse.root.child(table)
    return table in warehouse.tables and all(
        map(table_dir.has, warehouse.folders(table))
    )
