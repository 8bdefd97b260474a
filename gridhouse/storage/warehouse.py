"""Parquet tables with staged writes and atomic commits.

Spark writes every change to a new folder, `<root>/<table>/batch=<id>`. A versioned manifest in
`<root>/manifests` lists the folders that make up each table. Publishing creates the next manifest,
which makes multi-table commits atomic and gives readers snapshot isolation. Writes never overwrite
or delete existing files.

Date-partitioned tables have one partition per *period*: a month (yyyyMM) or, in a warehouse created
with `daily`, a day (yyyyMMdd) nested under its month. A load either rewrites whole partitions
(copy-on-write) or writes only its changes (merge-on-read). A change batch stores new rows under
`kind=rows`, and tombstones for updated or deleted rows under `kind=retired`. Reads apply the
tombstones with an anti join until the next compaction.
"""

from __future__ import annotations

import copy
import secrets
import threading
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.files import HadoopDirectory
from gridhouse.functions.times import date_key, day_of, month_key
from gridhouse.operators.joins import can_broadcast, broadcast_if_small
from gridhouse.operators.relational import (
    aggregate,
    observe,
    union_by_name,
    with_columns,
)
from gridhouse.operators.scratch import new_scratch_path
from gridhouse.operators.sifting import filter_by_bitmap, exclude_by_bitmap
from gridhouse.session import run_concurrently
from gridhouse.storage.audit_log import AUDIT_TABLE, read_audit
from gridhouse.storage.manifest import (
    Manifest,
    Watermarks,
    StagedChange,
    StorageError,
    TableEntry,
)

PERIOD_COLUMNS = ("year_month", "year_month_day")

_PUBLISH_LOCK = threading.RLock()
_ROWS, _RETIRED = "kind=rows", "kind=retired"
# Batch id = version * this multiplier + a random offset, so ids increase with the version.
_BATCHES_PER_VERSION = 10**9
_FEW_PERIODS = 6
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class Warehouse:
    """The tables under one root folder, as of the last manifest read or published.

    Uses optimistic concurrency control: jobs can publish different tables concurrently, but if two
    modify the same table, the second fails instead of overwriting the first.
    """

    def __init__(self, spark: SparkSession, root: str, *, daily: bool = False) -> None:
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self._manifests = self.root.child("manifests")
        self._manifest = Manifest(daily=daily)
        self._written: list[tuple[str, str]] = []
        if manifest_names := self._manifests.names():
            self._manifest = Manifest.from_json(
                self._manifests.read(manifest_names[-1])
            )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def version(self) -> int:
        """The manifest version, incremented on every publish."""
        return self._manifest.version

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return list(self._manifest.tables)

    def snapshot(self, version: int | None = None) -> Warehouse:
        """Return a separate handle pinned to the current version or an earlier one."""
        pinned = copy.copy(self)
        if version is not None:
            pinned._manifest = Manifest.from_json(
                self._manifests.read(Manifest.file_name(version))
            )
        return pinned

    def catch_up(self) -> None:
        """Refresh to the latest manifest, picking up commits from other jobs."""
        with _PUBLISH_LOCK:
            while self._manifests.has(name := Manifest.file_name(self.version + 1)):
                self._manifest = Manifest.from_json(self._manifests.read(name))

    def entry(self, table: str) -> TableEntry:
        """Return the manifest entry of a published table."""
        if table not in self._manifest.tables:
            raise StorageError(f"{self.root.path} has no table {table}")
        return self._manifest.tables[table]

    def mark(self, name: str) -> str | int | None:
        """Return a value published alongside the tables, such as a load watermark."""
        return self._manifest.marks.get(name)

    def folders(self, table: str, periods: Collection[int] | None = None) -> list[str]:
        """List a table's folders, optionally filtered by period. Empty for a missing table."""
        folders = self.entry(table).folders if table in self._manifest.tables else []
        return [
            folder
            for folder in folders
            if periods is None or _parse_period(folder) in periods
        ]

    def periods(self, table: str, changed_since: Warehouse | None = None) -> set[int]:
        """Return a partitioned table's periods, or only those changed since a snapshot."""
        previous_folders = changed_since.folders(table) if changed_since else ()
        return set(
            map(
                _parse_period,
                set(self.folders(table)).symmetric_difference(previous_folders),
            )
        )

    def period_of(self, date_expr: str) -> str:
        """Return the SQL expression that maps a date or timestamp to its period."""
        *_, period_expr = self._splits(date_expr).values()
        return period_expr

    def periods_of(self, rows: DataFrame, date_expr: str) -> Counter[int]:
        """Count rows per period. Only one row per calendar period is collected to the driver."""
        return Counter(
            dict(
                aggregate(rows, [self.period_of(date_expr)], size="count(*)").collect()
            )
        )

    def read(self, table: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read a published table or selected periods. `year_month` filters also prune folders."""
        return self._current_rows(
            table, self.entry(table), self.folders(table, periods)
        )

    def stored(
        self, table: str, periods: Collection[int] | None = None
    ) -> DataFrame | None:
        """Like `read`, but return None if nothing is stored yet, so a merge can skip its join."""
        return self.read(table, periods) if self.folders(table, periods) else None

    def written_since(self, table: str, snapshot: Warehouse) -> DataFrame:
        """Return the rows written since a snapshot, whether or not their values changed."""
        added_folders = set(self.folders(table)).difference(snapshot.folders(table))
        return self._current_rows(table, self.entry(table), sorted(added_folders))

    def read_located(self, table: str) -> DataFrame:
        """Read all rows, even tombstoned ones, with a `file` struct (`path`, `bytes`, `row`)."""
        df = self._scan(table, self.entry(table), self.folders(table), _ROWS)
        metadata_expr = (
            "struct(_metadata.file_path, _metadata.file_size, _metadata.row_index)"
        )
        metadata_type = "struct<path: string, bytes: bigint, row: bigint>"
        file_expr = f"CAST({metadata_expr if df.inputFiles() else 'NULL'} AS {metadata_type}) AS file"
        return df.selectExpr("* EXCEPT (batch)", file_expr)

    def preview(self, staged: StagedChange) -> DataFrame:
        """Read the rows written by a staged change."""
        return self._scan(staged.table, staged.after, staged.added, _ROWS).drop("batch")

    def assuming(self, changes: Sequence[StagedChange]) -> Warehouse:
        """Return a snapshot with staged changes applied, without publishing them."""
        snapshot = self.snapshot()
        snapshot._manifest = replace(
            self._manifest.followed_by(changes, {}), version=self.version
        )
        return snapshot

    def audit_rows(self) -> DataFrame:
        """Read the audit table, which has one row per step execution."""
        return read_audit(self.spark, [self._manifests, self.root.child(AUDIT_TABLE)])

    def create_views(self) -> None:
        """Register temporary views for the audit log and for every table as of this version."""
        self.audit_rows().createOrReplaceTempView(AUDIT_TABLE)
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def gather(
        self,
        rows: DataFrame,
        dated_by: str | None,
        known_periods: Collection[int] | None = None,
    ) -> DataFrame:
        """Add partition columns and rebalance, so file count depends on data size, not task count.

        Spark splits a large partition across tasks. `stage` calls this unless `gathered` is set;
        any row counting or numbering should happen after this call and before `stage`.

        Shuffle output is already distributed by size. If `known_periods` shows that it spans only
        a few periods, it will produce few files, so the rebalance is skipped.
        """
        if not dated_by:
            return rows
        partition_exprs = self._splits(dated_by)
        rows = with_columns(rows, **partition_exprs)
        return (
            rows
            if known_periods and len(known_periods) <= _FEW_PERIODS
            else rows.hint("rebalance", *partition_exprs)
        )

    def stage(
        self,
        table: str,
        rows: DataFrame,
        *,
        dated_by: str | None = None,
        order: Sequence[str] = (),
        periods: Collection[int] | None = None,
        append: bool = False,
        gathered: bool = False,
    ) -> StagedChange:
        """Stage a full overwrite, an overwrite of selected `periods`, or an append.

        `dated_by` is the date or timestamp expression that partitions the table. Files are
        sorted by the `order` columns, which enables data skipping for filters on them.
        """
        replaced_folders = () if append else self.folders(table, periods)
        rows = rows if gathered else self.gather(rows, dated_by)
        return self._write(table, rows, dated_by, order, replaced_folders)

    def stage_changes(
        self,
        table: str,
        changes: DataFrame,
        key: Sequence[str],
        *,
        dated_by: str | None = None,
        order: Sequence[str] = (),
        gathered: bool = False,
    ) -> StagedChange:
        """Stage row-level changes without reading or rewriting existing files.

        The `change` column marks a row as 'inserted' (new key) or 'deleted'; any other value
        replaces the row with the same key and period. A table must always use the same key.
        """
        changes = changes if gathered else self.gather(changes, dated_by)
        changes, observation = observe(
            changes, retired="count_if(change != 'inserted')"
        )
        kinds_expr = """CASE change
            WHEN 'inserted' THEN array('rows')
            WHEN 'deleted' THEN array('retired')
            ELSE array('rows', 'retired') END"""
        exploded_df = changes.selectExpr(
            "* EXCEPT (change)", f"explode({kinds_expr}) AS kind"
        )
        staged = self._write(table, exploded_df, dated_by, order, by_kind=True)
        tombstone_count = staged.after.retired_rows + observation.get["retired"]
        return replace(
            staged,
            after=replace(staged.after, key=[*key], retired_rows=tombstone_count),
        )

    def stage_columns(self, table: str, **types: str) -> StagedChange:
        """Stage new columns or type changes. Existing files are read with the new schema."""
        entry = self.entry(table)
        return StagedChange(
            table, entry, replace(entry, columns={**entry.columns, **types})
        )

    def publish(
        self,
        changes: Sequence[StagedChange],
        watermarks: Watermarks | None = None,
        audit: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically commit staged changes, watermarks and an audit record."""
        with _PUBLISH_LOCK:
            while True:
                self.catch_up()
                manifest = replace(
                    self._manifest.followed_by(changes, watermarks or {}), audit=audit
                )
                name = Manifest.file_name(manifest.version)
                try:
                    self._manifests.create(name, manifest.to_json())
                except FileExistsError:
                    continue
                self._manifest = manifest
                return

    def write(
        self, table: str, rows: DataFrame, *, dated_by: str | None = None
    ) -> DataFrame:
        """Overwrite and publish a table, then return its contents."""
        self.publish([self.stage(table, rows, dated_by=dated_by)])
        return self.read(table)

    def write_together(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite tables concurrently, publish them atomically and return their contents."""
        writes = (partial(self.stage, table, df) for table, df in tables.items())
        self.publish(run_concurrently(self.spark, writes))
        return {table: self.read(table) for table in tables}

    def free_replaced(self) -> int:
        """Delete unreferenced batches written by this handle and return the number deleted.

        Call only while the handle is not writing; earlier versions may become unreadable. Batches
        from other runs are never deleted, only listed by `upkeep.find_unreferenced_folders`.
        """
        self.catch_up()
        referenced = {
            (table, get_folder_batch(folder))
            for table in self.tables
            for folder in self.folders(table)
        }
        unreferenced = set(self._written) - referenced
        for table, batch in unreferenced:
            self.root.child(table).remove(batch)
            self._written.remove((table, batch))
        return len(unreferenced)

    def _splits(self, dated_by: str) -> dict[str, str]:
        key_funcs = [month_key, date_key] if self._manifest.daily else [month_key]
        return {
            column: key_func(day_of(dated_by))
            for column, key_func in zip(PERIOD_COLUMNS, key_funcs)
        }

    def _write(
        self,
        table: str,
        rows: DataFrame,
        dated_by: str | None,
        order: Sequence[str],
        replaced_folders: Collection[str] = (),
        by_kind: bool = False,
    ) -> StagedChange:
        """Write rows prepared by `gather` as a new batch that supersedes `replaced_folders`.

        Set `by_kind` if the rows have a `kind` column to partition by.
        """
        old_entry = self._manifest.tables.get(table)
        retained_folders = set(self.folders(table)).difference(replaced_folders)
        columns = {name: dtype for name, dtype in rows.dtypes if name != "kind"}
        if retained_folders and columns != old_entry.columns:
            schema_diff = dict(columns.items() ^ old_entry.columns.items())
            raise StorageError(
                f"Upgrade {table} first; it differs in {', '.join(sorted(schema_diff))}"
            )

        batch_id = self.version * _BATCHES_PER_VERSION + secrets.randbelow(
            _BATCHES_PER_VERSION
        )
        table_dir = self.root.child(table)
        partition_columns = [*self._splits(dated_by)] if dated_by else []
        added_folders = [f"batch={batch_id}/{_ROWS}"]
        if by_kind:
            added_folders, partition_columns = [f"batch={batch_id}"], [
                "kind",
                *partition_columns,
            ]
        if order:
            rows = rows.sortWithinPartitions(*partition_columns, *order)
        # zstd halves the size of hex hash keys, which Spark's default codec does not compress.
        codec = self.spark.conf.get(_CODEC_SETTING, None) or "zstd"
        rows.write.partitionBy(*partition_columns).parquet(
            table_dir.child(added_folders[0]).path, compression=codec
        )
        self._written.append((table, get_folder_batch(added_folders[0])))
        for _ in partition_columns:
            added_folders = [
                f"{parent}/{name}"
                for parent in added_folders
                for name in table_dir.child(parent).names()
            ]

        new_entry = TableEntry(
            columns, sorted(retained_folders.union(added_folders)), dated_by, [*order]
        )
        if retained_folders:
            compacted = sorted(retained_folders.intersection(old_entry.compacted))
            new_entry = replace(
                new_entry, columns=old_entry.columns, compacted=compacted
            )
        if any(_RETIRED in folder for folder in retained_folders):
            new_entry = replace(
                new_entry, key=old_entry.key, retired_rows=old_entry.retired_rows
            )
        return StagedChange(table, old_entry, new_entry)

    def _current_rows(
        self, table: str, entry: TableEntry, folders: Collection[str]
    ) -> DataFrame:
        df = self._scan(table, entry, folders, _ROWS)
        if any(_RETIRED in folder for folder in folders):
            join_keys = [
                *entry.key,
                *(name for name in PERIOD_COLUMNS if name in entry.columns),
            ]
            tombstones_df = self._scan(table, entry, folders, _RETIRED)
            tombstone_keys_df = tombstones_df.selectExpr(
                *(f"{name} AS retired_{name}" for name in (*join_keys, "batch"))
            )
            key_condition = " AND ".join(
                f"{name} <=> retired_{name}" for name in join_keys
            )
            is_tombstoned = F.expr(f"{key_condition} AND batch < retired_batch")
            unaffected_dfs = []
            if not can_broadcast(tombstone_keys_df, entry.retired_rows):
                df, unaffected_dfs = filter_by_bitmap(df, tombstones_df, join_keys), [
                    exclude_by_bitmap(df, tombstones_df, join_keys)
                ]
            df = df.join(
                broadcast_if_small(tombstone_keys_df, entry.retired_rows),
                is_tombstoned,
                "left_anti",
            )
            df = union_by_name([df, *unaffected_dfs])
        return df.drop("batch")

    def _scan(
        self, table: str, entry: TableEntry, folders: Collection[str], kind: str
    ) -> DataFrame:
        columns = {**entry.columns, "batch": "bigint"}
        base_path = self.root.child(table).path
        paths = [f"{base_path}/{folder}" for folder in folders if kind in folder]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return (
            self.spark.read.schema(
                ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
            )
            .option("basePath", base_path)
            .parquet(*paths)
            .drop("kind")
        )


def get_folder_batch(folder: str) -> str:
    """Return the `batch=<id>` component of a table folder path."""
    return folder.partition("/")[0]


def _parse_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])
