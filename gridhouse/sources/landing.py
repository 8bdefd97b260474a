"""Access to the landing directory, which stores extracts from the operational database.

Each table is a Parquet file or directory named `<table>.parquet`. The first extract is a full copy;
later extracts are incremental, with new and changed records. `extracted_at` identifies the extract.
"""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.files import HadoopDirectory
from gridhouse.functions.literals import literal, is_in
from gridhouse.operators.relational import aggregate, latest_per_key, union_by_name
from gridhouse.sources.assets import AssetKind
from gridhouse.sources.declarations import Entity, SourceTable
from gridhouse.sources.landed_files import (
    LandedFile,
    list_extracts_by_file,
    list_files,
    read_files,
    validate_file_schemas,
)

# Maps a file's `stamp` to the extract timestamps to read from it, or None to read the whole file.
ExtractSelection = Mapping[str, frozenset[datetime] | None]

_MARKER_FORMAT = "%Y%m%dT%H%M%S%f"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class Landing:
    """Reader for the extracts in a landing directory, using their declared schemas.

    A table's file listing is cached on first read, so all parts of a job see the same rows.
    Extracts after `cutoff` are excluded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.cutoff: datetime | None = None
        self._opened_at = utc_now()
        self._finished = set(self.folder.child("_extracts/finished").names())
        self._rows: dict[SourceTable, DataFrame] = {}
        self._portion: ExtractSelection | None = None
        self._files: dict[SourceTable, list[LandedFile]] = {}
        self._contents: dict[LandedFile, set[datetime]] = {}
        self._verified: set[LandedFile] = set()

    def path(self, table: SourceTable) -> str:
        """Return the path to the table's Parquet file or directory."""
        return f"{self.folder.path}/{table.name}.parquet"

    def holds(self, table: SourceTable) -> bool:
        """Return whether the table exists in the landing directory."""
        return self.folder.has(f"{table.name}.parquet")

    def reopened(self) -> Landing:
        """Return a new reader that includes all data landed so far."""
        return Landing(self.spark, self.folder.path)

    def until(self, extracted_at: datetime) -> Landing:
        """Return a point-in-time view of the extracts up to and including `extracted_at`."""
        view = copy.copy(self)
        view.cutoff = min(extracted_at, self.cutoff or datetime.max)
        return view

    def showing(self, selection: ExtractSelection) -> Landing:
        """Return a view restricted to the selected files and extracts."""
        view = copy.copy(self)
        view._portion, view._rows = selection, {}
        return view

    def as_it_grew(self, tables: Iterable[SourceTable]) -> list[Landing]:
        """Return a point-in-time view per extract, oldest first, or `[self]` if there are none."""
        return [self.until(extract) for extract in self.extracts(tables)] or [self]

    def read(self, table: SourceTable) -> DataFrame:
        """Read all rows, including duplicates. Snapshots are timestamped at reader creation."""
        df = self._all_rows(table)
        if table.snapshot or not self.cutoff:
            return df
        return df.filter(f"extracted_at <= {literal(self.cutoff)}")

    def current(self, table: SourceTable) -> DataFrame:
        """Deduplicate the table by key, keeping the most recently extracted row."""
        return latest_per_key(self.read(table), table.key, ["extracted_at"])

    def stream(
        self, table: SourceTable, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's files as a stream, oldest first."""
        reader = self.spark.readStream.schema(table.landed_schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory; a glob pattern also matches a single file.
        return reader.parquet(f"{self.folder.path}/{{{table.name}}}.parquet")

    def known(self, entity: Entity) -> DataFrame:
        """Return each distinct `id` and `code` pair, with its first extract time as `since`."""
        return aggregate(
            self._sightings(entity), ["id", "code"], since="min(extracted_at)"
        )

    def known_assets(self, kinds: Sequence[AssetKind]) -> DataFrame:
        """Return the `known` records for several asset kinds, with an `asset_type` column."""
        asset_keys_df = union_by_name(
            self._sightings(kind.records, kind.label) for kind in kinds
        )
        return aggregate(
            asset_keys_df, ["asset_type", "id", "code"], since="min(extracted_at)"
        )

    def files(self, tables: Iterable[SourceTable]) -> list[LandedFile]:
        """Return the files of the given tables, caching each table's listing."""
        tables = list(dict.fromkeys(tables))
        if uncached := {
            table: self.path(table) for table in tables if table not in self._files
        }:
            listed_files = list_files(self.spark, uncached)
            for table in uncached:
                self._files.setdefault(
                    table, [file for file in listed_files if file.table is table]
                )
        return [file for table in tables for file in self._files[table]]

    def contents(
        self, files: Collection[LandedFile]
    ) -> dict[LandedFile, frozenset[datetime]]:
        """Return the visible extract timestamps per file. Each file is scanned only once."""
        self._contents.update(
            list_extracts_by_file(self.spark, set(files).difference(self._contents))
        )
        unfinished = set(self._unfinished_extracts())
        cutoff = self.cutoff or datetime.max
        return {
            file: frozenset(
                ts for ts in self._contents[file] - unfinished if ts <= cutoff
            )
            for file in files
        }

    def visible_part(self, files: Collection[LandedFile]) -> ExtractSelection:
        """Return a selection covering all visible extracts in the given files."""
        return {
            file.stamp: None if visible == self._contents[file] else visible
            for file, visible in self.contents(files).items()
        }

    def extracts(
        self, tables: Iterable[SourceTable], after: datetime = datetime.min
    ) -> list[datetime]:
        """Return the tables' distinct extract timestamps later than `after`, oldest first.

        Snapshot tables are skipped because they are not part of any extract.
        """
        contents = self.contents(
            self.files(table for table in tables if not table.snapshot)
        )
        return sorted(ts for ts in set().union(*contents.values()) if ts > after)

    def verify(
        self, tables: Iterable[SourceTable], verified_stamps: Collection[str] = ()
    ) -> None:
        """Raise `SchemaError` unless every file has every declared column with its declared type.

        Files whose `stamp` is in `verified_stamps` are skipped.
        """
        files = {
            file for file in self.files(tables) if file.stamp not in verified_stamps
        }
        validate_file_schemas(self.spark, files - self._verified)
        self._verified.update(files)

    @contextmanager
    def receiving(self, extracted_at: datetime) -> Iterator[None]:
        """Hide an extract from batch readers until the `with` block has written all its tables."""
        marker = extracted_at.strftime(_MARKER_FORMAT)
        self.folder.child("_extracts/begun").create(marker, "")
        yield
        self.folder.child("_extracts/finished").create(marker, "")

    def _unfinished_extracts(self) -> list[datetime]:
        """Return the extracts started so far that had not finished when this reader was created."""
        started = set(self.folder.child("_extracts/begun").names())
        return [
            datetime.strptime(name, _MARKER_FORMAT)
            for name in sorted(started - self._finished)
        ]

    def _all_rows(self, table: SourceTable) -> DataFrame:
        if table not in self._rows:
            df = self._scan(table)
            if table.snapshot:
                df = df.selectExpr("*", f"{literal(self._opened_at)} AS extracted_at")
            elif unfinished := self._unfinished_extracts():
                df = df.filter(f"NOT {is_in('extracted_at', unfinished)}")
            self._rows.setdefault(table, df)
        return self._rows[table]

    def _scan(self, table: SourceTable) -> DataFrame:
        if self._portion is None:
            return self.spark.read.schema(table.landed_schema).parquet(self.path(table))
        files_by_extracts = defaultdict(list)
        for file in self.files([table]):
            if (extracts := self._portion.get(file.stamp, ())) or extracts is None:
                files_by_extracts[extracts].append(file)
        if not files_by_extracts:
            return self.spark.read.schema(table.landed_schema).parquet()
        dfs = []
        for extracts, files in files_by_extracts.items():
            df = read_files(self.spark, files)
            dfs.append(
                df.filter(is_in("extracted_at", sorted(extracts))) if extracts else df
            )
        return union_by_name(dfs)

    def _sightings(self, entity: Entity, *extra_exprs: str) -> DataFrame:
        key_exprs = [f"{entity.id_column} AS id", f"{entity.code_column} AS code"]
        df = self.read(entity.table).filter(entity.where)
        return df.selectExpr(*extra_exprs, *key_exprs, "extracted_at")
