"""Manifests, which list the folders of each table at a given warehouse version."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

Watermarks = Mapping[str, str | int | None]


class StorageError(RuntimeError):
    """Raised on a missing table, a schema mismatch or a concurrent modification."""


@dataclass(frozen=True)
class TableEntry:
    """Table metadata: schema, folders, date partitioning expression and file sort `order`.

    Tombstones match rows on `key`, and `retired_rows` is an upper bound on their count.
    `compacted` lists the folders that need no further compaction.
    """

    columns: dict[str, str]
    folders: list[str]
    dated_by: str | None = None
    order: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    retired_rows: int = 0
    compacted: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class StagedChange:
    """A change to one table whose files are written but not yet visible to readers."""

    table: str
    before: TableEntry | None
    after: TableEntry

    @property
    def added(self) -> list[str]:
        """The folders added by this change."""
        return sorted(
            set(self.after.folders) - set(self.before.folders if self.before else ())
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one warehouse version.

    `marks` holds the load watermarks, and `audit` the audit record of the publishing step.
    """

    version: int = 0
    daily: bool = False
    tables: Mapping[str, TableEntry] = field(default_factory=dict)
    marks: Watermarks = field(default_factory=dict)
    audit: Mapping[str, object] | None = None

    @staticmethod
    def file_name(version: int) -> str:
        """Return a version's file name, zero-padded so that names sort in version order."""
        return f"{version:012d}.json"

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        """Deserialize a manifest produced by `to_json`."""
        fields = json.loads(text)
        tables = {
            name: TableEntry(**entry) for name, entry in fields.pop("tables").items()
        }
        return cls(tables=tables, **fields)

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(asdict(self))

    def followed_by(
        self, changes: Iterable[StagedChange], watermarks: Watermarks
    ) -> Manifest:
        """Return the next manifest, rejecting changes whose table was modified since staging."""
        tables = dict(self.tables)
        for change in changes:
            if tables.get(change.table) != change.before:
                raise StorageError(f"Another job has changed {change.table} meanwhile")
            tables[change.table] = change.after
        return Manifest(
            self.version + 1, self.daily, tables, {**self.marks, **watermarks}
        )
