"""Track which landed files each vault load step has ingested and which are still pending."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from gridhouse.sources.landed_files import LandedFile
from gridhouse.sources.landing import Landing, ExtractSelection
from gridhouse.storage.manifest import Watermarks
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.model import Mapping

_FOLDER = "_intakes"


@dataclass(frozen=True)
class IngestCheckpoint:
    """A step's progress: the extracts `loaded` per file and the `newest` loaded per table."""

    step: Mapping
    loaded: ExtractSelection = field(default_factory=dict)
    newest: dict[str, datetime] = field(default_factory=dict)

    @classmethod
    def of(cls, warehouse: Warehouse, step: Mapping) -> IngestCheckpoint:
        """Read the checkpoint last published with a step's tables, or return an empty one."""
        if not (filename := warehouse.mark(_checkpoint_key(step))):
            return cls(step)
        payload = json.loads(warehouse.root.child(_FOLDER).read(filename))
        loaded = {
            stamp: (
                None if times is None else frozenset(map(datetime.fromisoformat, times))
            )
            for stamp, times in payload["loaded"].items()
        }
        latest = {
            table: datetime.fromisoformat(time)
            for table, time in payload["newest"].items()
        }
        return cls(step, loaded, latest)

    def stage(self, warehouse: Warehouse) -> Watermarks:
        """Write the checkpoint. It takes effect once the returned watermark is published."""
        filename = f"{self.step.name}-{uuid4().hex}.json"
        loaded = {
            stamp: None if times is None else sorted(times)
            for stamp, times in self.loaded.items()
        }
        text = json.dumps(
            {"loaded": loaded, "newest": self.newest}, default=datetime.isoformat
        )
        warehouse.root.child(_FOLDER).create(filename, text)
        return {_checkpoint_key(self.step): filename}

    def unfinished(self, files: Iterable[LandedFile]) -> list[LandedFile]:
        """Return the step's non-snapshot source and parent files that are not fully loaded."""
        step_files = (
            file
            for file in files
            if file.table in self.step.reads and not file.table.snapshot
        )
        return [
            file for file in step_files if self.loaded.get(file.stamp, ()) is not None
        ]


class IncrementalBatch:
    """The data that has landed for a step since its last checkpoint.

    `earlier`, `new` and `all` are views of the landing zone containing the already loaded rows,
    the pending rows, and both. `intake` is the step's checkpoint after loading this batch.
    """

    def __init__(self, landing: Landing, checkpoint: IngestCheckpoint) -> None:
        self._before = checkpoint
        self._extracts: dict[str, set[datetime]] = {}
        files = checkpoint.unfinished(landing.files(checkpoint.step.reads))
        pending = {}
        for file, visible_extracts in landing.contents(files).items():
            if new_extracts := visible_extracts.difference(
                checkpoint.loaded.get(file.stamp, ())
            ):
                pending[file.stamp] = new_extracts
                self._extracts.setdefault(file.table.name, set()).update(new_extracts)
        latest = {
            name: max(*times, self._newest(name))
            for name, times in self._extracts.items()
        }
        snapshots = landing.files(
            table for table in checkpoint.step.reads if table.snapshot
        )
        snapshot_selection = dict.fromkeys(file.stamp for file in snapshots)
        loaded = {
            **checkpoint.loaded,
            **landing.visible_part(files),
            **snapshot_selection,
        }

        self.intake = IngestCheckpoint(
            checkpoint.step, loaded, {**checkpoint.newest, **latest}
        )
        self.earlier, self.new, self.all = map(
            landing.showing, (checkpoint.loaded, pending, loaded)
        )

    def __bool__(self) -> bool:
        return bool(self._extracts)

    @property
    def extracts(self) -> set[datetime]:
        """The extract timestamps of the new rows in the step's own source table."""
        return self._extracts.get(self._before.step.source.name, set())

    @property
    def are_late(self) -> bool:
        """Whether new rows arrived out of order, making an incremental merge incorrect.

        This includes late-arriving parents when the step skips orphans instead of buffering them.
        """
        step = self._before.step
        if any(
            min(times) < self._newest(name) for name, times in self._extracts.items()
        ):
            return True
        parent_tables = () if step.waits else (table.name for table in step.reads[1:])
        return any(
            time <= self._newest(step.source.name)
            for time in self._times(parent_tables)
        )

    def _newest(self, table: str) -> datetime:
        return self._before.newest.get(table, datetime.min)

    def _times(self, tables: Iterable[str]) -> list[datetime]:
        return [time for table in tables for time in self._extracts.get(table, ())]


def _checkpoint_key(step: Mapping) -> str:
    return f"vault.{step.name}.intake"
