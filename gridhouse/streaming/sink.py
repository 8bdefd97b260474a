"""Publish micro-batches to a warehouse exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridhouse.files import HadoopDirectory
from gridhouse.operators.scratch import intermediates
from gridhouse.plans.steps import PreparedStep
from gridhouse.sources.declarations import SourceTable
from gridhouse.sources.landing import Landing
from gridhouse.storage.upkeep import compact
from gridhouse.storage.warehouse import Warehouse

# A period is compacted once its changes span more than this many folders.
MAX_FOLDERS = 256

_VERIFIED = "verified"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that runs `stage` on each micro-batch against a warehouse snapshot.

    `arrivals` is the input stream, read from `sources` in the landing zone. If `frees_replaced`
    is set, the job deletes the files it wrote once they have been compacted.
    """

    name: str
    landing: Landing
    sources: Sequence[SourceTable]
    warehouse: Warehouse
    arrivals: DataFrame
    stage: Callable[[Warehouse, DataFrame], PreparedStep]
    frees_replaced: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        `interval` is the trigger interval, such as '1 minute'. If it is omitted, the job
        processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.arrivals.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self._checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> None:
        """Process all available data and block until the query terminates."""
        self.start().awaitTermination()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch together with its id, so a retry after a crash is idempotent.

        The id includes the streaming query id. A job that loses its checkpoint gets a new query
        id and reprocesses all files; rows that are already stored cause no changes.
        """
        commit_key = f"stream.{self.name}.batch"
        commit_id = f"{json.loads(self._checkpoint.read('metadata'))['id']}/{batch_id}"
        self.warehouse.catch_up()
        if commit_id == self.warehouse.mark(commit_key):
            return
        self._verify_new_files()
        with intermediates(self.warehouse.spark):
            prepared = self.stage(self.warehouse.snapshot(), batch_df).marking(
                {commit_key: commit_id}
            )
        self.warehouse.publish(prepared.staged, prepared.marks)
        for staged in prepared.staged:
            compact(self.warehouse, staged.table, most_folders=MAX_FOLDERS)
        if self.frees_replaced:
            self.warehouse.free_replaced()

    def _verify_new_files(self) -> None:
        """Raise `SchemaError` if a file is missing a column, which the stream would read as null.

        Validated files are recorded with the checkpoint, so each is opened only once.
        """
        landing = self.landing.reopened()
        landing.verify(self.sources, self._verified)
        if (
            new_stamps := {file.stamp for file in landing.files(self.sources)}
            - self._verified
        ):
            self._checkpoint.child(_VERIFIED).create(
                f"{uuid4().hex}.json", json.dumps(sorted(new_stamps))
            )
            self._verified.update(new_stamps)

    @cached_property
    def _verified(self) -> set[str]:
        log_dir = self._checkpoint.child(_VERIFIED)
        return {
            stamp
            for name in log_dir.names()
            for stamp in json.loads(log_dir.read(name))
        }

    @property
    def _checkpoint(self) -> HadoopDirectory:
        return self.warehouse.root.child(f"_streams/{self.name}")
