"""Incrementally load landed extracts into the vault.

Each step publishes a checkpoint of its loaded files together with its tables and reads only the
pending files. Reruns and restarts are therefore idempotent, and late-arriving files are never
missed. In-order rows are merged into the existing tables, while records with an out-of-order row
are replayed from their full history. In both cases the result matches a single full load.
Snapshot sources are merged in full on every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from gridhouse.operators.constraints import enforce_constraints, report_violations
from gridhouse.operators.scratch import intermediates
from gridhouse.plans.steps import (
    PlanError,
    PreparedStep,
    Step,
    run_steps,
    validate_steps,
)
from gridhouse.session import run_concurrently
from gridhouse.sources.declarations import SourceTable
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.batches import find_rejected_changes, stage_batch
from gridhouse.vault.intake import IncrementalBatch, IngestCheckpoint
from gridhouse.vault.mappings import ALL_MAPPINGS
from gridhouse.vault.model import Mapping
from gridhouse.vault.replay import get_deliveries_to_replay
from gridhouse.vault.targets import Hub, RecordSatellite

STAGE = "vault"


def load_vault(
    landing: Landing,
    warehouse: Warehouse,
    mappings: Sequence[Mapping] = ALL_MAPPINGS,
    *,
    strict: bool = False,
) -> None:
    """Load all landed data that is not yet in the vault.

    Backdated changes are quarantined in the `backdated_<step>` tables. With `strict`, they fail
    the load instead, before anything is written.
    """
    validate_mappings(mappings)
    checkpoints = [
        IngestCheckpoint.of(warehouse, mapping)
        for mapping in mappings
        if not mapping.source.snapshot
    ]
    sources = get_source_tables(mappings)
    verified = {stamp for checkpoint in checkpoints for stamp in checkpoint.loaded}
    files = landing.files(sources)
    pending_files = {
        file for checkpoint in checkpoints for file in checkpoint.unfinished(files)
    }
    scans = partial(landing.verify, sources, verified), partial(
        landing.contents, pending_files
    )
    _, extracts_by_file = run_concurrently(warehouse.spark, scans)
    watermarks = filter(
        None, (get_load_watermark(warehouse, mapping) for mapping in mappings)
    )
    latest_extract = max(
        set(watermarks).union(*extracts_by_file.values()), default=None
    )
    batches = {
        checkpoint.step.name: IncrementalBatch(landing, checkpoint)
        for checkpoint in checkpoints
    }
    loads = [
        _StepLoad(mapping, landing, batches.get(mapping.name), latest_extract)
        for mapping in mappings
    ]
    with intermediates(warehouse.spark):
        if strict:
            versioned = (load for load in loads if load.mapping.versioned)
            enforce_constraints(
                "The load", [load.backdated_changes(warehouse) for load in versioned]
            )
        run_steps(warehouse, STAGE, [load.step for load in loads], latest_extract)


def validate_mappings(mappings: Sequence[Mapping]) -> None:
    """Raise `PlanError` if the mappings are incomplete or conflict with each other."""
    validate_steps(mappings)
    for mapping in mappings:
        needs_key = any(
            isinstance(target, Hub | RecordSatellite) for target in mapping.targets
        )
        if needs_key and not mapping.business_key:
            raise PlanError(
                f"Step {mapping.name} has a hub or its satellite but no business key"
            )
        if mapping.waits and not mapping.lookups:
            raise PlanError(f"Step {mapping.name} has no lookup to wait for")


def get_source_tables(mappings: Iterable[Mapping]) -> list[SourceTable]:
    """Return the distinct source tables that the mappings read."""
    return list(dict.fromkeys(table for mapping in mappings for table in mapping.reads))


def get_load_watermark(warehouse: Warehouse, mapping: Mapping) -> datetime | None:
    """Return the timestamp of the latest extract available when a step last ran, if any."""
    watermark = warehouse.mark(_watermark_key(mapping))
    return datetime.fromisoformat(watermark) if watermark else None


def _watermark_key(mapping: Mapping) -> str:
    return f"{STAGE}.{mapping.name}.loaded_until"


@dataclass(frozen=True)
class _StepLoad:
    """The load of one mapping within a run. `arrivals` is None for snapshot sources."""

    mapping: Mapping
    landing: Landing
    arrivals: IncrementalBatch | None
    newest: datetime | None

    @property
    def step(self) -> Step:
        mapping = self.mapping
        return Step(
            mapping.name,
            mapping.order,
            mapping.source.name,
            mapping.tables,
            self._prepare,
        )

    def backdated_changes(self, warehouse: Warehouse) -> DataFrame:
        resolved = self.mapping.resolve(self._deliveries(), self._parents)
        rejected = find_rejected_changes(
            None if self._replays else warehouse, self.mapping, resolved
        )
        return report_violations(rejected, "no backdated change")

    def _prepare(self, warehouse: Warehouse) -> PreparedStep:
        mapping, batch = self.mapping, self.arrivals
        if batch is None:
            return stage_batch(warehouse, self.landing, mapping, self._deliveries())
        prepared = PreparedStep.nothing(mapping.tables)
        if batch or not set(mapping.tables) <= set(warehouse.tables):
            options = {"one_extract": len(batch.extracts) == 1, "replay": self._replays}
            prepared = stage_batch(
                warehouse, self._parents, mapping, self._deliveries(), **options
            )
            prepared = prepared.marking(batch.intake.stage(warehouse))
        if self.newest != get_load_watermark(warehouse, mapping):
            prepared = prepared.marking(
                {_watermark_key(mapping): self.newest.isoformat()}
            )
        return prepared

    @property
    def _replays(self) -> bool:
        return self.arrivals is not None and self.arrivals.are_late

    @property
    def _parents(self) -> Landing:
        return self.landing if self.arrivals is None else self.arrivals.all

    def _deliveries(self) -> DataFrame:
        if self._replays:
            return get_deliveries_to_replay(self.mapping, self.arrivals)
        return self.mapping.deliveries(
            self.landing if self.arrivals is None else self.arrivals.new
        )
