"""Run load steps, publishing each atomically and in order, together with its audit row."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Protocol
from uuid import uuid4

from pyspark import SparkContext

from gridhouse.operators.merge import CHANGES
from gridhouse.operators.scratch import short_lived_shuffles
from gridhouse.plans.audit import AuditRow, AuditTable
from gridhouse.session import MAX_CONCURRENT_JOBS, submit
from gridhouse.sources.landing import utc_now
from gridhouse.storage.manifest import Watermarks, StagedChange
from gridhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_VALID_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")

_awaited: ContextVar[str | None] = ContextVar("awaited", default=None)


class PlanError(ValueError):
    """Raised when step declarations are incomplete or conflict with each other."""


class StepFailed(RuntimeError):
    """Raised when a step fails. Earlier steps stay published; this and later ones do not apply."""


class Declared(Protocol):
    """The required attributes of a step declaration."""

    name: str
    order: int
    source: object
    tables: Sequence[str]


@dataclass(frozen=True)
class PreparedStep:
    """A step's staged output, ready to publish. `changes` counts rows per table and change type."""

    staged: Sequence[StagedChange]
    changes: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    rows_processed: int = 0
    marks: Watermarks = field(default_factory=dict)

    def marking(self, watermarks: Watermarks) -> PreparedStep:
        """Return a copy with additional watermarks to publish."""
        return replace(self, marks={**self.marks, **watermarks})

    @classmethod
    def nothing(cls, tables: Sequence[str]) -> PreparedStep:
        """Return a no-op result for a step whose tables are already up to date."""
        return cls([], {table: dict.fromkeys(CHANGES, 0) for table in tables})

    @classmethod
    def together(cls, parts: Sequence[PreparedStep]) -> PreparedStep:
        """Combine the results for several tables into one."""
        return cls(
            [staged for part in parts for staged in part.staged],
            {table: counts for part in parts for table, counts in part.changes.items()},
            sum(part.rows_processed for part in parts),
            {name: value for part in parts for name, value in part.marks.items()},
        )


@dataclass(frozen=True)
class Step:
    """One unit of work in a load.

    `prepare` stages its `tables` from a snapshot in which its dependencies (`needs`) are current.
    """

    name: str
    order: int
    source: str
    tables: Sequence[str]
    prepare: Callable[[Warehouse], PreparedStep]
    needs: Sequence[str] = ()


def validate_steps(steps: Sequence[Declared]) -> None:
    """Reject incomplete steps, names unsafe for paths, and duplicate names, orders or tables."""
    if not steps:
        raise PlanError("There is no step to run")
    for step in steps:
        if not (step.name and step.source and step.tables) or step.order is None:
            raise PlanError(
                f"Step {step.name!r} needs a name, an order, a source and targets"
            )
        for name in (step.name, *step.tables):
            if not _VALID_NAME_PATTERN.fullmatch(name):
                raise PlanError(f"{name!r} is not a plain lower-case name")
    identifier_counts = Counter(
        identifier
        for step in steps
        for identifier in (f"name {step.name}", f"order {step.order}", *step.tables)
    )
    if duplicates := [
        identifier for identifier, count in identifier_counts.items() if count > 1
    ]:
        raise PlanError(f"Declared more than once: {', '.join(duplicates)}")


@contextmanager
def awaiting(name: str) -> Iterator[None]:
    """Within this block, delay later steps until the named step or table is published.

    When a load is expected to stop at that point, this avoids staging data that would be discarded.
    """
    token = _awaited.set(name)
    try:
        yield
    finally:
        _awaited.reset(token)


def run_steps(
    warehouse: Warehouse,
    stage: str,
    steps: Sequence[Step],
    extracted_at: datetime | None,
) -> None:
    """Run the steps in order, raising `StepFailed` on the first failure.

    Steps are published sequentially. Steps that do not depend on earlier unpublished steps stage
    their files concurrently, so that small steps do not leave the cluster idle. A failure cancels
    the jobs of all later steps.
    """
    validate_steps(steps)
    audit = AuditTable(warehouse)
    run_no = audit.begin_run(stage)
    sc = warehouse.spark.sparkContext
    job_tag = f"{stage}-{uuid4().hex}"
    remaining = sorted(steps, key=lambda step: step.order)
    futures: dict[str, Future[PreparedStep]] = {}
    timings: dict[str, tuple[datetime, datetime]] = {}

    def prepare_step(step: Step) -> PreparedStep:
        started_at = utc_now()
        sc.addJobTag(job_tag)
        try:
            return step.prepare(warehouse.snapshot())
        finally:
            timings[step.name] = (started_at, utc_now())

    def build_row(step: Step, **outcome: object) -> AuditRow:
        metadata = (
            run_no,
            stage,
            step.name,
            step.order,
            step.source,
            step.tables,
            extracted_at,
        )
        return AuditRow(*metadata, *timings[step.name], **outcome)

    with short_lived_shuffles(warehouse.spark), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        while remaining:
            unpublished = {table for step in remaining for table in step.tables}
            for step in remaining:
                is_ready = step is remaining[0] or unpublished.isdisjoint(step.needs)
                if is_ready and step.name not in futures:
                    futures[step.name] = submit(
                        pool, warehouse.spark, partial(prepare_step, step)
                    )
                if _awaited.get() in (step.name, *step.tables):
                    break
            step = remaining.pop(0)
            try:
                result = futures[step.name].result()
                row = build_row(
                    step, rows_processed=result.rows_processed, changes=result.changes
                )
                if result.staged or result.marks:
                    warehouse.publish(result.staged, result.marks, row.record())
                else:
                    audit.append(row)
            except Exception as error:
                audit.append(
                    build_row(step, error_message=f"{type(error).__name__}: {error}")
                )
                _cancel_jobs(sc, job_tag, futures.values())
                raise StepFailed(
                    f"The {stage} load stopped at step {step.name}"
                ) from error
            log.info(
                "%s step %s processed %d rows", stage, step.name, result.rows_processed
            )


def _cancel_jobs(sc: SparkContext, job_tag: str, futures: Collection[Future]) -> None:
    """Cancel tagged jobs until all futures finish, since a step between jobs may submit another."""
    running = [future for future in futures if not future.cancel()]
    while wait(running, timeout=0.1).not_done:
        sc.cancelJobsWithTag(job_tag)
