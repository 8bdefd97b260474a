"""The audit table: one row for every run of a step, in either stage."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from gridhouse.operators.relational import latest_per_key
from gridhouse.storage.audit_log import AUDIT_TABLE
from gridhouse.storage.warehouse import Warehouse

MAX_ERROR_MESSAGE_LENGTH = 4000


@dataclass(frozen=True)
class AuditRow:
    """Audit record for one step run. `extracted_at` is the latest extract that the run covered."""

    run_no: int
    stage: str
    step: str
    step_order: int
    source: str
    targets: Sequence[str]
    extracted_at: datetime | None
    started_at: datetime
    ended_at: datetime
    rows_processed: int = 0
    changes: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    error_message: str | None = None

    def record(self) -> dict[str, object]:
        """Return the row in its storage format, as a JSON-serializable dict."""
        failed = self.error_message is not None
        timestamps = {
            k: v.isoformat() for k, v in vars(self).items() if isinstance(v, datetime)
        }
        return {
            **asdict(self),
            **timestamps,
            "execution_seconds": round(
                (self.ended_at - self.started_at).total_seconds(), 3
            ),
            "status": "FAILED" if failed else "SUCCESS",
            "error_message": (
                self.error_message[:MAX_ERROR_MESSAGE_LENGTH] if failed else None
            ),
            "changes": [
                {"table_name": name, **counts} for name, counts in self.changes.items()
            ],
        }


class AuditTable:
    """The append-only table of all audit rows."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._folder = warehouse.root.child(AUDIT_TABLE)

    def last_run_no(self, stage: str) -> int:
        """Return the stage's latest run number, or 0 if it has never run."""
        return max(map(int, self._folder.child(stage).names()), default=0)

    def begin_run(self, stage: str) -> int:
        """Reserve and return the stage's next run number."""
        run_no = self.last_run_no(stage) + 1
        self._folder.child(f"{stage}/{run_no:09d}").create("_begun", "")
        return run_no

    def append(self, row: AuditRow) -> None:
        """Append the audit row for a step that publishes nothing."""
        self._folder.child(f"{row.stage}/{row.run_no:09d}").create(
            f"{row.step_order:06d}.json", json.dumps({"audit": row.record()})
        )

    def read(self) -> DataFrame:
        """Return all audit rows."""
        return self._warehouse.audit_rows()

    def latest_runs(self) -> DataFrame:
        """Return the latest audit row for each stage and step."""
        return latest_per_key(self.read(), ["stage", "step"], ["run_no"])

    def table_changes(self, stage: str) -> DataFrame:
        """Return a stage's change counts, one row per successful run and target table."""
        stage_df = self.read().filter(f"stage = '{stage}'")
        return stage_df.selectExpr("run_no", "extracted_at", "inline(changes)")
