"""Reconciliation scales its task count with the row count, keeping task size bounded."""

from gridhouse.galaxy.readers import LiveGalaxy
from gridhouse.operators import sizing
from gridhouse.quality.reconciliation import reconcile
from gridhouse.sources.landing import Landing
from gridhouse.sources.tables import ASSET_STATUS
from tests.support import (
    day,
    land,
    create_empty_landing_dir,
    noon,
    collect_rows,
    collect_stage_metrics,
)


def test_rows_are_grouped_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    landing_dir = create_empty_landing_dir(tmp_path)
    snapshot = {"asset_type": "plant", "snapshot_date": day(1), "extracted_at": noon(2)}
    land(
        landing_dir,
        ASSET_STATUS,
        ({**snapshot, "asset_id": n // 2} for n in range(400)),
        1,
    )
    landing = Landing(spark, str(landing_dir))

    def run_reconciliation():
        counts_df = reconcile(landing, LiveGalaxy.over(spark, str(landing_dir)))
        assert collect_rows(counts_df, "delivered", "repeated", "unresolved") == [
            (400, 200, 200)
        ]

    assert max(collect_stage_metrics(spark, run_reconciliation, "numTasks")) >= 20
