"""The task count of a streaming merge scales with the number of readings."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gridhouse.operators import sizing
from gridhouse.sources import tables
from gridhouse.streaming.queries import stream_measurement_vault
from tests.support import land, create_empty_landing_dir, noon


def test_large_batch_merge_is_split_across_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 300)
    landing_dir = create_empty_landing_dir(tmp_path / "in")
    extract_fields = {"extracted_at": noon(9)}
    assets = (
        {"substation_id": n, "substation_code": f"U{n}", **extract_fields}
        for n in range(100)
    )
    land(landing_dir, tables.SUBSTATION, assets, 1)
    meters = [
        {"asset_type": "substation", "asset_id": n, **extract_fields}
        for n in range(100)
    ]
    timestamps = [
        {"reading_timestamp": noon(2) + timedelta(minutes=n)} for n in range(20)
    ]
    land(
        landing_dir,
        tables.MEASUREMENT,
        (meter | ts for meter in meters for ts in timestamps),
        1,
    )

    assert (
        stream_measurement_vault(spark, str(landing_dir), warehouse=warehouse).count()
        == 2000
    )
    files = Path(warehouse.root.path, "sat_substation_measurement").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 600
