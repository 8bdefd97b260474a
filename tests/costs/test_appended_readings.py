"""Test that only a large extract's late rows and corrections are merged with existing readings."""

from datetime import timedelta
from decimal import Decimal

import pytest

from gridhouse.operators import sizing
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault.loader import load_vault
from gridhouse.vault.mappings import MEASUREMENT
from tests.support import (
    land,
    create_empty_landing_dir,
    noon,
    collect_with_shuffle_count,
)


@pytest.mark.parametrize("ids", [[1], [1, 2]], ids=["one id", "two ids with one code"])
def test_newer_readings_are_appended(spark_at_scale, tmp_path, monkeypatch, ids):
    monkeypatch.setattr(sizing, "SMALL_BATCH_ROWS", 100)
    landing_dir = create_empty_landing_dir(tmp_path / "in")
    substation = {"substation_code": "U", "extracted_at": noon(1)}
    land(
        landing_dir,
        tables.SUBSTATION,
        ({**substation, "substation_id": n} for n in ids),
        1,
    )
    warehouse = Warehouse(spark_at_scale, str(tmp_path / "out"))

    def load_extract(extract, load_mw_by_minute):
        base_row = {"asset_type": "substation", "extracted_at": noon(extract)}
        readings = [
            {
                "reading_timestamp": noon(2) + timedelta(minutes=n),
                "system_load_mw": Decimal(value),
            }
            for n, value in load_mw_by_minute.items()
        ]
        rows = (
            {**base_row, **reading, "asset_id": n} for reading in readings for n in ids
        )
        land(landing_dir, tables.MEASUREMENT, rows, extract)
        load_vault(Landing(spark_at_scale, str(landing_dir)), warehouse, [MEASUREMENT])
        satellite_df = warehouse.read("sat_substation_measurement")
        return satellite_df.groupBy("system_load_mw", "load_date").count()

    load_extract(10, dict.fromkeys(range(1, 3001), 1))
    late = {0: 2}
    unchanged = {5: 1}
    corrected = {7: 3, 3000: 3}
    second_batch = late | unchanged | corrected | dict.fromkeys(range(3001, 6001), 4)
    actual, shuffled_rows = collect_with_shuffle_count(
        spark_at_scale, lambda: load_extract(11, second_batch)
    )
    assert actual == [
        (1, noon(10), 2998),
        (2, noon(11), 1),
        (3, noon(11), 2),
        (4, noon(11), 3000),
    ]
    assert shuffled_rows < 3500 or len(ids) > 1
