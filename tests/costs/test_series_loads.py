"""A time-series load shuffles each reading only once."""

from datetime import timedelta
from decimal import Decimal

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


def test_initial_load_shuffles_each_reading_once(spark_at_scale, tmp_path):
    landing_dir = create_empty_landing_dir(tmp_path / "in")
    substation = {"substation_id": 1, "substation_code": "U", "extracted_at": noon(1)}
    land(landing_dir, tables.SUBSTATION, [substation], 1)
    meter = {"asset_type": "substation", "asset_id": 1}
    for extract_day, row_count, load_mw in ((10, 5000, 1), (11, 20, 2), (12, 10, 2)):
        base_reading = {
            **meter,
            "system_load_mw": Decimal(load_mw),
            "extracted_at": noon(extract_day),
        }
        timestamps = (noon(2) + timedelta(minutes=n) for n in range(row_count))
        readings = ({**base_reading, "reading_timestamp": ts} for ts in timestamps)
        land(landing_dir, tables.MEASUREMENT, readings, extract_day)
    warehouse = Warehouse(spark_at_scale, str(tmp_path / "out"))

    def load_and_count():
        load_vault(Landing(spark_at_scale, str(landing_dir)), warehouse, [MEASUREMENT])
        stored_df = warehouse.read("sat_substation_measurement")
        return stored_df.groupBy("system_load_mw", "load_date").count()

    actual, shuffled_rows = collect_with_shuffle_count(spark_at_scale, load_and_count)
    assert actual == [(1, noon(10), 4980), (2, noon(11), 20)]
    assert shuffled_rows < 5500
