"""Test that an incremental refresh appends new days to a fact without joining to existing rows."""

from datetime import datetime, timedelta
from decimal import Decimal

from gridhouse.galaxy.facts import GENERATION
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.galaxy.readers import StoredGalaxy
from gridhouse.operators import sizing
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing
from gridhouse.specifications import load_specification
from gridhouse.vault import mappings
from gridhouse.vault.loader import load_vault
from tests.support import (
    DuckDbReference,
    land,
    create_empty_landing_dir,
    noon,
    collect_stage_metrics,
)

MAPPINGS = [mappings.STATE, mappings.POWER_PLANT, mappings.GENERATION_READING]


def test_new_days_are_shuffled_once(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_BATCH_ROWS", 100)
    landing_dir = create_empty_landing_dir(tmp_path / "in")
    start = datetime(2025, 3, 30)
    defaults = {
        "state_id": 1,
        "last_updated": start,
        "extracted_at": noon(1),
        "status": "Active",
    }
    plant = {"plant_id": 1, "plant_code": "P", "installed_capacity": Decimal(100)}
    land(
        landing_dir,
        tables.GRID_STATE,
        [{"state_code": "S", "state_name": "State", **defaults}],
        1,
    )
    land(
        landing_dir,
        tables.PLANT,
        [{"plant_name": "Mill", "plant_type": "Hydro", **plant, **defaults}],
        1,
    )

    def refresh_fact():
        load_galaxy(warehouse, only=[GENERATION.name], incremental=True)

    with_late_and_corrected = [3, 20, *range(1440, 4320)]
    for extract, minutes in enumerate(
        [range(10), with_late_and_corrected, range(4320, 7200)], 1
    ):
        base_row = {
            **plant,
            "generation_output_mw": Decimal(extract),
            "extracted_at": noon(extract),
        }
        readings = (
            {**base_row, "reading_timestamp": start + timedelta(minutes=n)}
            for n in minutes
        )
        land(landing_dir, tables.GENERATION_READING, readings, extract)
        load_vault(Landing(spark, str(landing_dir)), warehouse, MAPPINGS)
        shuffled_rows = sum(
            collect_stage_metrics(spark, refresh_fact, "shuffleWriteRecords")
        )
        assert extract == 1 or shuffled_rows < 3 * len(minutes)

    fact_df = GENERATION.readable_form(StoredGalaxy(warehouse).fact(GENERATION))
    DuckDbReference(landing_dir).assert_states(
        load_specification(GENERATION.name), fact_df
    )
