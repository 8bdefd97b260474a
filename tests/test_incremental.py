"""Tests that an incremental refresh rebuilds exactly the fact asset-days a new extract affects."""

import shutil
from datetime import datetime
from decimal import Decimal

import pytest

from gridhouse.galaxy.facts import GENERATION
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.galaxy.readers import StoredGalaxy
from gridhouse.galaxy.staleness import find_stale_subset
from gridhouse.sources.landing import Landing
from gridhouse.sources.tables import GENERATION_READING, GRID_STATE, PLANT
from gridhouse.specifications import load_specification
from gridhouse.storage.warehouse import Warehouse
from gridhouse.vault import mappings
from gridhouse.vault.loader import load_vault
from tests.support import (
    DuckDbReference,
    computed_ahead,
    copy_warehouse,
    land,
    create_empty_landing_dir,
    noon,
    collect_rows,
)

MAPPINGS = [mappings.STATE, mappings.POWER_PLANT, mappings.GENERATION_READING]


def make_plant(plant_id, month, **overrides):
    defaults = {
        "plant_name": "Mill",
        "installed_capacity": Decimal(100),
        "status": "Active",
    }
    identity = {
        "plant_id": plant_id,
        "plant_code": f"P{plant_id}",
        "plant_type": "Hydro",
    }
    return {
        **identity,
        **defaults,
        "state_id": 1,
        "last_updated": datetime(2025, month, 1),
        **overrides,
    }


def make_reading(plant_id, month, output=50):
    timestamp = datetime(2025, month, 15)
    return {
        "plant_id": plant_id,
        "reading_timestamp": timestamp,
        "generation_output_mw": Decimal(output),
    }


FIRST_EXTRACT = {
    GRID_STATE: [
        {"state_id": n, "state_code": f"S{n}", "state_name": "State"} for n in (1, 2)
    ],
    PLANT: [make_plant(1, 1), make_plant(2, 1), make_plant(3, 1, state_id=99)],
    GENERATION_READING: [
        *(make_reading(1, month) for month in (3, 4, 5)),
        make_reading(2, 4),
        make_reading(3, 3),
    ],
}

# Each case is (source table, row in the second extract, affected months).
CASES = {
    "a correction": (GENERATION_READING, make_reading(1, 4, output=60), {4}),
    "a new capacity": (PLANT, make_plant(1, 5, installed_capacity=Decimal(200)), {5}),
    "a corrected capacity": (
        PLANT,
        make_plant(1, 1, installed_capacity=Decimal(200)),
        {3, 4, 5},
    ),
    "a move to another state": (PLANT, make_plant(2, 6, state_id=2), {4}),
    "a plant that gets a state": (PLANT, make_plant(3, 2), {3}),
    "a new name": (PLANT, make_plant(1, 4, plant_name="New Mill"), set()),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    def load_extract(warehouse, landing_dir, extract_number, extract):
        for table, rows in extract.items():
            land(
                landing_dir,
                table,
                ({**row, "extracted_at": noon(extract_number)} for row in rows),
                extract_number,
            )
        load_vault(Landing(spark, str(landing_dir)), warehouse, MAPPINGS)
        load_galaxy(warehouse, only=[GENERATION.name], incremental=True)
        return landing_dir

    base_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first")))
    base_landing_dir = load_extract(
        base_warehouse,
        create_empty_landing_dir(tmp_path_factory.mktemp("landing")),
        1,
        FIRST_EXTRACT,
    )

    def refresh(case):
        table, row, _ = CASES[case]
        case_dir = tmp_path_factory.mktemp("second")
        warehouse = copy_warehouse(base_warehouse, case_dir)
        landing_dir = shutil.copytree(base_landing_dir, case_dir / "landing")
        return (
            base_warehouse,
            warehouse,
            load_extract(warehouse, landing_dir, 2, {table: [row]}),
        )

    with computed_ahead(request, refresh) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES)
def test_only_affected_months_are_rebuilt(request, outcomes, case):
    before, after, landing_dir = outcomes[request.node.name].result()
    rebuilt_months = after.periods(GENERATION.name, changed_since=before)
    assert rebuilt_months == {202500 + month for month in CASES[case][2]}
    fact_df = GENERATION.readable_form(StoredGalaxy(after).fact(GENERATION))
    DuckDbReference(landing_dir).assert_states(
        load_specification(GENERATION.name), fact_df
    )


@pytest.mark.parametrize("case", ["a correction"])
def test_correction_rebuilds_and_writes_only_affected_asset_day(
    request, outcomes, case
):
    before, after, _ = outcomes[request.node.name].result()
    stale_subset = find_stale_subset(after, before, GENERATION)
    source_df = stale_subset.vault.series(GENERATION.feed, GENERATION.kinds)
    assert collect_rows(source_df, "generation_output_mw") == [(60,)]
    written_df = after.written_since(GENERATION.name, before)
    assert collect_rows(written_df, "sk_date", "last_change") == [(20250415, "updated")]
    assert before.folders("dim_power_plant") == after.folders("dim_power_plant")
    assert set(before.folders(GENERATION.name)) < set(after.folders(GENERATION.name))
