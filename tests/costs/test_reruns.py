"""A rerun compares the full fact table but joins and rewrites only changed monthly partitions."""

from datetime import datetime
from decimal import Decimal

from gridhouse.galaxy.facts import GENERATION
from gridhouse.galaxy.loader import load_galaxy
from gridhouse.galaxy.tables import FACT_DAY
from gridhouse.operators import sizing
from gridhouse.operators.merge import compare_partition_checksums
from gridhouse.operators.relational import with_columns
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing
from gridhouse.vault import mappings
from gridhouse.vault.loader import load_vault
from tests.support import land, create_empty_landing_dir, noon, collect_rows

MAPPINGS = [mappings.STATE, mappings.POWER_PLANT, mappings.GENERATION_READING]


def test_partition_checksums_reflect_values_null_positions_and_duplicates(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "month int, a int, b int")

    stored_df = make_df(
        (1, 1, None), (1, 2, 2), (2, 1, None), (3, 1, 1), (4, 1, 1), (5, 1, 1)
    )
    incoming_df = make_df(
        (1, 2, 2),
        (1, 1, None),
        (2, None, 1),
        (3, 1, 1),
        (3, 1, 1),
        (5, 1, 2),
        (6, 1, 1),
    )
    changed_partitions = [
        (month, row_count, True)
        for month, row_count in {2: 1, 3: 2, 4: 0, 5: 1, 6: 1}.items()
    ]
    assert collect_rows(
        compare_partition_checksums(stored_df, incoming_df, "month")
    ) == [(1, 2, False), *changed_partitions]


def test_rerun_rewrites_only_changed_partition_and_counts_all_rows(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = create_empty_landing_dir(tmp_path / "in")
    start = datetime(2025, 3, 1)
    table_name = GENERATION.name
    initial_fields = {
        "state_id": 1,
        "last_updated": start,
        "extracted_at": noon(1),
        "status": "Active",
    }
    plant = {"plant_id": 1, "plant_code": "P", "installed_capacity": Decimal(100)}
    base_reading = {
        **plant,
        "generation_output_mw": Decimal(1),
        "extracted_at": noon(1),
    }
    timestamps = [
        datetime(2025, month, 2, 0, minute) for month in (3, 4) for minute in range(3)
    ]
    land(
        landing_dir,
        tables.GRID_STATE,
        [{"state_code": "S", "state_name": "State", **initial_fields}],
        1,
    )
    land(
        landing_dir,
        tables.PLANT,
        [{"plant_name": "Mill", "plant_type": "Hydro", **plant, **initial_fields}],
        1,
    )
    land(
        landing_dir,
        tables.GENERATION_READING,
        [{**base_reading, "reading_timestamp": ts} for ts in timestamps],
        1,
    )
    load_vault(Landing(warehouse.spark, str(landing_dir)), warehouse, MAPPINGS)
    load_galaxy(warehouse, only=[table_name])
    expected = collect_rows(warehouse.read(table_name).drop("last_change"))

    wrong_time_key_expr = (
        "if(sk_date = 20250402 AND sk_time_of_day = 1, 9, sk_time_of_day)"
    )
    corrupted_df = with_columns(
        warehouse.read(table_name), sk_time_of_day=wrong_time_key_expr
    )
    warehouse.write(table_name, corrupted_df, dated_by=FACT_DAY)
    monkeypatch.setattr(sizing, "SMALL_BATCH_ROWS", 0)

    for rewritten_partitions in ({202504}, set()):
        snapshot = warehouse.snapshot()
        load_galaxy(warehouse, only=[table_name])
        stored_df = warehouse.read(table_name).drop("last_change")
        assert (
            warehouse.periods(table_name, changed_since=snapshot)
            == rewritten_partitions
        )
        assert collect_rows(stored_df.filter("superseded_after IS NULL")) == expected
        assert collect_rows(
            stored_df.filter("superseded_after IS NOT NULL"), "sk_time_of_day"
        ) == [(9,)]
    assert (
        collect_rows(
            warehouse.audit_rows().filter(f"step = '{table_name}'"), "rows_processed"
        )
        == [(6,)] * 3
    )

    # An incremental refresh of some days must not be treated as a full rebuild.
    capacity_update = {
        "installed_capacity": Decimal(200),
        "last_updated": datetime(2025, 4, 1),
    }
    updated_plant = {
        **plant,
        **initial_fields,
        **capacity_update,
        "extracted_at": noon(2),
    }
    land(
        landing_dir,
        tables.PLANT,
        [{"plant_name": "Mill", "plant_type": "Hydro", **updated_plant}],
        2,
    )
    load_vault(Landing(warehouse.spark, str(landing_dir)), warehouse, MAPPINGS[:2])
    load_galaxy(warehouse, only=[table_name], incremental=True)
    current_df = warehouse.read(table_name).filter("superseded_after IS NULL")
    assert collect_rows(current_df, "capacity_factor_pct") == [(0.5,)] * 3 + [(1,)] * 3
