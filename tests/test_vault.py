"""Tests for incremental and single-pass vault loads, reruns and failure recovery."""

from collections import Counter
from itertools import pairwise

import pytest

from gridhouse.operators.constraints import ConstraintError
from gridhouse.plans.audit import AuditTable
from gridhouse.sources import tables
from gridhouse.sources.landing import Landing
from gridhouse.vault import mappings
from gridhouse.vault.customers import CUSTOMER
from gridhouse.vault.loader import load_vault, get_load_watermark
from gridhouse.vault.mappings import ALL_MAPPINGS
from gridhouse.vault.repair import repair_history
from tests.messy_grid import EXTRACTS
from tests.support import (
    DuckDbReference,
    day,
    make_df,
    sort_rows,
    land,
    noon,
    collect_rows,
)

TABLES = [table for mapping in ALL_MAPPINGS for table in mapping.tables]
COUNT_COLUMNS = ("inserted", "closed", "updated")


@pytest.fixture(scope="module")
def changes(messy_dir):
    """Count changes by extract, table and change type by diffing consecutive vault snapshots."""

    def get_vault_snapshot(extract):
        rows = DuckDbReference(messy_dir, extract).select("*", "vault_rows")
        return {
            (table, row_id): (content, is_open)
            for table, row_id, content, is_open in rows
        }

    counts = Counter()
    for extract, (before, after) in zip(
        EXTRACTS, pairwise([{}, *map(get_vault_snapshot, EXTRACTS)])
    ):
        for key, (content, is_open) in after.items():
            if key not in before:
                counts[extract, key[0], "inserted"] += 1
            elif before[key][1] and not is_open:
                counts[extract, key[0], "closed"] += 1
            elif before[key][0] != content:
                counts[extract, key[0], "updated"] += 1
    return counts


@pytest.mark.answer_of("vault_change_counts", "messy_dir")
def test_change_counts_match_snapshot_diff(changes, answer):
    def build_expected_row(extract, table):
        counts = [changes[extract, table, change_type] for change_type in COUNT_COLUMNS]
        return extract, table, *counts, sum(counts)

    assert {change_type for _, _, change_type in changes} == set(COUNT_COLUMNS)
    assert collect_rows(answer) == sort_rows(
        build_expected_row(extract, table) for extract in EXTRACTS for table in TABLES
    )


def test_strict_mode_fails_on_backdated_change_before_any_write(
    spark, messy_dir, warehouse
):
    landing = Landing(spark, messy_dir)
    steps = [mappings.STATE, mappings.WORK_ORDER]
    with pytest.raises(ConstraintError, match="no backdated change"):
        load_vault(landing, warehouse, steps, strict=True)
    assert warehouse.root.names() == []
    load_vault(landing.until(EXTRACTS[0]), warehouse, steps, strict=True)
    assert "sat_work_order_detail" in warehouse.tables


def test_snapshot_source_does_not_affect_watermarks_of_other_steps(
    spark, messy_dir, warehouse
):
    for extract in EXTRACTS[:2]:
        load_vault(
            Landing(spark, messy_dir).until(extract),
            warehouse,
            [mappings.STATE, CUSTOMER],
        )
        assert get_load_watermark(warehouse, mappings.STATE) == extract
    customer_runs_df = AuditTable(warehouse).read().filter("step = 'customer'")
    assert collect_rows(customer_runs_df, "run_no", "rows_processed") == [
        (1, 6),
        (2, 0),
    ]


def test_early_arriving_readings_are_deferred_and_rewrite_only_their_partition(
    spark, tmp_path, warehouse
):
    def make_reading(plant_id, month):
        timestamp = noon(1).replace(year=2025, month=month)
        return {
            "plant_id": plant_id,
            "reading_timestamp": timestamp,
            "extracted_at": noon(1),
        }

    plants = [
        {"plant_id": n, "plant_code": f"P{n}", "extracted_at": noon(n)} for n in (1, 2)
    ]
    land(tmp_path, tables.PLANT, plants)
    land(
        tmp_path,
        tables.GENERATION_READING,
        [make_reading(1, 11), make_reading(1, 12), make_reading(2, 12)] * 2,
    )
    landing = Landing(spark, str(tmp_path))
    step = mappings.GENERATION_READING

    load_vault(landing.until(noon(1)), warehouse, [step])
    before = warehouse.snapshot()
    assert collect_rows(warehouse.read(step.waiting_table), "plant_id") == [(2,)]

    load_vault(landing, warehouse, [step])
    assert warehouse.read(step.waiting_table).isEmpty()
    assert warehouse.periods("sat_gen_reading", changed_since=before) == {202512}
    readings_df = warehouse.read("sat_gen_reading")
    assert collect_rows(readings_df, "year_month", "load_date", "record_source") == [
        (202511, noon(1), "OLTP"),
        (202512, noon(1), "OLTP"),
        (202512, noon(2), "OLTP"),
    ]


def test_history_repair_is_idempotent_and_archives_removed_versions(spark, warehouse):
    ddl = "id int, extracted_at timestamp_ntz, start_date date, end_date date, value string"
    versions = [(1, noon(1), day(1), day(5), "a"), (1, noon(2), day(5), None, "b")]
    versions += [(1, noon(3), day(5), None, "c"), (1, noon(4), day(3), None, "d")]
    warehouse.write("history", make_df(spark, ddl, versions))

    actions = collect_rows(
        repair_history(warehouse, "history", ["id"]), "value", "action"
    )
    assert dict(actions) == {
        "a": "shortened",
        "b": "removed",
        "c": "kept",
        "d": "closed",
    }
    end_dates = collect_rows(warehouse.read("history"), "value", "end_date")
    assert end_dates == [("a", day(3)), ("c", None), ("d", day(5))]
    assert collect_rows(warehouse.read("removed_history"), "value") == [("b",)]
    repair_history(warehouse, "history", ["id"])
    assert warehouse.version == 2
