"""Tests for galaxy schema upserts: stable keys, superseded rows, constraints and reruns."""

from datetime import date
from itertools import product

import pytest

from gridhouse.galaxy import facts, generated, queries
from gridhouse.galaxy.dimensions import LOOKUP_DIMENSIONS
from gridhouse.galaxy.facts import ALL_FACTS
from gridhouse.galaxy.generated import CalendarBounds
from gridhouse.galaxy.tables import GalaxyTable
from gridhouse.galaxy.upkeep import archive_superseded, mark_holidays, upgrade_galaxy
from gridhouse.operators.constraints import ConstraintError
from gridhouse.sources.assets import ALL_KINDS
from tests.messy_grid import EXTRACTS
from tests.support import DuckDbReference, make_df, sort_rows, collect_rows

KEYED_TABLES = [
    *map(GalaxyTable.of_list, LOOKUP_DIMENSIONS),
    *map(GalaxyTable.of_assets, ALL_KINDS),
    *(GalaxyTable.of_fact(fact) for fact in ALL_FACTS if fact.row_key),
]


def get_table_name(table):
    return table.name


def rebuild_per_extract(landing_dir, columns, spec_name):
    """Return the expected rows of a full rebuild as of each extract."""
    return {
        extract: DuckDbReference(landing_dir, extract).select(columns, spec_name)
        for extract in EXTRACTS
    }


def test_time_of_day_labels_periods_shifts_and_peak_hours(spark):
    rows_by_time = {row[3]: row for row in collect_rows(generated.time_of_day(spark))}
    assert len(rows_by_time) == 1440
    assert rows_by_time["05:59"] == (359, 5, 59, "05:59", "Dawn", "Night", False, True)
    assert rows_by_time["06:00"][4:] == ("Morning", "Day Shift", False, True)
    assert rows_by_time["14:00"][4:] == ("Afternoon", "Evening", False, True)
    assert (
        rows_by_time["18:00"][4:]
        == rows_by_time["20:59"][4:]
        == ("Night", "Evening", True, False)
    )
    assert rows_by_time["22:00"][4:] == ("Night", "Night", False, True)


def test_junk_dimension_assigns_key_to_every_flag_combination(spark):
    combinations = enumerate(product(["Y", "N", "N/A"], repeat=3), start=1)
    assert collect_rows(generated.build_junk_dimension(spark)) == [
        (key, *flags) for key, flags in combinations
    ]


def test_calendar_bounds_reject_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        CalendarBounds(date(2026, 1, 2), date(2026, 1, 1))


def test_legacy_schema_is_migrated_once(spark, warehouse):
    legacy_df = make_df(spark, "capacity_factor_pct decimal(6,4)", [[None]])
    warehouse.write(facts.GENERATION.name, legacy_df)
    assert upgrade_galaxy(warehouse) == ["fact_energy_generation.capacity_factor_pct"]
    assert upgrade_galaxy(warehouse) == []
    assert warehouse.read(facts.GENERATION.name).dtypes == [
        ("capacity_factor_pct", "decimal(7,4)")
    ]


@pytest.mark.answer_of("dimension_stable_keys", "messy_dir")
def test_versions_get_surrogate_keys_in_first_load_order(messy_dir, answer):
    first_loaded, expected = {}, []
    versions = rebuild_per_extract(
        messy_dir, "asset_type, asset_code, start_date", "version_periods"
    )
    for extract, rows in versions.items():
        first_loaded = dict.fromkeys(rows, extract) | first_loaded
        expected += [
            (extract, *version, loaded_at)
            for version, loaded_at in first_loaded.items()
        ]

    actual = collect_rows(answer)
    assert [row[:5] for row in actual] == sort_rows(expected)
    keys = sorted({(row[1], row[5], row[4], row[2], row[3]) for row in actual})
    assert len(keys) == len({key[:2] for key in keys}) == len(first_loaded)
    assert keys == sorted(keys, key=lambda key: (key[0], key[2]))


@pytest.mark.answer_of("monitoring_fact_upsert", "messy_dir")
def test_monitoring_upsert_reports_change_type_per_row(messy_dir, answer):
    *_, old_rows, new_rows = (
        {row[:5]: row for row in rows}
        for rows in rebuild_per_extract(messy_dir, "*", facts.MONITORING.name).values()
    )

    def get_change_type(key):
        if key in old_rows and key in new_rows:
            return "unchanged" if old_rows[key] == new_rows[key] else "updated"
        return "kept" if key in old_rows else "inserted"

    expected = sort_rows(
        (*row, get_change_type(key)) for key, row in (old_rows | new_rows).items()
    )
    assert {row[-1] for row in expected} == {"unchanged", "updated", "kept", "inserted"}
    assert collect_rows(answer) == expected


@pytest.mark.answer_of("fact_superseded_rows", "messy_dir")
def test_rows_missing_from_latest_build_are_superseded(messy_dir, answer):
    columns = "sk_date, asset_type, asset_code, version_start"
    rows_by_extract = rebuild_per_extract(messy_dir, columns, facts.ASSET_STATUS.name)
    last_loaded = {
        row: extract for extract, rows in rows_by_extract.items() for row in rows
    }
    current_versions = {row[:3]: row[3] for row in rows_by_extract[EXTRACTS[-1]]}
    expected = [
        (*row, loaded_at, current_versions.get(row[:3]))
        for row, loaded_at in last_loaded.items()
        if loaded_at != EXTRACTS[-1]
    ]
    actual = collect_rows(answer)
    assert actual and actual == sort_rows(expected)


def test_single_fact_load_writes_date_and_time_dimensions(spark, messy_dir, warehouse):
    queries.fact_grid_occurrence(spark, messy_dir, warehouse=warehouse)
    fact_df = warehouse.read(facts.OCCURRENCES.name)
    for dimension, join_key in (
        ("dim_date", "sk_date"),
        ("dim_time_of_day", "sk_time_of_day"),
    ):
        assert fact_df.join(warehouse.read(dimension), join_key, "left_anti").isEmpty()
