"""Tests for the CLI entry points and their exit codes."""

from pathlib import Path

import pytest

from gridhouse.cli import main
from gridhouse.plans.audit import AuditTable
from gridhouse.sources import tables
from gridhouse.streaming.monitors import HOURLY_LOAD
from gridhouse.vault import mappings
from gridhouse.vault.loader import get_load_watermark
from tests.support import create_empty_landing_dir, collect_rows

# The commands reuse the test Spark session instead of starting their own.
pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_invalid_calendar_bounds_fail_fast(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "galaxy",
            "--warehouse",
            tmp_path,
            "--start-date=2030-01-01",
            "--end-date=2029-01-01",
        )
    assert exc_info.value.code == 2 and "after its end" in capsys.readouterr().err


def test_failed_vault_step_skips_galaxy_and_exits_with_1(messy_dir, warehouse):
    # Create a file at the table's directory path to make the write fail.
    Path(warehouse.root.path).mkdir()
    Path(warehouse.root.path, "hub_maintenance_type").touch()
    assert (
        run("refresh", "--landing", messy_dir, "--warehouse", warehouse.root.path) == 1
    )
    assert collect_rows(
        AuditTable(warehouse).read(), "stage", "step_order", "status"
    ) == [
        ("vault", 10, "SUCCESS"),
        ("vault", 20, "SUCCESS"),
        ("vault", 30, "FAILED"),
    ]


def test_galaxy_load_fails_without_vault(warehouse):
    assert run("galaxy", "--warehouse", warehouse.root.path) == 1
    assert collect_rows(AuditTable(warehouse).read(), "step", "status") == [
        ("dim_date", "FAILED")
    ]


def test_refresh_with_empty_sources_creates_all_tables(tmp_path, warehouse):
    landing_dir = create_empty_landing_dir(tmp_path / "landing")
    assert len(list(landing_dir.iterdir())) == len(tables.ALL_TABLES)
    assert (
        run("refresh", "--landing", landing_dir, "--warehouse", warehouse.root.path)
        == 0
    )
    warehouse.catch_up()
    prefixes = ("hub_", "link_", "sat_", "dim_", "fact_")
    assert sum(table.startswith(prefixes) for table in warehouse.tables) == 34 + 15


def test_load_into_warehouse_is_idempotent(messy_dir, warehouse):
    path_args = ["--landing", messy_dir, "--into", warehouse.root.path]
    versions = []
    for _ in range(2):
        assert run("query", "vault_hubs", *path_args) == 0
        warehouse.catch_up()
        versions.append(warehouse.version)
    assert "hub_work_order" in warehouse.tables and versions[0] == versions[1]
    assert get_load_watermark(warehouse, mappings.WORK_ORDER) is None


def test_read_only_query_rejects_target_warehouse(messy_dir, tmp_path):
    assert run("query", "reading_gaps", "--landing", messy_dir, "--into", tmp_path) == 1


def test_stream_restart_without_new_data_is_noop(messy_dir, warehouse):
    path_args = ["--landing", messy_dir, "--warehouse", warehouse.root.path]
    for _ in range(2):
        assert run("stream", "hourly_load", *path_args, "--daily") == 0
    warehouse.catch_up()
    assert warehouse.version == 1 and 20260107 in warehouse.periods(HOURLY_LOAD)
