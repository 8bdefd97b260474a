"""Tests for publishing, partitioning, schema evolution, table maintenance and scratch tables."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridhouse.files import HadoopDirectory
from gridhouse.operators.scratch import intermediates, materialize, get_scratch_root
from gridhouse.storage.manifest import StorageError
from gridhouse.storage.migrations import add_column, widen_decimal
from gridhouse.storage.upkeep import compact, find_unreferenced_folders
from gridhouse.storage.warehouse import Warehouse
from tests.support import make_df, collect_rows, shuffle_keys

DECEMBER = date(2025, 12, 31)
JANUARY = date(2026, 1, 1)


def make_dated_df(spark, *rows):
    return make_df(spark, "day date, value int", rows)


def test_staged_tables_become_visible_atomically_on_publish(spark, warehouse):
    staged = [warehouse.stage(name, spark.range(2)) for name in ("first", "second")]
    assert Warehouse(spark, warehouse.root.path).tables == []
    warehouse.publish(staged, {"progress": 7})
    reopened = Warehouse(spark, warehouse.root.path)
    assert (reopened.tables, reopened.mark("progress")) == (["first", "second"], 7)


def test_readers_have_snapshot_isolation(spark, warehouse):
    original_df = warehouse.write("numbers", spark.range(1))
    warehouse.write("numbers", spark.range(5, 6))
    assert (
        collect_rows(original_df)
        == collect_rows(warehouse.snapshot(1).read("numbers"))
        == [(0,)]
    )
    assert collect_rows(warehouse.read("numbers")) == [(5,)]


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    other_writer, conflicting_writer = (
        Warehouse(spark, warehouse.root.path) for _ in range(2)
    )
    warehouse.write("mine", spark.range(1))
    other_writer.write("theirs", spark.range(1))
    with pytest.raises(StorageError, match="Another job has changed mine"):
        conflicting_writer.write_together(
            {"extra": spark.range(1), "mine": spark.range(9)}
        )
    warehouse.catch_up()
    assert warehouse.tables == ["mine", "theirs"] and collect_rows(
        warehouse.read("mine")
    ) == [(0,)]


@pytest.mark.parametrize(("daily", "period"), [(False, 202601), (True, 20260101)])
def test_only_specified_partitions_are_overwritten(spark, tmp_path, daily, period):
    warehouse = Warehouse(spark, str(tmp_path), daily=daily)
    warehouse.write(
        "series", make_dated_df(spark, (DECEMBER, 1), (JANUARY, 2)), dated_by="day"
    )
    before = warehouse.snapshot()
    update_df = make_dated_df(spark, (JANUARY, 3))
    periods = warehouse.periods_of(update_df, "day")
    warehouse.publish(
        [warehouse.stage("series", update_df, dated_by="day", periods=periods)]
    )
    assert set(periods) == warehouse.periods("series", changed_since=before) == {period}
    assert collect_rows(warehouse.read("series"), "year_month", "value") == [
        (202512, 1),
        (202601, 3),
    ]


def test_empty_partitioned_table_preserves_columns(spark, warehouse):
    stored_df = warehouse.write("series", make_dated_df(spark), dated_by="day")
    assert stored_df.columns == ["day", "value", "year_month"] and stored_df.isEmpty()
    assert warehouse.stored("series") is None


def test_decimal_column_is_widened_without_rewriting_files(spark, warehouse):
    warehouse.write(
        "shares", make_df(spark, "share decimal(6,4)", [[Decimal("99.5")], [None]])
    )
    old_folders = warehouse.folders("shares")
    wider_df = make_df(spark, "share decimal(7,4)", [[Decimal("100")]])
    with pytest.raises(StorageError, match="Upgrade shares first"):
        warehouse.stage("shares", wider_df, append=True)

    assert [widen_decimal(warehouse, "shares", "share", 7) for _ in range(2)] == [
        True,
        False,
    ]
    assert warehouse.folders("shares") == old_folders
    warehouse.publish([warehouse.stage("shares", wider_df, append=True)])
    assert collect_rows(warehouse.read("shares")) == [
        (None,),
        (Decimal("99.5"),),
        (Decimal("100"),),
    ]


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    warehouse.write("numbers", spark.range(1))
    assert [add_column(warehouse, "numbers", "note", "string") for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_rows(warehouse.read("numbers")) == [(0, None)]


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    rows = [(DECEMBER, 0), (JANUARY, 1), (JANUARY, 2), (JANUARY, 3)]
    for row in rows:
        warehouse.publish(
            [
                warehouse.stage(
                    "log", make_dated_df(spark, row), dated_by="day", append=True
                )
            ]
        )
    before = warehouse.snapshot()
    assert [compact(warehouse, "log", most_folders=2) for _ in range(2)] == [
        True,
        False,
    ]
    assert warehouse.periods("log", changed_since=before) == {202601}
    assert collect_rows(warehouse.read("log"), "day", "value") == rows

    assert find_unreferenced_folders(warehouse, before.version) == []
    unreferenced = find_unreferenced_folders(warehouse, warehouse.version)
    assert len(unreferenced) == 3 and all(
        Path(folder).is_dir() for folder in unreferenced
    )


def test_upserts_and_deletes_apply_before_and_after_compaction(
    spark_at_scale, tmp_path
):
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    batches = [
        [(JANUARY, key, 0, "inserted") for key in (1, 2, 3, None)],
        [
            (JANUARY, 1, 1, "updated"),
            (JANUARY, 2, 0, "deleted"),
            (JANUARY, None, 1, "updated"),
        ],
        [
            (JANUARY, 1, 2, "updated"),
            (JANUARY, 2, 2, "inserted"),
            (JANUARY, 3, 0, "deleted"),
        ],
    ]
    for batch in batches:
        changes_df = make_df(
            spark_at_scale, "day date, key int, value int, change string", batch
        )
        warehouse.publish(
            [warehouse.stage_changes("log", changes_df, ["key"], dated_by="day")]
        )
    expected = [(None, 1), (1, 2), (2, 2)]
    assert collect_rows(warehouse.read("log"), "key", "value") == expected
    assert shuffle_keys(warehouse.read("log")) == []

    assert compact(warehouse, "log") and len(warehouse.folders("log")) == 1
    assert collect_rows(warehouse.read("log"), "key", "value") == expected


def test_file_count_depends_on_partition_size_not_task_count(spark, warehouse):
    day_expr = "date_add(DATE '2025-12-20', int(id % 24)) AS day"
    df = spark.range(0, 20_000, 1, 16).selectExpr(day_expr, "xxhash64(id) AS value")
    warehouse.publish([warehouse.stage("series", df, dated_by="day", order=["value"])])
    file_rows = collect_rows(
        warehouse.read_located("series"), "file.path", "file.row", "value"
    )
    assert len({row[0] for row in file_rows}) == 2
    assert file_rows == sorted(file_rows, key=lambda row: (row[0], row[2]))

    assert [compact(warehouse, "series", file_bytes=30_000) for _ in range(2)] == [
        True,
        False,
    ]
    january_df = warehouse.read_located("series").filter("year_month = 202601")
    file_rows = collect_rows(january_df, "file.path", "file.row", "value", "file.bytes")
    assert (
        len({row[0] for row in file_rows}) == 3
        and max(row[3] for row in file_rows) < 60_000
    )
    assert [row[2] for row in file_rows] == sorted(row[2] for row in file_rows)


def test_run_deletes_only_its_own_superseded_files(spark, warehouse):
    warehouse.write("numbers", spark.range(1))
    later_run = Warehouse(spark, warehouse.root.path)
    for row_count in (2, 3):
        later_run.write("numbers", spark.range(row_count))
    assert len(warehouse.root.child("numbers").names()) == 3
    assert [later_run.free_replaced() for _ in range(2)] == [1, 0]
    assert [reader.read("numbers").count() for reader in (warehouse, later_run)] == [
        1,
        3,
    ]


def test_create_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopDirectory(spark, str(tmp_path))
    folder.create("note", "first ∅")
    with pytest.raises(FileExistsError):
        folder.create("note", "second")
    assert folder.names() == ["note"] and folder.read("note") == "first ∅"


def test_scratch_tables_are_written_to_shared_directory(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    with intermediates(spark) as persist_result:
        numbers_df = materialize(spark.range(3), "numbers")
        result_df = persist_result(numbers_df, "result")
        files = [Path(path.removeprefix("file:")) for path in numbers_df.inputFiles()]
        assert numbers_df.count() == 3 and all(path.exists() for path in files)
    assert not any(path.exists() for path in files) and result_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x/"}
    )
    assert get_scratch_root(configured_spark) == "hdfs:///x/gridhouse"
