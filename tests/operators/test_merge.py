"""Tests for insert-only, overwrite and upsert merges."""

import random

import pytest

from gridhouse.operators.merge import (
    select_new_rows,
    assign_surrogate_keys,
    overwrite_changed,
    upsert,
)
from gridhouse.operators.relational import latest_per_key
from tests.support import make_df, sort_rows, get_physical_plan, collect_rows

READINGS_SCHEMA = "key int, value int, loaded int, sent int"


def deliveries(seed):
    rng = random.Random(seed)
    rows = [
        (key, rng.choice([1, 1, 2, None]), sent, sent)
        for key in range(60)
        for sent in range(5)
        if rng.random() < 0.6
    ]
    return rows + rng.sample(rows, 30)


def reference_merge(rows):
    rows_by_key = {}
    for key, value, loaded, sent in sorted(rows, key=lambda row: row[3]):
        if key in rows_by_key and rows_by_key[key][1] == value:
            loaded = rows_by_key[key][2]
        rows_by_key[key] = (key, value, loaded, sent)
    return sort_rows(rows_by_key.values())


def test_select_new_rows_returns_earliest_row_per_new_key(spark):
    target_df = make_df(spark, "key string, loaded int", [("a", 5)])
    source_df = make_df(
        spark, "key string, loaded int", [("a", 1), ("A", 3), ("A", 2), ("A", 2)]
    )
    assert collect_rows(select_new_rows(target_df, source_df, ["key"], "loaded")) == [
        ("A", 2, "inserted")
    ]


def test_batch_merge_matches_sequential_merge(spark):
    rows = deliveries(seed=1)
    merged_df = overwrite_changed(
        None, make_df(spark, READINGS_SCHEMA, rows), ["key"], "sent", ["value"]
    )
    assert collect_rows(merged_df.drop("change")) == reference_merge(rows)


@pytest.mark.parametrize("one_step", [False, True])
def test_only_changed_values_overwrite_target_rows(spark, one_step):
    rows = deliveries(seed=2)
    before = reference_merge(row for row in rows if row[3] < 4)
    after = reference_merge(rows)
    source_df = make_df(spark, READINGS_SCHEMA, (row for row in rows if row[3] == 4))
    target_df = make_df(spark, READINGS_SCHEMA, before)
    merged_df = overwrite_changed(
        target_df, source_df, ["key"], "sent", ["value"], one_step=one_step
    )

    def get_change_type(key, value):
        old_values = [row[1] for row in before if row[0] == key]
        return (
            "inserted"
            if not old_values
            else "unchanged" if old_values == [value] else "updated"
        )

    assert collect_rows(merged_df) == [
        (*row, get_change_type(*row[:2])) for row in after
    ]


def test_late_arriving_row_does_not_overwrite_newer_row(spark):
    target_df = make_df(spark, READINGS_SCHEMA, [(1, 10, 1, 3)])
    late_df = make_df(spark, READINGS_SCHEMA, [(1, 99, 2, 2)])
    merged_df = overwrite_changed(target_df, late_df, ["key"], "sent", ["value"])
    assert collect_rows(merged_df) == [(1, 10, 1, 3, "unchanged")]


def test_upsert_matches_null_keys_and_preserves_columns(spark):
    ddl = "plant int, line int, value int, note string"
    target_df = make_df(
        spark, ddl, [(1, None, 5, "mine"), (None, 1, 5, None), (2, None, 7, "old")]
    )
    source_df = make_df(
        spark, ddl, [(1, None, None, "new"), (None, 1, 5, "new"), (None, 2, 1, "new")]
    )
    assert collect_rows(
        upsert(target_df, source_df, ["plant", "line"], preserved=["note"])
    ) == [
        (None, 1, 5, None, "unchanged"),
        (None, 2, 1, "new", "inserted"),
        (1, None, None, "mine", "updated"),
        (2, None, 7, "old", "kept"),
    ]


def test_upsert_keeps_most_recent_row(spark):
    ddl = "key int, value int, sent int"
    target_df = make_df(spark, ddl, [(1, 1, 5), (2, 1, 5)])
    source_df = make_df(spark, ddl, [(1, 9, 4), (2, 9, 6)])
    merged_df = upsert(target_df, source_df, ["key"], recency=["sent"])
    assert collect_rows(merged_df) == [(1, 1, 5, "unchanged"), (2, 9, 6, "updated")]


def test_new_surrogate_keys_are_unique_and_exceed_existing_keys(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id", "if(id < 10, id + 1, NULL) AS sk"
    )
    keys = dict(collect_rows(assign_surrogate_keys(df, "sk", highest=10)))
    assert [keys[row_id] for row_id in range(10)] == list(range(1, 11))
    assert (
        len(set(keys.values())) == 100
        and min(keys[row_id] for row_id in range(10, 100)) == 11
    )


def test_latest_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 2 AS key", "id DIV 500 AS sent"
    )
    latest_df = latest_per_key(df, ["key"], ["sent"])
    pre_shuffle_plan = get_physical_plan(latest_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert collect_rows(latest_df) == [(0, 1), (1, 1)]
