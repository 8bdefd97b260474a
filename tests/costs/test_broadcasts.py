"""Broadcast decisions depend on the in-memory size of the join keys."""

from gridhouse.operators import joins
from gridhouse.operators.scratch import materialize
from tests.support import get_physical_plan, collect_with_shuffle_count, collect_rows


def test_large_key_count_prevents_broadcast_despite_small_files(spark):
    df = spark.range(10).selectExpr("sha2(string(id), 256) AS hash_key", "id")
    joined_df = joins.semi_join_keys(
        df, materialize(df.filter("id < 2"), "keys"), 900_000
    )
    assert "BroadcastHashJoin [hash_key" not in get_physical_plan(joined_df)
    assert collect_rows(joined_df, "id") == [(0,), (1,)]


def test_read_with_many_superseded_rows_avoids_full_table_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 1)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "1 AS value")
    warehouse.write("numbers", df)
    changes_df = df.filter("nvl(key, 0) < 10").selectExpr(
        "key", "2 AS value", "'updated' AS change"
    )
    warehouse.publish([warehouse.stage_changes("numbers", changes_df, ["key"])])

    totals_df = warehouse.read("numbers").selectExpr("count(*)", "sum(value)")
    actual, shuffled_rows = collect_with_shuffle_count(spark, lambda: totals_df)
    assert actual == [(5000, 5010)] and shuffled_rows < 100
