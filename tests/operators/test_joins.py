"""Tests for joins on skewed keys."""

from functools import partial

import pytest

from gridhouse.operators import joins
from gridhouse.operators.joins import BROADCAST_KEYS, semi_join_keys, splittable_join
from gridhouse.operators.relational import aggregate, latest_per_key
from gridhouse.operators.scratch import materialize
from gridhouse.operators.temporal import as_of_join
from tests.support import (
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
    shuffle_keys,
)

# These settings make Spark plan the small test tables as if they were large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}

JOINS = {
    "plain": (lambda df, lookup_df: df.join(lookup_df, "key"), False),
    "splittable": (lambda df, lookup_df: splittable_join(df, lookup_df, ["key"]), True),
    "as of": (lambda df, lookup_df: as_of_join(df, lookup_df, ["key"], "id"), True),
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("kind", JOINS)
def test_skew_join_optimization_between_aggregations(spark, hot_rows, kind):
    join_fn, expect_skew_join = JOINS[kind]
    lookup_df = aggregate(
        hot_rows, ["key"], start_date="min(id)", end_date="max(id) + 1"
    )
    with settings(spark, LARGE_TABLE_CONF):
        per_key_df = aggregate(
            join_fn(hot_rows, lookup_df), ["key"], ids="sum(id + end_date - end_date)"
        )
        total_df = per_key_df.selectExpr("sum(ids)")
        assert total_df.collect()[0][0] == sum(range(60_000))
        assert ("skew=true" in get_physical_plan(total_df)) is expect_skew_join


@pytest.mark.parametrize(
    ("count", "is_broadcast"), [(2, True), (BROADCAST_KEYS + 1, False)]
)
def test_semi_join_broadcasts_keys_only_within_limit(
    spark, hot_rows, count, is_broadcast
):
    with settings(spark, LARGE_TABLE_CONF):
        matched_df = semi_join_keys(
            hot_rows, spark.range(2).selectExpr("id AS key"), count
        )
        assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) is is_broadcast
        assert collect_rows(matched_df, "count(*)") == [(20_001,)]


@pytest.mark.parametrize(
    ("threshold", "limits", "shuffles"),
    [
        ("10m", {}, ["slot"]),
        ("-1", {"HOT_KEY_SHARE": 1}, ["key", "key"]),
        ("-1", {}, ["key", "key", "key", "slot", "key"]),
        ("-1", {"HOT_KEY_ROWS": 1, "BROADCAST_KEYS": 1}, ["key", "slot", "key"]),
    ],
    ids=["small lookup", "no hot key", "a hot key", "too many hot keys"],
)
def test_reduce_and_join_strategies_return_same_rows(
    spark, monkeypatch, threshold, limits, shuffles
):
    rows = [(n % 100 if n % 3 else 0, n % 5, n) for n in range(3000)] * 2 + [
        (None, 1, 1)
    ]
    latest = {
        (key, slot): sent for key, slot, sent in rows if key is not None and key < 90
    }
    expected = [
        (key, slot, sent) for (key, slot), sent in latest.items() if slot >= key % 4
    ]

    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    lookup_df = materialize(
        spark.range(90).selectExpr("id AS key", "id % 4 AS first_slot"), "lookup"
    )
    df = make_df(spark, "key bigint, slot int, sent int", rows)
    deduplicate = partial(latest_per_key, key=["slot", "key"], order=["sent"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = joins.reduce_and_join(
            df, lookup_df, ["key"], "slot >= first_slot", deduplicate
        )
        assert shuffle_keys(result_df) == shuffles
        assert collect_rows(result_df, "key", "slot", "sent") == sorted(expected)


def test_split_by_batch_requires_small_batch_and_avoids_shuffle(spark_at_scale):
    target_df = spark_at_scale.range(10)
    batch_df = make_df(spark_at_scale, "id bigint", [[3], [3], [99]])
    matched_df, unmatched_df = joins.split_by_batch(
        target_df, batch_df, ["id"], batch_size=3
    )
    assert shuffle_keys(matched_df) == shuffle_keys(unmatched_df) == []
    assert collect_rows(matched_df) == [(3,)] and unmatched_df.count() == 9
    for batch_size in (None, BROADCAST_KEYS + 1):
        assert joins.split_by_batch(target_df, batch_df, ["id"], batch_size) == (
            target_df,
            None,
        )
