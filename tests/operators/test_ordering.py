"""Tests for ranking, top-k selection and exact medians."""

import random
import statistics
from collections import Counter

from gridhouse.operators.ordering import exact_median, top_k, with_ranks
from tests.support import make_df, collect_rows, settings


def test_ranks_are_correct_across_range_partitions_and_ties(spark):
    rng = random.Random(1)
    values = [7] * 200 + [rng.randrange(-100, 100) for _ in range(400)]
    df = make_df(spark, "id int, value int", enumerate(values))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_ranks(df, smaller="value", greater="-value")
    assert collect_rows(ranked_df, "id", "smaller", "greater", "ranked_rows") == [
        (
            row_id,
            sum(other < value for other in values),
            sum(other > value for other in values),
            600,
        )
        for row_id, value in enumerate(values)
    ]


def test_top_k_ranks_per_group_and_keeps_all_rows_of_small_groups(spark):
    df = make_df(
        spark, "kind string, value int", [("a", 3), ("a", 1), ("a", 2), ("b", 9)]
    )
    assert collect_rows(top_k(df, 2, "value", per=["kind"])) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 9, 1),
    ]
    assert collect_rows(top_k(df, 1, "value DESC")) == [("b", 9, 1)]


def test_histogram_median_is_exact(spark):
    rng = random.Random(2)
    groups = {key: [rng.randrange(40) for _ in range(key + 1)] for key in range(40)}
    histogram = [
        (key, *entry) for key in groups for entry in Counter(groups[key]).items()
    ]
    df = make_df(spark, "key int, value int, copies bigint", histogram)
    assert collect_rows(
        exact_median(df, ["key"], "value", "copies", bucket_width=7)
    ) == [(key, statistics.median(values)) for key, values in groups.items()]
