"""Readings join a large lookup table in one shuffle, with a task count that scales with rows."""

from functools import partial

import pytest

from gridhouse.operators import sizing
from gridhouse.operators.joins import reduce_and_join
from gridhouse.operators.relational import aggregate, latest_per_key
from gridhouse.operators.scratch import materialize
from tests.support import collect_rows, shuffle_keys


@pytest.mark.parametrize(
    ("kind", "matches"), [("'a'", 6000), ("if(id % 2 = 0, 'a', 'c')", 3000)]
)
def test_tasks_are_sized_by_row_count(spark_at_scale, monkeypatch, kind, matches):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    fact_df = spark_at_scale.range(6000).selectExpr(
        "id % 300 AS key", f"{kind} AS kind", "id AS slot"
    )
    lookup_df = spark_at_scale.range(300).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS kind"
    )
    deduplicate = partial(latest_per_key, key=["slot", "key", "kind"], order=["slot"])

    joined_df = reduce_and_join(
        fact_df, materialize(lookup_df, "lookup"), ["key", "kind"], "true", deduplicate
    )
    assert shuffle_keys(joined_df) == ["key", "key"]
    task_sizes_df = aggregate(
        joined_df.selectExpr("spark_partition_id() AS task"), ["task"], size="count(*)"
    )
    ((total_rows, max_task_rows),) = collect_rows(
        task_sizes_df, "sum(size)", "max(size)"
    )
    assert total_rows == matches and max_task_rows < 1000
