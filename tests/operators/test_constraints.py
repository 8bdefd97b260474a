"""Tests for table constraint validation."""

import pytest

from gridhouse.operators import constraints
from tests.support import make_df, shuffle_keys


def build_checks(spark, rows):
    fact_df = make_df(spark, "day int, plant bigint, line bigint", rows)
    parent_dfs = {
        "plant": make_df(spark, "plant bigint", [[1]]),
        "day": make_df(spark, "day int", [[7]]),
    }
    conditions = {
        "exactly one asset": constraints.exactly_one_not_null(["plant", "line"]),
        "dated": constraints.all_not_null(["day"]),
    }
    return [
        constraints.find_duplicate_keys(fact_df, fact_df.columns),
        constraints.find_check_violations(fact_df, conditions, ["day"]),
        constraints.find_foreign_key_violations(fact_df, parent_dfs),
    ]


def test_valid_rows_pass(spark):
    constraints.enforce_constraints(
        "The fact", build_checks(spark, [(7, 1, None), (7, None, 1)])
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(7, None, 1), (7, None, 1)], "unique key: 1 violations"),
        ([(7, 1, 1), (7, None, None)], "exactly one asset: 2 violations"),
        ([(None, 1, 1)], "dated: 1 violations.*exactly one asset: 1 violations"),
        ([(1, 7, None)], "parent exists: 2 violations"),
    ],
)
def test_error_lists_each_violated_constraint(spark, rows, message):
    with pytest.raises(constraints.ConstraintError, match=message):
        constraints.enforce_constraints("The fact", build_checks(spark, rows))


def test_foreign_key_check_groups_by_index_and_reports_column_name(spark):
    violations_df = build_checks(spark, [(7, 2, None)])[-1]
    assert shuffle_keys(violations_df) == ["place"]
    assert [row.finding for row in violations_df.collect()] == [
        '{"column_name":"plant","value":2}'
    ]
