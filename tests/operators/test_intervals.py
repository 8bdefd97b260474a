"""Tests for sessionizing overlapping intervals and aggregating over ranges."""

import random
from datetime import timedelta
from itertools import product

import pytest

from gridhouse.operators.intervals import aggregate_ranges, sessionize_intervals
from tests.support import make_df, sort_rows, noon, collect_rows


def test_sessionization_matches_sweep_line_reference(spark):
    rng, rows = random.Random(1), []
    for _ in range(900):
        start = noon(1) + timedelta(minutes=5 * rng.randrange(1500))
        duration = timedelta(minutes=rng.choice([0, 5, 5, 10, 10, 20, 55, 400]))
        rows.append((rng.randrange(8), start, start + duration))
    rows += rows[:20]

    expected, open_sessions = [], {}
    for key, start, end in sorted(rows):
        session_start, session_end = open_sessions.get(key, (start, end))
        open_sessions[key] = (
            (session_start, max(session_end, end))
            if start <= session_end
            else (start, end)
        )
        expected.append((key, start, end, open_sessions[key][0]))

    intervals_df = make_df(
        spark, "key int, opened timestamp_ntz, closed timestamp_ntz", rows
    )
    assert (
        collect_rows(sessionize_intervals(intervals_df, ["key"], "opened", "closed"))
        == expected
    )


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_range_aggregates_match_brute_force(spark, levels):
    rng = random.Random(levels)
    points = [
        (key, position, 1, rng.choice([None, *range(500)]))
        for key in range(2)
        for position in rng.sample(range(-600, 9000), 3000)
    ]
    endpoints = [
        -601,
        -256,
        -1,
        0,
        15,
        16,
        255,
        256,
        4095,
        4096,
        8191,
        *rng.sample(range(9000), 9),
    ]
    ranges = {
        (key, *sorted(bounds))
        for key in range(3)
        for bounds in product(endpoints, repeat=2)
    }

    def compute_expected_row(key, low, high):
        values = [
            point[3] for point in points if point[0] == key and low <= point[1] <= high
        ]
        min_value = min((value for value in values if value is not None), default=None)
        return key, low, high, len(values) or None, min_value

    actual_df = aggregate_ranges(
        make_df(spark, "key int, low bigint, high bigint", ranges),
        make_df(spark, "key int, position bigint, points bigint, least int", points),
        ["key"],
        {"points": "sum", "least": "min"},
        levels=levels,
    )
    assert collect_rows(actual_df) == sort_rows(
        compute_expected_row(*row) for row in ranges
    )
