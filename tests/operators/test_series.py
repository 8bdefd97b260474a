"""Tests for collision detection, gap detection and interpolation in per-minute time series."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from gridhouse.operators.series import (
    interpolate,
    find_minute_collisions,
    find_reading_gaps,
)
from tests.support import assert_same_rows, make_df, noon, collect_rows

READINGS_SCHEMA = "meter int, read_at timestamp_ntz"


def after(minutes, seconds=0):
    return noon(1) + timedelta(minutes=minutes, seconds=seconds)


def random_reading_minutes(seed):
    """Generate minute offsets spanning several days, with both short and long gaps."""
    rng, minutes = random.Random(seed), [-3]
    for _ in range(700):
        minutes.append(
            minutes[-1] + rng.choice([1, 1, 1, 1, 2, 3, 6, 7, 63, 64, 65, 200])
        )
    return minutes


def test_duplicate_timestamps_are_not_collisions(spark):
    rows = [
        (1, after(0, 10)),
        (1, after(0, 40)),
        (1, after(0, 40)),
        (2, after(0)),
        (2, after(0)),
    ]
    rows += [(3, after(59)), (3, after(59, 0.000001)), (3, after(60, 5))]
    collisions_df = find_minute_collisions(
        make_df(spark, READINGS_SCHEMA, rows), ["meter"], "read_at"
    )
    assert collect_rows(collisions_df) == [
        (1, after(0), 2, after(0, 10), after(0, 40)),
        (3, after(59), 2, after(59), after(59, 0.000001)),
    ]


def test_finds_gaps_between_consecutive_readings(spark):
    minutes_by_meter = {
        1: random_reading_minutes(1),
        2: random_reading_minutes(2),
        3: [5],
    }
    rows = [
        (meter, after(m, s))
        for meter in minutes_by_meter
        for m in minutes_by_meter[meter]
        for s in (0, 59)
    ]
    assert collect_rows(
        find_reading_gaps(make_df(spark, READINGS_SCHEMA, rows), ["meter"], "read_at")
    ) == [
        (meter, after(earlier + 1), after(later), later - earlier - 1)
        for meter, minutes in minutes_by_meter.items()
        for earlier, later in pairwise(minutes)
        if later - earlier > 1
    ]


@pytest.mark.parametrize("longest_hole", [0, 5, 2000])
def test_short_gaps_are_linearly_interpolated(spark, longest_hole):
    minutes = sorted({*random_reading_minutes(3), 1437, 1443} - set(range(1438, 1443)))
    values = {minute: minute * minute % 17 for minute in minutes}
    expected = [(1, minute, float(value), False) for minute, value in values.items()]
    for earlier, later in pairwise(minutes):
        slope = (values[later] - values[earlier]) / (later - earlier)
        missing = range(earlier + 1, later)
        if len(missing) <= longest_hole:
            expected += [
                (1, m, values[earlier] + slope * (m - earlier), True) for m in missing
            ]

    series_df = make_df(
        spark, "meter int, minute bigint, value int", ((1, *v) for v in values.items())
    )
    interpolated_df = interpolate(series_df, "meter", "minute", "value", longest_hole)
    assert_same_rows(collect_rows(interpolated_df), expected)
