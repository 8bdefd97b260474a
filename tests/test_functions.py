"""Tests for the hashing, literal, time and numeric SQL helpers."""

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from gridhouse.functions import times
from gridhouse.functions.hashing import hash_diff, hash_key, link_hash_key
from gridhouse.functions.literals import literal, is_in
from gridhouse.functions.numbers import ratio_sort_key, safe_divide, round_to_decimal
from tests.support import make_df, collect_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def evaluate(spark, *expressions):
    (row,) = collect_rows(
        spark.range(1), *(f"{sql} AS c{i}" for i, sql in enumerate(expressions))
    )
    return list(row)


def test_keys_are_hashed_without_normalization(spark):
    keys = ["P1", "p1", "P1 ", "São 🌍", ""]
    assert evaluate(spark, *(hash_key(literal(key)) for key in keys)) == [
        *map(sha256, keys)
    ]
    assert evaluate(
        spark, hash_key("42L"), link_hash_key("'ab'", "'cd'", "'ORIGIN'")
    ) == [
        sha256("42"),
        sha256("abcdORIGIN"),
    ]


def test_hash_diff_serializes_each_data_type(spark):
    attributes = [
        "'a|b'",
        "string(NULL)",
        "CAST(0 AS DECIMAL(9, 6))",
        "true",
        "DATE '2026-07-01'",
        "TIMESTAMP_NTZ '2026-03-08 02:30:00'",
        "TIMESTAMP_NTZ '2026-07-01 00:00:00.250'",
    ]
    text = "a|b|∅|0.000000|true|2026-07-01|2026-03-08 02:30:00|2026-07-01 00:00:00.25"
    assert evaluate(spark, hash_diff(*attributes)) == [sha256(text)]


def test_literals_round_trip(spark):
    values = [
        "O'Neil",
        "back\\slash'",
        "') OR true --",
        date(1999, 2, 3),
        datetime(2026, 3, 8, 2),
    ]
    assert evaluate(spark, *map(literal, values)) == values


def test_is_in_returns_false_for_empty_list(spark):
    assert evaluate(spark, is_in("'a'", []), is_in("'a'", ["a", "a"])) == [False, True]


def test_time_functions_handle_dst_and_pre_epoch_timestamps(spark):
    for timestamp in (
        datetime(2026, 3, 8, 2, 30, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 1),
    ):
        sql = literal(timestamp)
        assert evaluate(
            spark,
            times.minute_number_to_timestamp(times.timestamp_to_minute_number(sql)),
            times.truncate_to_hour(sql),
            times.minute_of_day(sql),
            times.date_from_key(times.date_key(times.day_of(sql))),
        ) == [
            timestamp.replace(second=0, microsecond=0),
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.hour * 60 + timestamp.minute,
            timestamp.date(),
        ]


def test_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    values = ["0.125", "-0.125", "99.994", "99.995"]
    expected = [Decimal("0.13"), Decimal("-0.13"), Decimal("99.99"), None]
    assert (
        evaluate(spark, *(round_to_decimal(value, 4, 2) for value in values))
        == expected
    )
    assert evaluate(spark, safe_divide("1", "0"), safe_divide("1", "4")) == [None, 0.25]


def test_ratio_sort_key_orders_ratios_beyond_double_precision(spark):
    rng, large_int = random.Random(0), 10**17
    pairs = [
        (large_int, large_int + 1),
        (large_int + 1, large_int + 2),
        (1, 3),
        (2, 6),
        (-1, 3),
        (-4, 3),
        (0, 5),
    ]
    pairs += [(rng.randint(-20, 20), rng.randint(1, 9)) for _ in range(50)]
    rank_expr = f"rank() OVER (ORDER BY {ratio_sort_key('a', 'b')})"
    for a, b, rank in collect_rows(
        make_df(spark, "a bigint, b bigint", pairs), "a", "b", rank_expr
    ):
        assert rank == 1 + sum(Fraction(*pair) < Fraction(a, b) for pair in pairs)
