"""Ratios and means of decimal measures."""

from __future__ import annotations

from gridhouse.functions.times import MINUTES_PER_HOUR

_DIVISION_SCALE_FACTOR = "CAST(1000000000000000000 AS DECIMAL(19, 0))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def mean(measure: str) -> str:
    """Aggregate a decimal measure to its mean using the exact sum, since `avg` would round."""
    return safe_divide(f"sum({measure})", f"count({measure})")


def megawatt_hours(megawatt_minutes: str) -> str:
    """Convert a sum of one-minute power readings in MW to energy in MWh."""
    return f"(double({megawatt_minutes}) / {MINUTES_PER_HOUR})"


def round_to_decimal(value: str, precision: int, scale: int) -> str:
    """Round half away from zero and cast to decimal, returning null on overflow."""
    return f"try_cast(round({value}, {scale}) AS DECIMAL({precision}, {scale}))"


def ratio_sort_key(numerator: str, denominator: str) -> str:
    """Build a sort key that orders integer ratios exactly, so that only equal ratios tie.

    Uses long division to 36 decimal places, enough to distinguish any two ratios whose
    denominators are positive and below 10^18. Doubles would produce false ties.
    """
    dividend = f"CAST({numerator} AS DECIMAL(38, 0))"
    divisor = f"CAST({denominator} AS DECIMAL(18, 0))"
    first_remainder = f"({dividend} % {divisor} * {_DIVISION_SCALE_FACTOR})"
    second_remainder = f"({first_remainder} % {divisor} * {_DIVISION_SCALE_FACTOR})"
    return (
        f"struct({dividend} DIV {divisor} AS whole, "
        f"{first_remainder} DIV {divisor} AS coarse, {second_remainder} DIV {divisor} AS fine)"
    )
