"""Generated dimensions: calendar, time of day and the junk dimension of flag combinations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.literals import literal
from gridhouse.functions.times import MINUTES_PER_DAY, date_key

JUNK_DIMENSION = "dim_junk_flags"

# Junk dimension flags, most significant first, and their allowed values.
FLAGS = ("resolved_flag", "overdue_flag", "in_operation_flag")
FLAG_VALUES = ("Y", "N", "N/A")

_FLAG_VALUES_SQL = f"array({', '.join(map(literal, FLAG_VALUES))})"
_FLAG_WEIGHTS = {
    flag: len(FLAG_VALUES) ** position for position, flag in enumerate(reversed(FLAGS))
}


@dataclass(frozen=True)
class CalendarBounds:
    """The minimum date range that the calendar dimension covers."""

    start: date = date(2000, 1, 1)
    end: date = date(2050, 12, 31)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The calendar cannot start on {self.start}, after its end {self.end}"
            )


DEFAULT_BOUNDS = CalendarBounds()


def build_calendar(
    days: DataFrame, bounds: CalendarBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Build one row per date in `bounds`, extended without gaps to cover every input `day`."""
    date_range = days.selectExpr(
        f"least(min(day), {literal(bounds.start)}) AS first_day",
        f"greatest(max(day), {literal(bounds.end)}) AS last_day",
    )
    return date_range.selectExpr(
        "explode(sequence(first_day, last_day)) AS full_date"
    ).selectExpr(
        f"{date_key('full_date')} AS sk_date",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "format_string('Q%d %d', quarter(full_date), year(full_date)) AS quarter_name",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "weekofyear(full_date) AS week_number",
        "day(full_date) AS day",
        "dayofyear(full_date) AS day_of_year",
        "date_format(full_date, 'EEEE') AS day_of_week",
        f"{is_weekend('full_date')} AS is_weekend",
        "if(month(full_date) <= 6, 1, 2) AS semester",
        "false AS holiday_flag",
        "day(full_date) = 1 AS month_start_flag",
        "full_date = last_day(full_date) AS month_end_flag",
    )


def is_weekend(day: str) -> str:
    """Return a SQL predicate for whether a date is a Saturday or Sunday."""
    return f"(weekday({day}) >= 5)"


def period_of_day(hour: str) -> str:
    """Return SQL that maps an hour to the name of its six-hour period."""
    return f"array('Dawn', 'Morning', 'Afternoon', 'Night')[{hour} DIV 6]"


def shift_of(hour: str) -> str:
    """Return SQL that maps an hour to its operating shift."""
    return f"""CASE WHEN {hour} BETWEEN 6 AND 13 THEN 'Day Shift'
                    WHEN {hour} BETWEEN 14 AND 21 THEN 'Evening'
                    ELSE 'Night' END"""


def is_peak(hour: str) -> str:
    """Return a SQL predicate for whether an hour is in the evening demand peak."""
    return f"({hour} BETWEEN 18 AND 20)"


def time_of_day(spark: SparkSession) -> DataFrame:
    """Build the time-of-day dimension, with one row for each of the 1,440 minutes in a day."""
    minutes = spark.range(MINUTES_PER_DAY, numPartitions=1).selectExpr(
        "int(id) AS sk_time_of_day", "int(id DIV 60) AS hour", "int(id % 60) AS minute"
    )
    return minutes.selectExpr(
        "*",
        "format_string('%02d:%02d', hour, minute) AS hh_mm",
        f"{period_of_day('hour')} AS period_of_day",
        f"{shift_of('hour')} AS shift",
        f"{is_peak('hour')} AS peak_period",
        f"NOT {is_peak('hour')} AS off_peak_period",
    )


def build_junk_dimension(spark: SparkSession) -> DataFrame:
    """Build all 27 flag combinations. Each key is the combination's base-3 encoding plus one."""
    base = len(FLAG_VALUES)
    return spark.range(base ** len(FLAGS), numPartitions=1).selectExpr(
        "int(id + 1) AS sk_junk_flags",
        *(
            f"{_FLAG_VALUES_SQL}[id DIV {_FLAG_WEIGHTS[flag]} % {base}] AS {flag}"
            for flag in FLAGS
        ),
    )


def junk_key(flag: str) -> str:
    """Return SQL for the junk dimension key of column `flag`, with all other flags set to 'N/A'."""
    weighted_digits = (
        f"(array_position({_FLAG_VALUES_SQL}, {flag if name == flag else literal('N/A')}) - 1)"
        f" * {weight}"
        for name, weight in _FLAG_WEIGHTS.items()
    )
    return f"int(1 + {' + '.join(weighted_digits)})"
