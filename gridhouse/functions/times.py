"""Date and time arithmetic on TIMESTAMP_NTZ values.

`date_trunc` and `unix_timestamp` convert through the session time zone and would shift readings
that fall into its daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from gridhouse.functions.literals import literal

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440

# The epoch precedes every timestamp, so minute numbers are never negative.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Maps each rollup grain to the date format of its period labels.
GRAIN_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "all": "'ALL'",
}


def day_of(timestamp: str) -> str:
    """Cast a timestamp to a date; dates are unchanged."""
    return f"CAST({timestamp} AS DATE)"


def month_key(day: str) -> str:
    """Convert a date to a yyyyMM integer."""
    return f"(year({day}) * 100 + month({day}))"


def date_key(day: str) -> str:
    """Convert a date to a yyyyMMdd integer, the key of the calendar dimension."""
    return f"({month_key(day)} * 100 + day({day}))"


def date_from_key(key: str) -> str:
    """Convert a yyyyMMdd integer to a date."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"


def periods_of(day: str, grains: Iterable[str] = GRAIN_FORMATS) -> str:
    """Build a generator expression that explodes a date into one (`grain`, `period`) per grain."""
    period_structs = (
        f"struct('{grain}' AS grain, date_format({day}, {literal(GRAIN_FORMATS[grain])}) AS period)"
        for grain in grains
    )
    return f"inline(array({', '.join(period_structs)}))"


def minute_number(day: str, minute: str) -> str:
    """Convert a date and minute of day to minutes since `_EPOCH`."""
    return f"(bigint(datediff({day}, {day_of(_EPOCH)})) * {MINUTES_PER_DAY} + {minute})"


def timestamp_to_minute_number(timestamp: str) -> str:
    """Convert a timestamp to whole minutes since `_EPOCH`."""
    return f"bigint({_interval_since_epoch('MINUTE', timestamp)})"


def minute_of_day(timestamp: str) -> str:
    """Return minutes since midnight, the key of the time-of-day dimension."""
    return f"int({timestamp_to_minute_number(timestamp)} % {MINUTES_PER_DAY})"


def minute_number_to_timestamp(epoch_minute: str) -> str:
    """Convert a minute number to the timestamp at the start of that minute."""
    return f"({_EPOCH} + ({epoch_minute}) * INTERVAL '1' MINUTE)"


def time_into_minute(timestamp: str) -> str:
    """Return a timestamp's offset from the start of its minute, as an interval."""
    return f"({timestamp} - {_EPOCH} - {_interval_since_epoch('MINUTE', timestamp)})"


def minute_bitmask(epoch_minute: str) -> str:
    """Aggregate the minute numbers of one clock hour into a bitmask of the minutes present."""
    return f"bit_or(shiftleft(1L, int({epoch_minute} % {MINUTES_PER_HOUR})))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"({_EPOCH} + {_interval_since_epoch('HOUR', timestamp)})"


def seconds_between(start: str, end: str) -> str:
    """Return the exact decimal seconds from `start` to `end`, negative if `end` is earlier."""
    return f"CAST({end} - {start} AS DECIMAL(20, 6))"


def _interval_since_epoch(unit: str, timestamp: str) -> str:
    """Return the interval from `_EPOCH` to a timestamp, truncated to whole units."""
    return f"CAST({timestamp} - {_EPOCH} AS INTERVAL {unit})"
