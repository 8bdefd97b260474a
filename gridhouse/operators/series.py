"""Time series operators for meters that are expected to report once a minute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridhouse.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    minute_bitmask,
    timestamp_to_minute_number,
    minute_number_to_timestamp,
    time_into_minute,
)
from gridhouse.operators.relational import aggregate, with_columns

_MASK_BITS = 6
_MASK_WIDTH = 1 << _MASK_BITS


def find_minute_collisions(
    df: DataFrame, meter_key: Sequence[str], timestamp: str
) -> DataFrame:
    """Find the clock minutes in which a meter has two or more distinct timestamps.

    Most readings fall exactly on the minute, and each minute has only one such timestamp. These
    are aggregated into one bit per minute before the shuffle; only the rest need a distinct count.
    """
    readings_df = with_columns(df, minute=timestamp_to_minute_number(timestamp))
    is_aligned = f"({time_into_minute(timestamp)} = INTERVAL '0' SECOND)"
    hour_key = [*meter_key, f"minute DIV {MINUTES_PER_HOUR} AS hour"]
    aligned_df = aggregate(
        readings_df.filter(is_aligned), hour_key, mask=minute_bitmask("minute")
    )
    unaligned_df = aggregate(
        readings_df.filter(f"NOT {is_aligned}"),
        [*hour_key, "minute"],
        others=f"count(DISTINCT {timestamp})",
        first_other=f"min({timestamp})",
        kept_timestamp=f"max({timestamp})",
    )
    aligned_bit = f"nvl(bit_get(mask, int(minute % {MINUTES_PER_HOUR})), 0)"
    minutes_df = unaligned_df.join(aligned_df, ["hour", *meter_key], "left").selectExpr(
        *meter_key,
        f"{minute_number_to_timestamp('minute')} AS minute_start",
        f"others + {aligned_bit} AS readings",
        f"if({aligned_bit} = 1, {minute_number_to_timestamp('minute')}, first_other) AS first_timestamp",
        "kept_timestamp",
    )
    return minutes_df.filter("readings > 1")


def find_reading_gaps(
    df: DataFrame, meter_key: Sequence[str], timestamp: str
) -> DataFrame:
    """Find each run of missing clock minutes between two readings of a meter.

    Readings are aggregated into bitmasks before the shuffle, one bit per minute and 64 minutes per
    row. A meter's window then holds at most 23 rows per day, however often it reports.
    """
    masks_df = aggregate(
        df.selectExpr(*meter_key, f"{timestamp_to_minute_number(timestamp)} AS minute"),
        [
            *meter_key,
            f"shiftleft(shiftright(minute, {_MASK_BITS}), {_MASK_BITS}) AS origin",
        ],
        mask=f"bit_or(shiftleft(1L, int(minute & {_MASK_WIDTH - 1})))",
    )
    window = f"OVER (PARTITION BY {', '.join(meter_key)} ORDER BY origin)"
    # A mask's bit length is the offset just after its last reported minute.
    lag_df = masks_df.selectExpr(
        "*", f"lag(origin + length(bin(mask))) {window} AS silent_since"
    )
    run_starts_df = lag_df.selectExpr(
        "*", f"explode(sequence(0, {_MASK_WIDTH - 1})) AS bit"
    ).filter("bit_get(mask & ~shiftleft(mask, 1), bit) = 1")
    lower_bits = "(mask & ~shiftleft(-1L, bit))"
    gaps_df = run_starts_df.selectExpr(
        *meter_key,
        f"if({lower_bits} = 0, silent_since, origin + length(bin({lower_bits}))) AS silent_from",
        "origin + bit AS resumed",
    )
    return gaps_df.filter("silent_from < resumed").selectExpr(
        *meter_key,
        f"{minute_number_to_timestamp('silent_from')} AS gap_start",
        f"{minute_number_to_timestamp('resumed')} AS gap_end",
        "resumed - silent_from AS missing_minutes",
    )


def interpolate(
    df: DataFrame, meter_col: str, minute_col: str, value_col: str, max_gap_minutes: int
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap_minutes` and add an `interpolated` flag.

    `minute_col` is a minute number, unique per meter. Each series is split into day-long buckets
    that are processed independently. Each bucket also includes the first rows of the next one,
    which is enough to fill a gap that crosses the boundary.
    """
    overlap = max_gap_minutes + 1
    width = max(MINUTES_PER_DAY, overlap)
    own_bucket = f"floor({minute_col} / {width})"
    buckets = f"array_distinct(array({own_bucket}, floor(({minute_col} - {overlap}) / {width})))"
    window = f"OVER (PARTITION BY {meter_col}, stretch ORDER BY {minute_col})"
    deltas_df = (
        df.selectExpr(
            meter_col, minute_col, value_col, f"explode({buckets}) AS stretch"
        )
        .selectExpr(
            "*",
            f"lead({minute_col}) {window} - {minute_col} AS distance",
            f"double(lead({value_col}) {window} - {value_col}) AS rise",
        )
        .filter(f"stretch = {own_bucket}")
    )
    steps = f"sequence(0L, if(distance <= {overlap}, distance - 1, 0))"
    return deltas_df.selectExpr("*", f"explode({steps}) AS step").selectExpr(
        meter_col,
        f"{minute_col} + step AS {minute_col}",
        f"double({value_col}) + if(step = 0, 0, rise * step / distance) AS {value_col}",
        "step > 0 AS interpolated",
    )
