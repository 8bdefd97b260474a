"""Forecast the hourly load of substations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gridhouse.functions.literals import literal
from gridhouse.functions.numbers import mean
from gridhouse.functions.times import day_of, truncate_to_hour
from gridhouse.operators.relational import aggregate
from gridhouse.operators.scratch import materialize

# Prior strength: fitted factors shrink towards 1 as if this many extra hours showed no effect.
PRIOR_HOURS = 1.0
# Smoothing kernel: the weight an observation contributes to each hour of day, keyed by offset.
NEIGHBOUR_WEIGHTS = {-2: 0.2, -1: 0.6, 0: 1.0, 1: 0.6, 2: 0.2}


def aggregate_hourly_loads(readings: DataFrame) -> DataFrame:
    """Return the mean load per `substation_id` and `hour_start` as `actual_mw`."""
    return aggregate(
        readings.filter("system_load_mw >= 0"),
        [
            "asset_id AS substation_id",
            f"{truncate_to_hour('reading_timestamp')} AS hour_start",
        ],
        actual_mw=mean("system_load_mw"),
    )


def forecast_loads(hourly_loads: DataFrame, forecast_start: date) -> DataFrame:
    """Train on the hours before `forecast_start` and forecast the remaining input hours.

    Load is the product of four factors, each fitted to the residuals of the previous ones: the
    grid-wide weekday or weekend profile, and the substation's level, daily profile and weekend
    effect. Most substations report only a few hours, so their profile and weekend factors stay
    near 1 until there is enough data. `baseline_mw`, the substation's simple mean, is returned
    for comparison.
    """
    hourly_loads = materialize(hourly_loads, "hourly-loads").selectExpr(
        "*", "hour(hour_start) AS hour", "weekday(hour_start) >= 5 AS is_weekend"
    )
    is_training = f"{day_of('hour_start')} < {literal(forecast_start)}"
    train_df = hourly_loads.filter(is_training)
    substation_key = ["substation_id"]

    mean_loads = aggregate(train_df, substation_key, expected="avg(actual_mw)")
    grid_profile = materialize(
        _fit_factor(
            train_df.join(mean_loads, substation_key),
            ["hour", "is_weekend"],
            "grid_factor",
        ),
        "grid-curve",
    )
    train_df = train_df.join(grid_profile, ["hour", "is_weekend"], "left").fillna(
        1.0, ["grid_factor"]
    )
    levels = aggregate(
        train_df,
        substation_key,
        baseline_mw="avg(actual_mw)",
        level="sum(actual_mw) / sum(grid_factor)",
    )
    levels = materialize(levels, "levels")
    train_df = train_df.join(levels, substation_key).selectExpr(
        "*", "level * grid_factor AS expected"
    )

    neighbour_structs = ", ".join(
        f"struct(pmod(hour + {offset}, 24) AS hour, {weight}D AS weight)"
        for offset, weight in NEIGHBOUR_WEIGHTS.items()
    )
    weighted_df = train_df.selectExpr(
        "* EXCEPT (hour)", f"inline(array({neighbour_structs}))"
    )
    substation_profiles = materialize(
        _fit_factor(
            weighted_df, [*substation_key, "hour"], "hour_factor", weight="weight"
        ),
        "own-curves",
    )
    adjusted_df = train_df.join(
        substation_profiles, [*substation_key, "hour"]
    ).selectExpr(
        *substation_key, "is_weekend", "actual_mw", "expected * hour_factor AS expected"
    )
    weekend_factors = _fit_factor(
        adjusted_df, [*substation_key, "is_weekend"], "week_factor"
    )

    return (
        hourly_loads.filter(f"NOT {is_training}")
        .join(levels, substation_key)
        .join(grid_profile, ["hour", "is_weekend"], "left")
        .join(substation_profiles, [*substation_key, "hour"], "left")
        .join(weekend_factors, [*substation_key, "is_weekend"], "left")
        .fillna(1.0, ["grid_factor", "hour_factor", "week_factor"])
        .selectExpr(
            *substation_key,
            "hour_start",
            "actual_mw",
            "baseline_mw",
            "level * grid_factor * hour_factor * week_factor AS forecast_mw",
        )
    )


def _fit_factor(
    hourly_loads: DataFrame, key: list[str], factor_col: str, weight: str = "1D"
) -> DataFrame:
    """Compute the weighted mean ratio of actual to expected load per key, shrunk towards 1."""
    weighted_sum_expr = f"sum({weight} * actual_mw / expected)"
    factor_expr = (
        f"({weighted_sum_expr} + {PRIOR_HOURS}D) / (sum({weight}) + {PRIOR_HOURS}D)"
    )
    return aggregate(
        hourly_loads.filter("expected > 0"), key, **{factor_col: factor_expr}
    )
