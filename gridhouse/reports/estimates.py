"""Approximate telemetry statistics from mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.functions.times import day_of, timestamp_to_minute_number, periods_of
from gridhouse.operators.relational import aggregate

QUANTILE_MEASURES = ("frequency_hz", "system_load_mw", "power_flow_mw")

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def telemetry_quantiles(readings: DataFrame) -> DataFrame:
    """Return the value count and approximate 1st, 50th and 99th percentiles per day and measure."""
    daily = aggregate(
        readings,
        [f"{day_of('reading_timestamp')} AS day"],
        **{measure: f"""struct(
                '{measure}' AS measure,
                count({measure}) AS value_count,
                percentile_approx(double({measure}), array(0.01, 0.5, 0.99), {_QUANTILE_ACCURACY})
                    AS quantiles)""" for measure in QUANTILE_MEASURES},
    )
    return (
        daily.selectExpr("day", f"inline(array({', '.join(QUANTILE_MEASURES)}))")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p01",
            "quantiles[1] AS p50",
            "quantiles[2] AS p99",
        )
    )


def reporting_coverage(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct reporting points and point-minutes per day, per month and overall.

    Input rows are scanned once and never shuffled: daily sketches are merged into longer periods.
    """

    def build_sketch_expr(*key_exprs: str) -> str:
        return f"hll_sketch_agg(xxhash64({', '.join(key_exprs)}), {_SKETCH_BITS})"

    daily = aggregate(
        deliveries,
        [f"{day_of('reading_timestamp')} AS day"],
        delivered_rows="count(*)",
        points=build_sketch_expr("asset_type", "asset_id"),
        point_minutes=build_sketch_expr(
            "asset_type", "asset_id", timestamp_to_minute_number("reading_timestamp")
        ),
    )
    return aggregate(
        daily.selectExpr("*", periods_of("day", ["day", "month", "all"])),
        ["grain", "period"],
        delivered_rows="sum(delivered_rows)",
        points="hll_sketch_estimate(hll_union_agg(points))",
        point_minutes="hll_sketch_estimate(hll_union_agg(point_minutes))",
    )
