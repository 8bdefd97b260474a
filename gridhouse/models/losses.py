"""Model transmission line losses as a function of power flow."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.operators.relational import aggregate

MIN_READINGS = 30


def fit_line_losses(readings: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """Fit losses = fixed loss + coefficient * flow squared for each line by least squares.

    Resistive losses grow with the square of the current. The fit is a standard aggregation over
    running moments, so a line's readings are never collected in memory. Lines with too few readings
    or a constant flow cannot be fitted and are excluded.
    """
    valid_readings = readings.filter(
        "power_flow_mw >= 0 AND losses_mw >= 0"
    ).selectExpr(
        "asset_id",
        "double(losses_mw) AS loss",
        "pow(double(power_flow_mw), 2) AS flow_squared",
    )
    fits = aggregate(
        valid_readings,
        ["asset_id AS line_id"],
        readings="count(*)",
        fixed_loss_mw="regr_intercept(loss, flow_squared)",
        loss_coefficient="regr_slope(loss, flow_squared)",
        r_squared="if(min(loss) < max(loss), regr_r2(loss, flow_squared), NULL)",
        flow_varies="min(flow_squared) < max(flow_squared)",
    )
    return fits.filter(f"readings >= {min_readings:d} AND flow_varies").drop(
        "flow_varies"
    )
