"""Queries that train models on the current records in a landing directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from gridhouse.models.load import forecast_loads, aggregate_hourly_loads
from gridhouse.models.losses import fit_line_losses
from gridhouse.models.overdue import score_overdue_risk
from gridhouse.sources import tables
from gridhouse.sources.assets import LINE, SUBSTATION, asset_type_in
from gridhouse.sources.landing import Landing


def load_forecast(
    spark: SparkSession, landing_dir: str, *, first_day: date = date(2026, 1, 21)
) -> DataFrame:
    """Forecast hourly substation load from `first_day` onward, alongside the actual load.

    The model learns daily and weekly seasonality only from data before that day. `baseline_mw` is
    the simple mean used as a benchmark.
    """
    readings = Landing(spark, landing_dir).current(tables.MEASUREMENT)
    hourly_loads = aggregate_hourly_loads(readings.filter(asset_type_in([SUBSTATION])))
    return forecast_loads(hourly_loads, first_day)


def line_loss_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit each line's losses as a fixed loss plus a term quadratic in its flow.

    A poor fit, or a coefficient that is an outlier among similar lines, suggests a degraded line or
    a faulty meter.
    """
    landing = Landing(spark, landing_dir)
    readings = landing.current(tables.MEASUREMENT)
    return fit_line_losses(readings.filter(asset_type_in([LINE])))


def overdue_risk_model(
    spark: SparkSession, landing_dir: str, *, first_day: date = date(2026, 1, 15)
) -> DataFrame:
    """Predict the overdue risk of each work order scheduled on or after `first_day`.

    The model is trained on earlier orders and uses only features known at scheduling time: the
    type, the planned hours and the date.
    """
    landing = Landing(spark, landing_dir)
    maintenance_types = (
        landing.current(tables.TYPE_CATALOG)
        .filter(tables.MAINTENANCE_TYPES.where)
        .selectExpr("type_id AS maintenance_type_id", "category", "type_level")
    )
    orders = landing.current(tables.WORK_ORDER).join(
        maintenance_types, "maintenance_type_id", "left"
    )
    return score_overdue_risk(orders, first_day)
