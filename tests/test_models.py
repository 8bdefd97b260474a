"""Tests that evaluate the models on held-out data."""

import math
import random
from datetime import timedelta
from decimal import Decimal

from gridhouse.models import queries
from gridhouse.models.load import forecast_loads
from gridhouse.models.overdue import score_overdue_risk
from gridhouse.sources.tables import MEASUREMENT
from tests.support import (
    DuckDbReference,
    assert_same_rows,
    day,
    make_df,
    land,
    noon,
    collect_rows,
)

HOURLY_SCHEMA = "substation_id bigint, hour_start timestamp_ntz, actual_mw double"
ORDERS_SCHEMA = """work_order_id bigint, scheduled_date date, overdue_flag boolean,
    maintenance_type_id bigint, category string, type_level string,
    planned_duration_hours decimal(6,2)"""


def test_forecast_outperforms_substation_mean_baseline(spark, training_dir):
    forecasts = collect_rows(queries.load_forecast(spark, training_dir))
    expected = DuckDbReference(training_dir).select("*", "held_out_hourly_loads")
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(math.isfinite(row[4]) and row[4] >= 0 for row in forecasts)
    baseline_error, forecast_error = (
        sum(abs(row[2] - row[i]) for row in forecasts) for i in (3, 4)
    )
    assert len(forecasts) >= 100 and forecast_error <= 0.9 * baseline_error


def test_forecast_avoids_data_leakage_and_handles_zero_load(spark):
    def forecast(future_load):
        rows = [(1, noon(1), 40.0), (1, noon(2), 60.0), (2, noon(1), 0.0)]
        rows += [(substation_id, noon(9), future_load) for substation_id in (1, 2, 3)]
        hourly_df = make_df(spark, HOURLY_SCHEMA, rows)
        return collect_rows(
            forecast_loads(hourly_df, day(5)), "substation_id", "round(forecast_mw, 6)"
        )

    assert forecast(1.0) == forecast(900.0) == [(1, 50.0), (2, 0.0)]


def test_overdue_orders_get_higher_risk_scores(spark, training_dir):
    orders = collect_rows(queries.overdue_risk_model(spark, training_dir))
    expected = DuckDbReference(training_dir).select("*", "held_out_work_orders")
    assert_same_rows([order[:3] for order in orders], expected)
    assert all(0 <= order[3] <= 1 for order in orders)

    eval_orders = [order for order in orders if order[1] < day(31) + timedelta(days=3)]
    overdue_scores, on_time_scores = (
        [o[3] for o in eval_orders if o[2] is flag] for flag in (True, False)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in overdue_scores for b in on_time_scores
    )
    assert (
        len(eval_orders) >= 100
        and u_statistic / (len(overdue_scores) * len(on_time_scores)) >= 0.65
    )


def test_risk_scoring_handles_missing_history_and_unseen_type(spark):
    upcoming_orders = [(9, day(20), True, 77, None, None, None)]
    assert collect_rows(
        score_overdue_risk(make_df(spark, ORDERS_SCHEMA, upcoming_orders), day(15)),
        "risk",
    ) == [(0.5,)]
    training_orders = [
        (n, day(1), n % 2 == 0, n % 2, "Preventive", "Low", Decimal(n))
        for n in range(8)
    ]
    ((risk,),) = collect_rows(
        score_overdue_risk(
            make_df(spark, ORDERS_SCHEMA, training_orders + upcoming_orders), day(15)
        ),
        "risk",
    )
    assert 0 < risk < 1
