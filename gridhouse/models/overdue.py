"""Estimate the risk that a scheduled work order becomes overdue."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.literals import literal
from gridhouse.operators.scratch import materialize, new_scratch_path

# Use only features known at scheduling time. Strings are one-hot encoded; numbers stay numeric.
FEATURES = {
    "type": "string(maintenance_type_id)",
    "type_category": "category",
    "priority": "lower(type_level)",
    "on_weekend": "weekday(scheduled_date) >= 5",
    "has_plan": "planned_duration_hours > 0 IS TRUE",
    "log_hours": "nvl(ln(double(planned_duration_hours)), 0D)",
}
_NUM_FEATURES = 4096
_REGULARISATION = 0.01
_MAX_ITERATIONS = 30


def score_overdue_risk(orders: DataFrame, first_day: date) -> DataFrame:
    """Train on orders scheduled before `first_day` and predict a `risk` for the remaining orders.

    `orders` has one row per work order, with its type's `category` and `type_level` if known.
    The model is a logistic regression. It cannot be fitted on single-class training data, in which
    case every order gets the Laplace-smoothed overdue rate.
    """
    output_cols = ["work_order_id", "scheduled_date", "overdue_flag"]
    features_df = orders.filter("scheduled_date IS NOT NULL").selectExpr(
        *output_cols, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_FEATURES
    )
    examples = hasher.transform(materialize(features_df, "work-orders"))
    train_filter = f"scheduled_date < {literal(first_day)}"
    train_df = examples.filter(train_filter).selectExpr(
        "features", "double(overdue_flag) AS label"
    )
    scoring_df = examples.filter(f"NOT {train_filter}")

    train_count, overdue_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if overdue_count in (0, train_count):
        return scoring_df.select(
            *output_cols, F.lit((overdue_count + 1) / (train_count + 2)).alias("risk")
        )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which would be serialized into every scoring task; that fails once the session has observed
    # a metric.
    path = new_scratch_path(orders.sparkSession, "overdue-model")
    LogisticRegression(regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS).fit(
        train_df
    ).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(scoring_df).select(
        *output_cols, vector_to_array("probability")[1].alias("risk")
    )
