"""Forecast each category's YoY inflation three months ahead with a ridge regression pooled across categories."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
)

from shelfgap.functions.dates import month_start
from shelfgap.functions.numbers import clip, finite_or_null
from shelfgap.models import outlook
from shelfgap.models.outlook import COST_LAGS, HORIZON_MONTHS, SHELF_LAGS, clip_feature
from shelfgap.operators.series import month_window
from shelfgap.plans.marts.pressure import join_bridge

FEATURES = (*SHELF_LAGS, *COST_LAGS)
RIDGE = 1e-3
# The label (change in the inflation rate over the horizon) is clipped to this many percentage points.
MAX_MOVE = 10.0


def examples(
    inflation: DataFrame, commodities: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Build an example for each month with a known inflation rate. `label` is the rate's change from `start`."""
    costs = (
        join_bridge(outlook.cost_features(commodities), bridge, "commodity")
        .groupBy(
            col("inflation_category").alias("category"), col("date").alias("month")
        )
        .agg(*[avg(clip_feature(col(name))).alias(name) for name in COST_LAGS])
    )
    horizon_window = month_window(["category"]).rangeBetween(
        HORIZON_MONTHS, HORIZON_MONTHS
    )
    future_rates = map_from_entries(
        collect_list(struct("date", "yoy_inflation_pct")).over(horizon_window)
    )
    start_rate = coalesce(
        finite_or_null(col("shelf_12m")),
        finite_or_null(col("yoy_inflation_pct")),
        lit(0.0),
    )
    return (
        outlook.shelf_features(inflation)
        .where(col("yoy_inflation_pct").isNotNull())
        .withColumn("actual_yoy_pct", future_rates[add_months("date", HORIZON_MONTHS)])
        .withColumn("month", month_start(col("date")))
        .join(costs, ["category", "month"], "left")
        .select(
            "category",
            "date",
            "yoy_inflation_pct",
            "actual_yoy_pct",
            start_rate.alias("start"),
            clip(finite_or_null(col("actual_yoy_pct") - start_rate), MAX_MOVE).alias(
                "label"
            ),
            outlook.assemble_features([clip_feature(col(name)) for name in FEATURES]),
        )
    )


def train(cases: DataFrame, holdout_start: date) -> LinearRegressionModel:
    """Fit on outcomes known before the holdout. With no training data, the model forecasts no change."""
    training_set = outlook.build_training_set(
        cases, holdout_start, len(FEATURES), neutral_labels=[0.0]
    )
    return LinearRegression(regParam=RIDGE, solver="normal").fit(training_set)


def predict(model: LinearRegressionModel, cases: DataFrame) -> DataFrame:
    """Return each example's forecast, current rate and actual future rate, if known."""
    forecast = (col("start") + col("prediction")).alias("forecast_yoy_pct")
    return model.transform(cases).select(
        "category", "date", "yoy_inflation_pct", "actual_yoy_pct", forecast
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute the mean absolute error of the model and of a no-change baseline on known outcomes."""
    actual = col("actual_yoy_pct")
    metrics = predictions.agg(
        count(actual).alias("cases"),
        avg(F.abs(actual - col("forecast_yoy_pct"))).alias("mean_absolute_error"),
        avg(F.abs(actual - col("yoy_inflation_pct"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return metrics.first().asDict()
