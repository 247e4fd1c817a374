"""Features for three-month-ahead forecasts. Each uses only data dated in the same month or earlier.

Most of the year-over-year (YoY) change three months from now is already known from the last nine months,
so the models only need to predict the remaining quarter.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    explode,
    get,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from shelfgap.functions.numbers import clip, finite_or_null, null_to_zero
from shelfgap.operators.series import date_window, month_end_rows, with_pct_changes

HORIZON_MONTHS = 3

COST_LAGS = {"cost_12m": 52, "cost_9m": 39, "cost_6m": 26, "cost_3m": 13}
SHELF_LAGS = {
    "shelf_12m": 12,
    "shelf_9m": 9,
    "shelf_6m": 6,
    "shelf_3m": 3,
    "shelf_1m": 1,
}

# An index value that deviates from its trailing three-row median by at least this fraction is treated as a data error.
MAX_INDEX_JUMP = 0.2
# Percent changes are clipped to this limit: larger values add no information and must not dominate a fit.
MAX_CHANGE = 100.0


def cost_features(commodities: DataFrame) -> DataFrame:
    """Return each commodity's price and `COST_LAGS` percent changes as of the last week of each month."""
    weekly = with_pct_changes(
        commodities.select("commodity", "date", "price_usd"),
        ["commodity"],
        "price_usd",
        COST_LAGS,
    )
    return month_end_rows(weekly, ["commodity"])


def shelf_features(inflation: DataFrame) -> DataFrame:
    """Return published inflation and the `SHELF_LAGS` percent changes of the cleaned CPI per category and date."""
    index = when(col("cpi_index") > 0, col("cpi_index"))
    trailing_values = array(
        index,
        *[lag(index, offset).over(date_window(["category"])) for offset in (1, 2)]
    )
    median = get("recent", shiftright(size("recent"), 1))
    levels = inflation.withColumn(
        "recent", sort_array(array_compact(trailing_values))
    ).select(
        "category",
        "date",
        "yoy_inflation_pct",
        when(F.abs(index / median - 1) < MAX_INDEX_JUMP, index)
        .otherwise(median)
        .alias("level"),
    )
    return with_pct_changes(levels, ["category"], "level", SHELF_LAGS).drop("level")


def clip_feature(change: Column, limit: float = MAX_CHANGE) -> Column:
    """Replace null and non-finite values with zero and clip to `[-limit, limit]`."""
    return clip(null_to_zero(finite_or_null(change)), limit)


def assemble_features(columns: Sequence[Column]) -> Column:
    """Assemble `columns` into the `features` vector expected by Spark ML estimators."""
    return array_to_vector(array(*columns)).alias("features")


def build_training_set(
    examples: DataFrame,
    holdout_start: date,
    feature_count: int,
    neutral_labels: Sequence[float],
) -> DataFrame:
    """Select `features` and `label` for the examples whose outcome was known before the holdout.

    Adds an all-zero placeholder for each of `neutral_labels`. These determine the fit only if there is no other data.
    """
    is_before_holdout = add_months("date", HORIZON_MONTHS) < holdout_start
    placeholders = examples.sparkSession.range(1, numPartitions=1).select(
        assemble_features([lit(0.0)] * feature_count),
        explode(lit(list(neutral_labels))),
    )
    return (
        examples.where(is_before_holdout & col("label").isNotNull())
        .select("features", "label")
        .union(placeholders)
    )
