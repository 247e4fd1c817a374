"""Magnitude and timing of input cost pass-through to shelf prices.

Each category-commodity pair has one row per month, so each analysis needs one evenly distributed shuffle by pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dayofmonth, inline_outer, lag, struct

from shelfgap import defaults
from shelfgap.functions.dates import month_index
from shelfgap.functions.numbers import pct_change
from shelfgap.functions.regression import LinearFit
from shelfgap.operators.latest import top_row_per_key
from shelfgap.operators.series import date_window, month_window, value_at_month_offset
from shelfgap.plans.marts.facts import MONTHS_PER_YEAR
from shelfgap.plans.marts.pressure import PAIR_KEY

MIN_POINTS = 12
MIN_ROLLING_POINTS = 6
MAX_LAG_MONTHS = 12
SHOCK_PCT = defaults.RISK_THRESHOLDS["Critical"]
MONTHS_TO_REACT = 6


def cost_cpi_correlation(pressure: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares fit of inflation against cost changes for each pair."""
    fit = LinearFit(col("commodity_yoy_pct"), col("yoy_inflation_pct"), MIN_POINTS)
    return pressure.groupBy(*PAIR_KEY).agg(
        fit.point_count.alias("point_count"),
        fit.correlation.alias("correlation"),
        fit.slope.alias("slope"),
        fit.intercept.alias("intercept"),
    )


def rolling_cost_cpi_correlation(pressure: DataFrame) -> DataFrame:
    """Correlate cost changes with inflation per pair and month, over the trailing 12 calendar months."""
    trailing_year = month_window(PAIR_KEY).rangeBetween(1 - MONTHS_PER_YEAR, 0)
    fit = LinearFit(
        col("commodity_yoy_pct"),
        col("yoy_inflation_pct"),
        MIN_ROLLING_POINTS,
        over=trailing_year,
    )
    return pressure.select(
        "date",
        *PAIR_KEY,
        fit.point_count.alias("point_count"),
        fit.correlation.alias("correlation")
    )


def pass_through_lag(pressure: DataFrame) -> DataFrame:
    """Find the lag of 0 to 12 months that maximises the correlation of cost changes and inflation for each pair.

    All lagged months fall within the preceding 12 rows, so a window avoids a self-join.
    """
    cost_point = struct(
        month_index(col("date")).alias("cost_month"),
        col("commodity_yoy_pct").alias("cost"),
    )
    lagged_costs = array(
        *[
            lag("own", offset).over(date_window(PAIR_KEY))
            for offset in range(MAX_LAG_MONTHS + 1)
        ]
    )
    fit = LinearFit(col("cost"), col("yoy_inflation_pct"), MIN_POINTS)
    lag_correlations = (
        pressure.withColumn("own", cost_point)
        .withColumn("earlier", lagged_costs)
        .select(*PAIR_KEY, "date", "yoy_inflation_pct", inline_outer("earlier"))
        .withColumn(
            "lag_months", (month_index(col("date")) - col("cost_month")).cast("long")
        )
        .where(col("lag_months") <= MAX_LAG_MONTHS)
        .dropna(subset=["cost", "yoy_inflation_pct"])
        .groupBy(*PAIR_KEY, "lag_months")
        .agg(
            fit.point_count.alias("point_count"),
            fit.correlation.alias("correlation"),
            fit.slope.alias("slope"),
        )
        .where(col("correlation").isNotNull())
    )
    # Round correlations to ignore floating-point noise, then break ties by the shortest lag.
    return top_row_per_key(
        lag_correlations, PAIR_KEY, [F.round("correlation", 9), -col("lag_months")]
    )


def shock_absorption(pressure: DataFrame, inflation: DataFrame) -> DataFrame:
    """Compute the share not passed through to shelf prices for each month a YoY cost change rose above 30 percent.

    The CPI change is measured from the start of the YoY comparison period to six months after the shock.
    """
    cost_yoy = col("commodity_yoy_pct")
    cpi = col("cpi_index")
    shocks = pressure.withColumn(
        "month_before", value_at_month_offset(cost_yoy, PAIR_KEY, -1)
    ).where((cost_yoy > SHOCK_PCT) & (col("month_before") <= SHOCK_PCT))
    cpi_before, cpi_after = (
        value_at_month_offset(cpi, ["category"], months)
        for months in (-MONTHS_PER_YEAR, MONTHS_TO_REACT)
    )
    cpi_changes = inflation.where(dayofmonth("date") == 1).select(
        col("category").alias("inflation_category"),
        "date",
        pct_change(cpi_after, cpi_before).alias("cpi_change_pct"),
    )
    absorbed_share = (1 - col("cpi_change_pct") / cost_yoy).alias("absorbed_share")
    return shocks.join(cpi_changes, ["inflation_category", "date"], "left").select(
        "date", *PAIR_KEY, cost_yoy, "cpi_change_pct", absorbed_share
    )
