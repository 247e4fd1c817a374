"""Commodity price analytics. All transformations reuse the price fact table's single shuffle by commodity."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    first,
    lag,
    lead,
    lit,
    median,
    month,
    row_number,
    sequence,
    stddev_samp,
    try_divide,
    when,
    year,
)

from shelfgap import defaults
from shelfgap.functions.numbers import finite_or_null, pct_change
from shelfgap.functions.regression import LinearFit
from shelfgap.functions.rules import risk_level
from shelfgap.operators.latest import newest
from shelfgap.operators.series import date_window, value_at_month_offset
from shelfgap.plans.marts.facts import WEEKS_PER_YEAR
from shelfgap.plans.reports.charts import get_monthly_prices

MAX_RATE_AGE_DAYS = 7
MIN_SHARED_WEEKS = 26


def prices_in_eur(commodities: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert prices to euros using the latest valid daily rate that is at most a week old.

    Each rate is exploded over the days it is valid for. This turns the as-of join into an equi-join
    against at most one row per calendar day, which is safe to broadcast.
    """
    age_days = explode(sequence(lit(0), lit(MAX_RATE_AGE_DAYS))).alias("age")
    candidate_rates = (
        rates.where(finite_or_null(col("fx_eur_usd")) > 0)
        .select(col("obs_date").alias("fx_date"), "fx_eur_usd", age_days)
        .select(date_add("fx_date", "age").alias("date"), "fx_date", "fx_eur_usd")
    )
    price_eur = (col("price_usd") / col("fx_eur_usd")).alias("price_eur")
    return commodities.join(
        broadcast(newest(candidate_rates, ["date"], ["fx_date"])), "date", "left"
    ).select("commodity", "date", "price_usd", "fx_date", "fx_eur_usd", price_eur)


def price_rebase_100(commodities: DataFrame) -> DataFrame:
    """Rebase monthly prices to 100 in each commodity's first month, making them comparable across units."""
    history_window = date_window(["commodity"]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    price_index = (
        try_divide(col("price_usd"), first("price_usd").over(history_window)) * 100
    )
    return get_monthly_prices(commodities).withColumns(
        {"base_date": first("date").over(history_window), "price_index": price_index}
    )


def price_seasonality(commodities: DataFrame) -> DataFrame:
    """Compute the median month-over-month change and number of increases per commodity and month of the year.

    Using the median keeps a one-off shock or bad quote from being mistaken for seasonality.
    """
    price = col("price_usd")
    return (
        get_monthly_prices(commodities.where(price > 0))
        .withColumn(
            "change", pct_change(price, value_at_month_offset(price, ["commodity"], -1))
        )
        .where(col("change").isNotNull())
        .groupBy("commodity", month("date").cast("long").alias("month"))
        .agg(
            count("*").alias("year_count"),
            count_if(col("change") > 0).alias("rise_count"),
            median("change").alias("median_change_pct"),
        )
    )


def price_volatility(commodities: DataFrame) -> DataFrame:
    """Compute annualised volatility, maximum run-up and maximum drawdown per commodity and year."""
    price = when(col("price_usd") > 0, col("price_usd"))
    running_high = col("high")
    year_to_date = date_window(["commodity", "year"]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        commodities.withColumn("year", year("date").cast("long"))
        .withColumns(
            {
                "low": F.min(price).over(year_to_date),
                "high": F.max(price).over(year_to_date),
            }
        )
        .groupBy("commodity", "year")
        .agg(
            count("wow_change_pct").alias("change_count"),
            (stddev_samp("wow_change_pct") * math.sqrt(WEEKS_PER_YEAR)).alias(
                "volatility_pct"
            ),
            F.max(pct_change(price, col("low"))).alias("max_rise_pct"),
            F.max((running_high - price) / running_high * 100).alias("max_fall_pct"),
        )
    )


def benchmark_comovement(commodities: DataFrame) -> DataFrame:
    """Compute the correlation and beta of each commodity's weekly changes against each benchmark.

    The benchmarks are a small fixed set with one row per date each, so they are broadcast.
    """
    changes = commodities.where(col("wow_change_pct").isNotNull()).select(
        "commodity", "date", "wow_change_pct"
    )
    benchmarks = changes.where(col("commodity").isin(*defaults.BENCHMARKS)).toDF(
        "benchmark", "date", "market"
    )
    fit = LinearFit(col("market"), col("wow_change_pct"), MIN_SHARED_WEEKS)
    return (
        changes.join(broadcast(benchmarks), "date")
        .where(col("commodity") != col("benchmark"))
        .groupBy("commodity", "benchmark")
        .agg(
            fit.point_count.alias("point_count"),
            fit.correlation.alias("correlation"),
            fit.slope.alias("beta"),
        )
        .where(col("point_count") >= MIN_SHARED_WEEKS)
    )


def risk_band_transitions(commodities: DataFrame) -> DataFrame:
    """Return each commodity's risk level transitions, with the number of weeks spent at the new level."""
    commodity_window = date_window(["commodity"])
    unbounded_window = commodity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "previous_level": lag("risk_level").over(commodity_window),
        "place": row_number().over(commodity_window),
        "end": count("*").over(unbounded_window) + 1,
    }
    duration_weeks = coalesce(lead("place").over(commodity_window), "end") - col(
        "place"
    )
    return (
        commodities.where(col("yoy_change_pct").isNotNull())
        .withColumn("yoy_pct", bround("yoy_change_pct", 1))
        .withColumn("risk_level", risk_level(col("yoy_pct")))
        .withColumns(window_cols)
        .where(~col("risk_level").eqNullSafe(col("previous_level")))
        .select(
            "commodity",
            "date",
            "yoy_pct",
            "risk_level",
            "previous_level",
            duration_weeks.alias("week_count"),
        )
    )
