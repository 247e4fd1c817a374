"""Detect trend and volatility regimes in each commodity's price history to identify when shocks occurred."""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    datediff,
    element_at,
    expm1,
    greatest,
    lag,
    lit,
    log,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from shelfgap import defaults
from shelfgap.functions.numbers import finite_or_null, pct_change
from shelfgap.functions.rules import first_matching_label
from shelfgap.functions.vectors import dot, vector_sum
from shelfgap.models.solvers import find_regime_starts
from shelfgap.operators.series import date_window
from shelfgap.plans.marts.facts import WEEKS_PER_YEAR
from shelfgap.plans.quality.audits import DAYS_PER_WEEK, YEAR_IN_DAYS, with_spike_reason

MIN_REGIME_WEEKS = 8
# BIC penalty for a regime's start, mean and variance. It falsely splits about 1 in 100 random walks.
PENALTY_PER_LOG = 3.0
# Volatility floor: smaller weekly returns reflect quote granularity rather than lower volatility.
MIN_VOLATILITY = 0.002
# Number of series solved per batch, sized so that their arrays fit in the CPU cache.
SERIES_BATCH_SIZE = 64

# A regime is labelled rising or falling when its total return exceeds this many standard errors.
TREND_STANDARD_ERRORS = 2.0
# A shock is a rising regime whose annualised growth, in percent, exceeds this threshold.
SHOCK_PCT = defaults.RISK_THRESHOLDS["Critical"]


def price_regimes(
    commodities: DataFrame, penalty: float = PENALTY_PER_LOG
) -> DataFrame:
    """Return one row per commodity and regime. Each regime starts on the previous regime's end date.

    Implausible prices are excluded, so a quote in cents is not detected as a regime. A commodity with a single
    valid price has one regime with no price change.
    """

    @pandas_udf("array<int>")
    def find_starts(series: pd.Series) -> pd.Series:
        returns = [values[1:] for values in series]
        starts = []
        for offset in range(0, len(returns), SERIES_BATCH_SIZE):
            starts += find_regime_starts(
                returns[offset : offset + SERIES_BATCH_SIZE],
                MIN_REGIME_WEEKS,
                penalty,
                MIN_VOLATILITY,
            )
        return pd.Series(starts, dtype=object)

    window = date_window(["commodity"])
    weeks = col("weeks")
    # Variance grows with time, so a return that spans a gap is scaled to its one-week equivalent.
    elapsed_weeks = datediff("date", lag("date").over(window)) / DAYS_PER_WEEK
    log_return = (log("price_usd") - log(lag("price_usd").over(window))) / sqrt(
        elapsed_weeks
    )
    series = (
        with_spike_reason(commodities)
        .where(col("reason").isNull())
        .withColumn("move", log_return)
        .groupBy("commodity")
        .agg(
            sort_array(collect_list(struct("date", "price_usd", "move"))).alias("weeks")
        )
        .withColumn(
            "bounds",
            concat(lit([0]), find_starts("weeks.move"), array(size(weeks) - 1)),
        )
    )
    regime_count = size("bounds") - 1
    start_indices = F.slice("bounds", 1, regime_count)
    end_indices = F.slice("bounds", 2, regime_count)
    regimes = zip_with(
        start_indices,
        end_indices,
        lambda start, end: F.slice(weeks, start + 1, end - start + 1),
    )
    return _summarise_regimes(
        series.select(
            "commodity",
            regime_count.alias("run_count"),
            posexplode(regimes).alias("run", "weeks"),
        )
    )


def _summarise_regimes(regimes: DataFrame) -> DataFrame:
    """Compute statistics over each regime's `weeks`. The first week's return belongs to the previous regime."""
    first = element_at("weeks", 1)
    last = element_at("weeks", -1)
    week_count = size("weeks") - 1
    returns = F.slice("weeks.move", 2, week_count)
    drift = col("drift")
    stddev = col("spread")
    sum_of_squares = greatest(
        dot(returns, returns) - try_divide(drift * drift, week_count), lit(0.0)
    )
    trend_threshold = TREND_STANDARD_ERRORS * stddev * sqrt(week_count)
    trend = first_matching_label(
        {"rising": drift > trend_threshold, "falling": drift < -trend_threshold}, "flat"
    )
    years = datediff(last["date"], first["date"]) / YEAR_IN_DAYS
    annualised_pct = finite_or_null(
        expm1(try_divide(log(last["price_usd"]) - log(first["price_usd"]), years)) * 100
    )
    return (
        regimes.withColumn("drift", vector_sum(returns))
        .withColumn(
            "spread", when(week_count > 1, sqrt(sum_of_squares / (week_count - 1)))
        )
        .select(
            "commodity",
            (col("run") + 1).cast("long").alias("regime_no"),
            first["date"].alias("start_date"),
            last["date"].alias("end_date"),
            week_count.cast("long").alias("week_count"),
            first["price_usd"].alias("start_price_usd"),
            last["price_usd"].alias("end_price_usd"),
            pct_change(last["price_usd"], first["price_usd"]).alias("change_pct"),
            annualised_pct.alias("yearly_trend_pct"),
            (stddev * math.sqrt(WEEKS_PER_YEAR) * 100).alias("volatility_pct"),
            trend.alias("trend"),
            ((trend == "rising") & (annualised_pct > SHOCK_PCT))
            .eqNullSafe(True)
            .alias("is_shock"),
            (col("run") + 1 == col("run_count")).alias("ongoing"),
        )
    )
