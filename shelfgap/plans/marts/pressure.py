"""The two marts: cost pressure per category and commodity, and short-term price momentum."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shelfgap.functions.dates import month_start
from shelfgap.functions.numbers import finite_or_null
from shelfgap.functions.rules import squeeze_score
from shelfgap.operators.merge import prefilter_by_key_hash
from shelfgap.operators.series import get_latest_rows, month_end_rows, with_pct_changes
from shelfgap.operators.skew import salted_join

PAIR_KEY = ("inflation_category", "commodity")
INFLATION_COLUMNS = ("date", "inflation_category", "cpi_index", "yoy_inflation_pct")
# Each category-commodity pair fans out to one row per month.
PAIRS_PER_TASK = 500

MOMENTUM_WEEKS = 16
MOMENTUM_LAGS = {"change_4w_pct": 4, "change_12w_pct": 12}


def join_bridge(monthly_df: DataFrame, bridge: DataFrame, join_key: str) -> DataFrame:
    """Join monthly rows to the bridge table on `join_key` (category or commodity), giving one row per pair and month.

    Only join keys detected as skewed are salted, each across as many tasks as its pair count requires.
    """
    joined_df = salted_join(
        bridge.distinct(),
        monthly_df,
        [join_key],
        PAIR_KEY,
        piece_rows=PAIRS_PER_TASK,
        measured_on=bridge,
    )
    return joined_df.select(
        *monthly_df.columns, *[name for name in bridge.columns if name != join_key]
    )


def get_monthly_pair_inflation(inflation: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return monthly category inflation for each category-commodity pair in the bridge table."""
    category_inflation = inflation.withColumnRenamed(
        "category", "inflation_category"
    ).select(*INFLATION_COLUMNS)
    return join_bridge(category_inflation, bridge, "inflation_category")


def filter_to_months(inflation: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter inflation to the months in the single-column `dates_df`. Distinct months are few enough to broadcast."""
    months_df = (
        dates_df.toDF("day").select(month_start(col("day")).alias("date")).distinct()
    )
    return inflation.join(broadcast(months_df), "date", "left_semi")


def get_monthly_costs(commodities: DataFrame, stored: bool = False) -> DataFrame:
    """Return each commodity's price and yearly change from its last week in each month, even if they are null."""
    return month_end_rows(commodities, ["commodity"], stored).select(
        "date",
        "commodity",
        col("price_usd").alias("commodity_price_usd"),
        col("yoy_change_pct").alias("commodity_yoy_pct"),
    )


def compute_squeeze_scores(
    pair_inflation: DataFrame,
    commodities: DataFrame,
    fx: DataFrame,
    stored: bool = False,
) -> DataFrame:
    """Add the commodity price, exchange rate and squeeze score to the output of `get_monthly_pair_inflation`.

    Months without a price are dropped; months without an exchange rate are kept. The cost join key includes the month,
    which avoids skew from commodities mapped to many categories. Only the rates (one row per month) are broadcast.
    With `stored` facts, rows are range-partitioned by date for writing before the remaining columns widen them.
    """
    costs = get_monthly_costs(commodities, stored)
    rates = fx.select("date", "fx_eur_usd", col("yoy_change_pct").alias("fx_yoy_pct"))
    score = squeeze_score(col("commodity_yoy_pct"), col("yoy_inflation_pct"))
    joined_df = pair_inflation.join(
        costs.where(col("commodity_price_usd").isNotNull()), ["commodity", "date"]
    )
    if stored:
        joined_df = joined_df.repartitionByRange("date", *PAIR_KEY)
    return joined_df.join(broadcast(rates), "date", "left").select(
        *INFLATION_COLUMNS,
        *costs.columns[1:],
        *rates.columns[1:],
        score.alias("cost_squeeze_score")
    )


def category_pressure(
    commodities: DataFrame,
    inflation: DataFrame,
    fx: DataFrame,
    bridge: DataFrame,
    stored: bool = False,
    price_days: DataFrame | None = None,
) -> DataFrame:
    """Score how far input cost growth exceeds retail inflation, per month, category and commodity.

    With `stored` facts, series and months that cannot match in the joins are filtered out at read time.
    `price_days` optionally lists every price `obs_date`, which avoids an extra scan of the commodity facts.
    """
    if stored:
        dates_df = (
            commodities.select("date")
            if price_days is None
            else price_days.select("obs_date")
        )
        inflation = filter_to_months(inflation, dates_df)
        inflation = prefilter_by_key_hash(
            inflation, "category", bridge.select("inflation_category")
        )
        commodities = prefilter_by_key_hash(
            commodities, "commodity", bridge.select("commodity")
        )
    return compute_squeeze_scores(
        get_monthly_pair_inflation(inflation, bridge.select(*PAIR_KEY)),
        commodities,
        fx,
        stored,
    )


def filter_non_null_changes(pressure: DataFrame) -> DataFrame:
    """Keep rows where both the cost change and the inflation rate are non-null."""
    return pressure.where(
        col("commodity_yoy_pct").isNotNull() & col("yoy_inflation_pct").isNotNull()
    )


def filter_finite_changes(pressure: DataFrame) -> DataFrame:
    """Like `filter_non_null_changes`, but also drop non-finite (overflowed) values, which break model fitting."""
    cost_yoy = finite_or_null(col("commodity_yoy_pct"))
    inflation_yoy = finite_or_null(col("yoy_inflation_pct"))
    return pressure.where(cost_yoy.isNotNull() & inflation_yoy.isNotNull())


def momentum(commodities: DataFrame, stored: bool = False) -> DataFrame:
    """Return each commodity's latest 16 weeks with their 4-week and 12-week changes.

    Both changes are computed within those 16 weeks only; the weekly change and rolling mean use the full history.
    """
    weekly_df = commodities.select(
        "date", "commodity", "price_usd", "wow_change_pct", "rolling_13w_avg"
    )
    recent_df = get_latest_rows(weekly_df, ["commodity"], MOMENTUM_WEEKS, stored)
    return with_pct_changes(recent_df, ["commodity"], "price_usd", MOMENTUM_LAGS)
