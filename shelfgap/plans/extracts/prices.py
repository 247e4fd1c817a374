"""Extract weekly closing prices in USD from price bars."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfgap.functions.dates import wall_clock_day
from shelfgap.functions.numbers import finite_or_null
from shelfgap.functions.rules import to_dollars
from shelfgap.operators.latest import repartition_by_series, newest
from shelfgap.plans.extracts.rates import in_lookback
from shelfgap.sources.schemas import ARRIVAL_ORDER


def extract_valid_closes(bars: DataFrame) -> DataFrame:
    """Return bars with a finite close price and a valid date, using the market's local date."""
    day = wall_clock_day(col("bar_time")).alias("date")
    closes = bars.where(finite_or_null(col("close_price")).isNotNull())
    return closes.select("ticker", day, "close_price", *ARRIVAL_ORDER).where(
        col("date").isNotNull()
    )


def get_latest_closes(
    bars: DataFrame, run_date: date, gather: bool = False
) -> DataFrame:
    """Return the most recently fetched valid close per ticker and date in the lookback window."""
    closes = extract_valid_closes(bars).where(in_lookback(col("date"), run_date))
    keys = ["ticker", "date"]
    return newest(
        repartition_by_series(closes, keys, ARRIVAL_ORDER) if gather else closes,
        keys,
        ARRIVAL_ORDER,
    )


def convert_closes_to_usd_prices(closes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Map closes to commodities and convert them to USD, dropping unknown tickers."""
    price = to_dollars(col("close_price"), col("in_cents")).alias("price_usd")
    return closes.join(tickers, "ticker").select(
        "commodity", "date", price, *ARRIVAL_ORDER
    )


def extract_weekly_prices(
    bars: DataFrame, tickers: DataFrame, run_date: date, gather: bool = False
) -> DataFrame:
    """Return one USD price per commodity and date.

    Bars are deduplicated before the ticker lookup, so a heavily polled ticker cannot skew the join.
    With `gather`, both steps share one shuffle, at the cost of scanning the bars more than once.
    """
    return convert_closes_to_usd_prices(
        get_latest_closes(bars, run_date, gather), tickers
    )


def skipped_tickers(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the tickers that have no extracted price because their bars were missing or unreadable."""
    priced_commodities = prices.select("commodity").distinct()
    return tickers.join(priced_commodities, "commodity", "left_anti").select(
        "commodity", "ticker"
    )
