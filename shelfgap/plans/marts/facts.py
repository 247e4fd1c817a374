"""The three fact tables, deduplicated to one row per series and date, with period-over-period changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from shelfgap.functions.dates import month_start
from shelfgap.functions.numbers import finite_or_null
from shelfgap.operators.latest import repartition_by_series, newest
from shelfgap.operators.merge import filter_changed_keys
from shelfgap.operators.series import date_window, with_pct_changes
from shelfgap.sources.schemas import ARRIVAL_ORDER

WEEKS_PER_YEAR = 52
MONTHS_PER_YEAR = 12
ROLLING_WEEKS = 13

PRICE_LAGS = {"wow_change_pct": 1, "yoy_change_pct": WEEKS_PER_YEAR}
INDEX_LAGS = {"yoy_inflation_pct": MONTHS_PER_YEAR, "mom_change_pct": 1}


def fetched_before(cutoff: date) -> Column:
    """Return a predicate for rows fetched before 00:00 UTC on `cutoff`."""
    return col("fetched_at") < lit(cutoff).cast("timestamp_ntz")


def gathered(
    raw_df: DataFrame,
    series_key: str,
    in_order: bool = False,
    period: Column | None = None,
) -> DataFrame:
    """Repartition raw prices or indices by `series_key`, so building their fact table needs no further shuffle.

    Fetches with different `period` values are never deduplicated against each other.
    """
    return repartition_by_series(
        raw_df, [series_key, "obs_date"], ARRIVAL_ORDER, in_order, period
    )


def normalize_prices(prices: DataFrame) -> DataFrame:
    """Map raw prices to the fact table's column names, replacing non-finite values with null."""
    price = finite_or_null(col("price_usd")).alias("price_usd")
    return prices.select(
        col("obs_date").alias("date"), "commodity", price, *ARRIVAL_ORDER
    )


def normalize_indices(indices: DataFrame) -> DataFrame:
    """Map raw indices to the fact table's column names, replacing non-finite values with null."""
    cpi_index = finite_or_null(col("cpi_index")).alias("cpi_index")
    return indices.select(
        col("obs_date").alias("date"), "category", cpi_index, "idbank", *ARRIVAL_ORDER
    )


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the most recently fetched price for each commodity and date, even if it is null."""
    latest_df = newest(
        normalize_prices(prices), ["commodity", "date"], ARRIVAL_ORDER, ["price_usd"]
    )
    return latest_df.select("date", "commodity", "price_usd")


def with_price_metrics(weekly_prices: DataFrame) -> DataFrame:
    """Add the weekly change, yearly change and rolling mean. Expects one row per commodity and date."""
    rolling_window = date_window(["commodity"]).rowsBetween(1 - ROLLING_WEEKS, 0)
    rolling_avg_df = weekly_prices.withColumn(
        "rolling_13w_avg", avg("price_usd").over(rolling_window)
    )
    metrics_df = with_pct_changes(
        rolling_avg_df, ["commodity"], "price_usd", PRICE_LAGS
    )
    return metrics_df.select(*weekly_prices.columns, *PRICE_LAGS, "rolling_13w_avg")


def fact_commodities(prices: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Build weekly price metrics, optionally limited to the commodities in the single-column DataFrame `only`.

    Rows are deduplicated by commodity and date before being partitioned by commodity, so frequently
    polled commodities do not skew the window partitions.
    """
    return with_price_metrics(_filter_series(current_prices(prices), "commodity", only))


def with_index_metrics(monthly_indices: DataFrame, key: str = "category") -> DataFrame:
    """Add yearly and monthly inflation. Expects one row per series and date."""
    return with_pct_changes(monthly_indices, [key], "cpi_index", INDEX_LAGS)


def fact_inflation(indices: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Build yearly and monthly inflation from each month's latest fetch. `only` optionally limits the categories."""
    latest_df = newest(
        normalize_indices(indices),
        ["category", "date"],
        ARRIVAL_ORDER,
        ["cpi_index", "idbank"],
    )
    return with_index_metrics(
        _filter_series(latest_df, "category", only).select(
            "date", "category", "cpi_index", "idbank"
        )
    )


def monthly_rates(daily_rates: DataFrame) -> DataFrame:
    """Aggregate finite daily rates by month into a day count, a mean rate and its year-over-year change.

    The window is unpartitioned because there is a single series, but it processes only one row per month.
    """
    monthly_df = (
        daily_rates.where(finite_or_null(col("fx_eur_usd")).isNotNull())
        .groupBy(month_start(col("date")).alias("date"))
        .agg(count("*").alias("day_count"), avg("fx_eur_usd").alias("fx_eur_usd"))
    )
    return with_pct_changes(
        monthly_df, [], "fx_eur_usd", {"yoy_change_pct": MONTHS_PER_YEAR}
    )


def fact_fx(rates: DataFrame) -> DataFrame:
    """Build the monthly mean exchange rate (USD per EUR) and its year-over-year change."""
    return monthly_rates(rates.withColumnRenamed("obs_date", "date")).drop("day_count")


def _filter_series(df: DataFrame, key: str, keys_df: DataFrame | None) -> DataFrame:
    """Filter to `keys_df`, if given. The join follows deduplication to avoid skew and shares the windows' shuffle."""
    return (
        df
        if keys_df is None
        else filter_changed_keys(df, keys_df.toDF(key), [key]).select(*df.columns)
    )
