"""Data quality jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgap.defaults import NUTRITION_GRADES, RUN_DATE
from shelfgap.operators.merge import union_with_source
from shelfgap.plans.marts.facts import normalize_indices, normalize_prices
from shelfgap.plans.marts.jobs import build_all_marts
from shelfgap.plans.marts.star import load
from shelfgap.plans.quality import acceptance, audits, values
from shelfgap.plans.quality.documents import (
    PRODUCT_PAGE_KEYS,
    RequiredKeys,
    check_documents,
)
from shelfgap.session import resolve_output_folder
from shelfgap.sources.feeds import read_feed, is_successful_response
from shelfgap.sources.schemas import RAW_TABLES
from shelfgap.sources.tables import read_table


def check_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance checks on the raw tables."""
    return acceptance.check_raw_folder(spark, data_dir)


def check_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and run the acceptance checks on the written tables."""
    out_dir = resolve_output_folder(spark, out_dir)
    build_all_marts(spark, data_dir, out_dir)
    return acceptance.check_mart_folder(spark, out_dir)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables with exact counts and numeric ranges."""
    return union_with_source(
        "table_name",
        {
            name: values.profile(read_table(spark, data_dir, name))
            for name in RAW_TABLES
        },
    )


def check_required_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every tracked commodity and CPI series has at least one valid observation."""
    tickers = read_table(spark, data_dir, "commodity_tickers")
    prices = load(spark, data_dir, "commodity_prices")
    series = read_table(spark, data_dir, "cpi_series")
    indices = load(spark, data_dir, "cpi_indices")
    coverage_by_kind = {
        "commodity": values.check_series_coverage(
            tickers, prices, "commodity", "price_usd"
        ),
        "cpi": values.check_series_coverage(series, indices, "idbank", "cpi_index"),
    }
    return union_with_source("kind", coverage_by_kind)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside each column's accepted set, with their row counts."""
    tickers, series, bridge, prices, indices, products = (
        read_table(spark, data_dir, name)
        for name in (
            "commodity_tickers",
            "cpi_series",
            "category_bridge",
            "commodity_prices",
            "cpi_indices",
            "food_products",
        )
    )
    bars = read_feed(spark, data_dir, "price_bars")
    commodities = tickers.select("commodity")
    categories = series.select("category")
    grade_counts = values.value_counts(products, "nutriscore")
    violations = {
        "price_bars.ticker": values.count_unlisted_values(
            bars, "ticker", tickers.select("ticker")
        ),
        "commodity_prices.commodity": values.count_unlisted_values(
            prices, "commodity", commodities
        ),
        "category_bridge.commodity": values.count_unlisted_values(
            bridge, "commodity", commodities
        ),
        "category_bridge.inflation_category": values.count_unlisted_values(
            bridge, "inflation_category", categories
        ),
        "cpi_indices.idbank": values.count_unlisted_values(
            indices, "idbank", series.select("idbank")
        ),
        "food_products.nutriscore": grade_counts.where(
            ~col("value").isin(*NUTRITION_GRADES)
        ),
    }
    return union_with_source("subject", violations).withColumnRenamed(
        "value", "bad_value"
    )


def check_monotonic_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commodities whose price dates decrease in ingestion order."""
    return audits.date_decreases(read_table(spark, data_dir, "commodity_prices"))


def check_latest_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each commodity's latest price is within its expected range."""
    prices = load(spark, data_dir, "fact_commodities")
    tickers = load(spark, data_dir, "commodity_tickers")
    return values.check_latest_price_ranges(prices, tickers)


def check_json_contract(
    spark: SparkSession, data_dir: str, required: RequiredKeys = PRODUCT_PAGE_KEYS
) -> DataFrame:
    """Check each ingested catalogue page for required keys, distinguishing missing keys from null values."""
    pages = (
        read_feed(spark, data_dir, "product_responses")
        .where(is_successful_response())
        .select("response_id", "payload")
    )
    return (
        check_documents(pages, required)
        .distinct()
        .withColumnRenamed("item_count", "product_count")
    )


def classify_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each catalogue category with the keyword rules and flag possible misclassifications."""
    return values.audit_exposure_mapping(load(spark, data_dir, "dim_product"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing weeks and months, which shift the baseline of later year-over-year (YoY) changes."""
    gaps_by_kind = {
        "commodity": audits.find_gaps(
            read_table(spark, data_dir, "commodity_prices"), "commodity", "week"
        ),
        "category": audits.find_gaps(
            read_table(spark, data_dir, "cpi_indices"), "category", "month"
        ),
    }
    return union_with_source("kind", gaps_by_kind)


def yoy_base_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find YoY price changes whose baseline is not 52 weeks earlier, and compute the calendar-aligned change."""
    return audits.yoy_base_drift(load(spark, data_dir, "fact_commodities"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers across the full price history, such as quotes not converted from cents."""
    return audits.price_spikes(load(spark, data_dir, "fact_commodities"))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and size of revisions to each weekly price across fetches."""
    price_versions = normalize_prices(read_table(spark, data_dir, "commodity_prices"))
    return audits.summarize_revisions(price_versions, "commodity", "price_usd", "price")


def cpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and size of revisions to each monthly CPI value across releases."""
    return audits.summarize_revisions(
        normalize_indices(read_table(spark, data_dir, "cpi_indices")),
        "category",
        "cpi_index",
        "index",
    )


def stale_series(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    max_price_age_days: int = 56,
    max_index_age_days: int = 120,
) -> DataFrame:
    """Find stale series, whose outdated values still appear as the latest in rankings and findings."""
    prices = read_table(spark, data_dir, "commodity_prices")
    indices = read_table(spark, data_dir, "cpi_indices")
    stale_by_kind = {
        "commodity": audits.find_stale_series(
            prices, "commodity", "price_usd", run_date, max_price_age_days
        ),
        "category": audits.find_stale_series(
            indices, "category", "cpi_index", run_date, max_index_age_days
        ),
    }
    return union_with_source("kind", stale_by_kind)


def bridge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bridge table pairs are missing from the pressure mart or scored only on imputed values."""
    table_names = (
        "category_bridge",
        "cpi_indices",
        "commodity_prices",
        "mart_category_pressure",
    )
    return audits.bridge_coverage(
        *[load(spark, data_dir, name) for name in table_names]
    )
