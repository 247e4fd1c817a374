"""Extract jobs.

Each `ingest_*` job overwrites one raw table in `out_dir` and returns the stored data. An empty extract leaves
the previous table in place, so that an upstream outage does not wipe the history. The code lists are copied along
with the prices and indices, so that `out_dir` contains everything the mart jobs need.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfgap.defaults import COUNTRY, RUN_DATE, TOP_PRODUCT_COUNT
from shelfgap.plans.extracts import indices, prices, products, rates, rejects
from shelfgap.session import resolve_output_folder, run_concurrently
from shelfgap.sources.feeds import read_bars, read_feed, is_successful_response
from shelfgap.sources.json_payloads import product_entries
from shelfgap.sources.schemas import PRODUCT_ATTRIBUTES
from shelfgap.sources.store import Table
from shelfgap.sources.tables import copy_code_list, read_table

log = logging.getLogger(__name__)


def ingest_fx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest the landed CSV responses into the raw table of daily EUR/USD rates."""
    extract = rates.extract_daily_rates(
        read_feed(spark, data_dir, "fx_responses"), run_date
    )
    return _replace_series(
        Table(spark, resolve_output_folder(spark, out_dir), "fx_rates"), extract
    )


def ingest_cpi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Ingest the landed XML responses into the raw table of labelled monthly price indices.

    Malformed documents, periods and numbers are dropped. With `strict`, they fail the job before it writes.
    """
    responses = read_feed(spark, data_dir, "cpi_responses")
    series = read_table(spark, data_dir, "cpi_series")
    if strict:
        rejects.raise_on_parse_errors(
            rejects.classify_index_records(responses, series, run_date)
        )
    extract = indices.with_row_ids(indices.monthly_indices(responses, series, run_date))
    stored = _replace_series(
        Table(spark, resolve_output_folder(spark, out_dir), "cpi_indices"), extract
    )
    for name in ("cpi_series", "category_bridge"):
        copy_code_list(spark, data_dir, out_dir, name)
    return stored.select("date", "cpi_index", "category", "idbank")


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest the landed price bars into the raw table of weekly USD prices.

    Tickers without a valid bar and unreadable files do not fail the job. They are recorded in the
    `skipped_tickers` and `unreadable_files` tables.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    bars = read_bars(spark, data_dir)
    table = Table(spark, output_folder, "commodity_prices")
    tickers = read_table(spark, data_dir, "commodity_tickers")
    previous_version = table.version()
    stored = _replace_series(
        table, prices.extract_weekly_prices(bars.rows, tickers, run_date)
    )
    copy_code_list(spark, data_dir, out_dir, "commodity_tickers")
    # An unchanged table version means the extract was empty and every ticker was skipped.
    extracted = stored.where(lit(table.version() != previous_version))
    audit_reports = {
        "skipped_tickers": prices.skipped_tickers(extracted, tickers),
        "unreadable_files": bars.unreadable,
    }

    def publish_audit_report(name: str) -> None:
        audit_table = Table(spark, output_folder, name)
        if count := audit_table.publish(audit_reports[name]).count():
            log.warning(
                "The price extract has %d %s; see %s.",
                count,
                name.replace("_", " "),
                audit_table.path,
            )

    run_concurrently(spark, publish_audit_report, audit_reports)
    return stored.select("date", "price_usd", "commodity")


def ingest_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Ingest the landed JSON pages into the raw catalogue of products sold in one country."""
    extract = products.extract_catalogue(
        read_feed(spark, data_dir, "product_responses"), country
    )
    table = Table(spark, resolve_output_folder(spark, out_dir), "food_products")
    stored = table.publish(products.with_row_ids(extract), unless_empty=True)
    return stored.select(*products.ENTRY_KEY, "product_id", *PRODUCT_ATTRIBUTES)


def top_products(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    count: int = TOP_PRODUCT_COUNT,
) -> DataFrame:
    """List the most popular products sold in one country, reading directly from the landed pages."""
    return products.get_most_popular_products(
        read_feed(spark, data_dir, "product_responses"), country, count
    )


def cpi_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count landed CPI observations by outcome and write the rejected ones to `cpi_quarantine`."""
    responses = read_feed(spark, data_dir, "cpi_responses")
    series = read_table(spark, data_dir, "cpi_series")
    records = rejects.classify_index_records(responses, series, run_date)
    return _quarantine_and_count_outcomes(
        records,
        "response_id",
        Table(spark, resolve_output_folder(spark, out_dir), "cpi_quarantine"),
    )


def fx_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count landed FX rate lines by outcome and write the rejected ones to `fx_quarantine`."""
    records = rejects.classify_rate_records(
        read_feed(spark, data_dir, "fx_responses"), run_date
    )
    return _quarantine_and_count_outcomes(
        records,
        "response_id",
        Table(spark, resolve_output_folder(spark, out_dir), "fx_quarantine"),
    )


def price_bar_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count landed price bars by ticker and outcome, and write the rejected ones to `bar_quarantine`.

    An unreadable file counts as one record. Its ticker is null unless the file is named after one.
    """
    records = rejects.classify_bar_records(
        read_bars(spark, data_dir),
        read_table(spark, data_dir, "commodity_tickers"),
        run_date,
    )
    return _quarantine_and_count_outcomes(
        records,
        "ticker",
        Table(spark, resolve_output_folder(spark, out_dir), "bar_quarantine"),
    )


def product_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Count landed catalogue entries by outcome and write the rejected ones to `product_quarantine`."""
    records = rejects.classify_product_records(
        read_feed(spark, data_dir, "product_responses"), country
    )
    return _quarantine_and_count_outcomes(
        records,
        "response_id",
        Table(spark, resolve_output_folder(spark, out_dir), "product_quarantine"),
    )


def scan_fx_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from successful CSV responses, for tracing a rate back to its source."""
    return _filter_readable(
        rates.parse_rate_lines(
            _read_successful_responses(spark, data_dir, "fx_responses")
        )
    )


def scan_cpi_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations from successful XML responses, including series that are not tracked yet."""
    records = indices.observations(
        _read_successful_responses(spark, data_dir, "cpi_responses")
    )
    return _filter_readable(records).drop("series_index", "obs_index")


def scan_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid closing prices as quoted, including superseded ones and tickers that are not tracked yet."""
    return prices.extract_valid_closes(read_feed(spark, data_dir, "price_bars"))


def scan_product_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products from successful JSON responses, for all countries and before any cleaning."""
    return _filter_readable(
        product_entries(
            _read_successful_responses(spark, data_dir, "product_responses")
        )
    )


def _read_successful_responses(
    spark: SparkSession, data_dir: str, feed: str
) -> DataFrame:
    return (
        read_feed(spark, data_dir, feed)
        .where(is_successful_response())
        .drop("http_status")
    )


def _filter_readable(records: DataFrame) -> DataFrame:
    return records.where(col("body_state").isNull()).drop("body_state", "payload")


def _quarantine_and_count_outcomes(
    records: DataFrame, source_col: str, quarantine: Table
) -> DataFrame:
    quarantine.publish(
        records.where(col("outcome") != rejects.ACCEPTED).withColumnRenamed(
            "outcome", "reason"
        )
    )
    return records.groupBy(source_col, "outcome").agg(F.count("*").alias("item_count"))


def _replace_series(table: Table, extract: DataFrame) -> DataFrame:
    """Overwrite `table` unless `extract` is empty. Store `date` as `obs_date` to distinguish it from the fetch time."""
    stored = table.publish(
        extract.withColumnRenamed("date", "obs_date"), unless_empty=True
    )
    return stored.withColumnRenamed("obs_date", "date")
