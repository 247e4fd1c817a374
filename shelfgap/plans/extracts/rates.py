"""Extract daily EUR/USD exchange rates from CSV responses."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfgap import defaults
from shelfgap.functions.dates import parse_day
from shelfgap.functions.evaluation import evaluate_columns_once
from shelfgap.functions.numbers import parse_decimal
from shelfgap.operators.latest import newest
from shelfgap.sources.csv_payloads import csv_records
from shelfgap.sources.feeds import is_successful_response

FIELDS = {"period": "TIME_PERIOD", "value": "OBS_VALUE"}


def in_lookback(day: Column, run_date: date) -> Column:
    """Check whether `day` is the run date or one of the `LOOKBACK_DAYS` days before it."""
    return day.between(run_date - timedelta(days=defaults.LOOKBACK_DAYS), run_date)


def parse_rate_lines(responses: DataFrame) -> DataFrame:
    """Return every CSV record with its raw fields and its parsed date and rate (null if unparseable)."""
    parsed_columns = {
        "date": parse_day(col("period")),
        "fx_eur_usd": parse_decimal(col("value")),
    }
    return csv_records(responses, FIELDS).withColumns(parsed_columns)


def extract_daily_rates(responses: DataFrame, run_date: date) -> DataFrame:
    """Return each day's rate from its latest response, taking the lowest value if that response has duplicates."""
    lines = parse_rate_lines(responses.where(is_successful_response()))
    parsed = lines.select(
        "fetched_at", "response_id", evaluate_columns_once("date", "fx_eur_usd")
    )
    valid_rates = parsed.where(
        in_lookback(col("date"), run_date) & col("fx_eur_usd").isNotNull()
    )
    return newest(
        valid_rates,
        ["date"],
        ["fetched_at", "response_id", -col("fx_eur_usd")],
        ["fx_eur_usd"],
    )
