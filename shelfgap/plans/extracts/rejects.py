"""Validate landed records, setting `outcome` to the first matching reject reason or to `accepted`.

Validation runs before deduplication by date, so repeated observations within a feed are counted separately.
A redelivered response or bar is counted once.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, lit, when

from shelfgap.functions.dates import wall_clock_day
from shelfgap.functions.numbers import finite_or_null
from shelfgap.functions.rules import first_matching_label
from shelfgap.operators.skew import salted_join
from shelfgap.plans.extracts.indices import in_history_range, observations
from shelfgap.plans.extracts.rates import in_lookback, parse_rate_lines
from shelfgap.session import materialize
from shelfgap.sources.feeds import BarsReadResult, is_successful_response
from shelfgap.sources.json_payloads import product_entries

ACCEPTED = "accepted"

# Outcomes that indicate a malformed feed rather than data that is simply filtered out.
PARSE_ERROR_OUTCOMES = ("malformed", "bad_period", "bad_value")


class BadFeedError(ValueError):
    """Raised when a job that must not drop input cannot parse a file, document, period or number."""


def classify_index_records(
    responses: DataFrame, series: DataFrame, run_date: date
) -> DataFrame:
    """Classify each index observation and each response with no observations, keeping the raw values."""
    record_key = ["response_id", "series_index", "obs_index"]
    reject_rules = {
        "unknown_series": col("listed").isNull(),
        "bad_period": col("date").isNull(),
        "bad_value": col("cpi_index").isNull(),
        "out_of_range": ~in_history_range(col("date"), run_date),
    }
    records = materialize(observations(_mask_failed_payloads(responses)).distinct())
    return _assign_outcomes(
        _join_code_list(records, series, "idbank", record_key),
        reject_rules,
        [*record_key, "idbank", "period", "value"],
    )


def classify_rate_records(responses: DataFrame, run_date: date) -> DataFrame:
    """Classify each exchange rate record and each response with no records, keeping the raw values."""
    reject_rules = {
        "missing_field": col("period").isNull() | col("value").isNull(),
        "bad_period": col("date").isNull(),
        "bad_value": col("fx_eur_usd").isNull(),
        "out_of_range": ~in_lookback(col("date"), run_date),
    }
    records = _assign_outcomes(
        parse_rate_lines(_mask_failed_payloads(responses)),
        reject_rules,
        ["response_id", "line_index", "period", "value"],
    )
    return materialize(records.distinct())


def classify_product_records(responses: DataFrame, country: str) -> DataFrame:
    """Classify each catalogue entry and each page with no entries, keeping the raw values."""
    reject_rules = {
        "other_country": ~array_contains("countries", country).eqNullSafe(True),
        "no_name": col("product_name").isNull(),
        "no_brand": col("brands").isNull(),
    }
    output_columns = [
        "response_id",
        "entry_index",
        "_id",
        "product_name",
        "brands",
        "countries",
    ]
    records = _assign_outcomes(
        product_entries(_mask_failed_payloads(responses)), reject_rules, output_columns
    )
    return materialize(records.distinct())


def classify_bar_records(
    bars: BarsReadResult, tickers: DataFrame, run_date: date
) -> DataFrame:
    """Classify each price bar, keeping the raw values, and add a row for each unreadable `file`."""
    day = wall_clock_day(col("bar_time"))
    reject_rules = {
        "unknown_ticker": col("listed").isNull(),
        "bad_time": day.isNull(),
        "bad_close": finite_or_null(col("close_price")).isNull(),
        "out_of_range": ~in_lookback(day, run_date),
    }
    records = materialize(
        bars.rows.select("row_id", "ticker", "bar_time", "close_price").distinct()
    )
    outcome = first_matching_label(reject_rules, ACCEPTED).alias("outcome")
    classified = _join_code_list(records, tickers, "ticker", ["row_id"]).select(
        *records.columns, outcome
    )
    return classified.unionByName(
        bars.unreadable.withColumn("outcome", lit("unreadable_file")),
        allowMissingColumns=True,
    )


def raise_on_parse_errors(records: DataFrame) -> None:
    """Raise `BadFeedError` if any record has an outcome in `PARSE_ERROR_OUTCOMES`."""
    bad_record = records.where(col("outcome").isin(*PARSE_ERROR_OUTCOMES)).first()
    if bad_record:
        raise BadFeedError(f"The feed is not readable: {bad_record.asDict()}")


def _mask_failed_payloads(responses: DataFrame) -> DataFrame:
    """Move each failed response's payload to `error_page`, so it is not parsed and yields a single record."""
    payload = col("payload")
    return responses.withColumns(
        {
            "payload": when(is_successful_response(), payload),
            "error_page": when(~is_successful_response(), payload),
        }
    )


def _join_code_list(
    records: DataFrame, code_list: DataFrame, join_key: str, record_key: list[str]
) -> DataFrame:
    known_codes = code_list.select(join_key, lit(True).alias("listed")).distinct()
    return salted_join(
        records, known_codes, [join_key], spread_by=record_key, how="left"
    )


def _assign_outcomes(
    records: DataFrame, reject_rules: Mapping[str, Column], output_columns: list[str]
) -> DataFrame:
    """Assign an `outcome` to each record. Response-level records also carry the response's `payload`."""
    outcome = coalesce(
        when(~is_successful_response(), "http_error"),
        "body_state",
        first_matching_label(reject_rules, ACCEPTED),
    )
    payload = coalesce("error_page", "payload").alias("payload")
    return records.select(
        outcome.alias("outcome"), *output_columns, "http_status", payload
    )
