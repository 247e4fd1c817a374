"""Extract monthly consumer price indices from XML responses."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftrightunsigned, when, xxhash64

from shelfgap import defaults
from shelfgap.functions.dates import parse_period
from shelfgap.functions.evaluation import evaluate_columns_once
from shelfgap.functions.numbers import parse_decimal
from shelfgap.operators.latest import newest
from shelfgap.sources.feeds import is_successful_response
from shelfgap.sources.xml_payloads import xml_observations


def in_history_range(date_col: Column, run_date: date) -> Column:
    """Check whether a date falls between the start of the CPI history and the run date, inclusive."""
    return date_col.between(defaults.CPI_START, run_date)


def observations(responses: DataFrame) -> DataFrame:
    """Return all observations with their raw fields, plus `date` and `cpi_index` where they can be parsed."""
    records = xml_observations(responses)
    parsed_cols = evaluate_columns_once(
        parse_period(col("period")).alias("date"),
        parse_decimal(col("value")).alias("cpi_index"),
    )
    return records.select("*", parsed_cols)


def deduplication_order() -> list[str | Column]:
    """Return sort keys that put the preferred duplicate last: latest response, then smallest value."""
    return ["fetched_at", "response_id", -col("cpi_index")]


def get_latest_observations(responses: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate valid observations by series code and date, using `deduplication_order`."""
    is_valid = (
        col("idbank").isNotNull()
        & col("cpi_index").isNotNull()
        & in_history_range(col("date"), run_date)
    )
    valid_records = observations(responses.where(is_successful_response())).where(
        is_valid
    )
    return newest(
        valid_records,
        ["idbank", "date"],
        deduplication_order(),
        ["cpi_index", "fetched_at", "response_id"],
    )


def monthly_indices(
    responses: DataFrame, series: DataFrame, run_date: date
) -> DataFrame:
    """Return the latest observations of the tracked series, with their category.

    Deduplicating first leaves one row per series and date, so a frequently fetched series cannot skew the join.
    """
    labelled = get_latest_observations(responses, run_date).join(series, "idbank")
    return labelled.select(
        "date", "cpi_index", "category", "idbank", "fetched_at", "response_id"
    )


def with_row_ids(indices: DataFrame) -> DataFrame:
    """Replace `response_id` with a `row_id` in the output of `monthly_indices`.

    Several series may share a category and date. The fact table keeps the highest id from the latest fetch, so only
    the preferred row gets a non-negative id: latest response, then smallest value, then lowest series code.
    """
    dedup_window = Window.partitionBy("category", "date")
    row_number = F.row_number().over(
        dedup_window.orderBy(
            desc("fetched_at"), desc("response_id"), "cpi_index", "idbank"
        )
    )
    key_hash = shiftrightunsigned(xxhash64("idbank", "date"), 1)
    return indices.withColumn(
        "row_id", when(row_number == 1, key_hash).otherwise(-1 - key_hash)
    ).drop("response_id")
