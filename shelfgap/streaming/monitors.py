"""Daily data quality monitoring of the inputs: out-of-range prices and failed or empty fetches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    to_date,
    when,
)

from shelfgap.functions.numbers import finite_or_null
from shelfgap.functions.rules import classify_range
from shelfgap.operators.merge import union_with_source, filter_changed_keys
from shelfgap.operators.skew import salted_join
from shelfgap.session import materialize
from shelfgap.sources.feeds import is_successful_response
from shelfgap.sources.store import Table

ALERT_KEY = ("commodity", "alert_date")


def update_alerts(
    alerts: Table, breaches: Table, tickers: DataFrame, prices: DataFrame
) -> None:
    """Record a batch's price band breaches and recompute the alerts for the affected dates.

    Breaches are upserted by row ID, so redelivered rows are not double-counted. The join is salted by
    `row_index`, a row's position in its file, which also mitigates skew from duplicates. Only the batch's dates
    are broadcast; the commodity filter is applied after the breaches are aggregated.
    """
    price = col("price_usd")
    valid_df = prices.where(finite_or_null(price).isNotNull())
    with_bands_df = salted_join(
        valid_df, tickers, ["commodity"], spread_by=["row_id", "row_index"]
    )
    batch_breaches_df = materialize(
        with_bands_df.where(
            classify_range(price, col("band_low"), col("band_high")) != "within"
        )
        .select(
            "row_id",
            "commodity",
            to_date("fetched_at").alias("alert_date"),
            price,
            "fetched_at",
        )
        .distinct()
    )
    dates_df = broadcast(batch_breaches_df.select("alert_date").distinct())
    breaches.upsert(batch_breaches_df, ["row_id"])
    affected_df = breaches.read_near(batch_breaches_df).join(
        dates_df, "alert_date", "left_semi"
    )
    metrics_df = affected_df.groupBy(*ALERT_KEY).agg(
        count("*").alias("breach_count"),
        F.min(price).alias("min_price_usd"),
        F.max(price).alias("max_price_usd"),
        F.min("fetched_at").alias("first_seen_at"),
    )
    alerts.upsert(
        filter_changed_keys(metrics_df, batch_breaches_df, ALERT_KEY), ALERT_KEY
    )


def summarize_feed_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, failed and empty responses per feed and day, flagging an outage if none succeeded.

    Payloads are reduced to a flag before anything is shuffled or stored as state.
    """
    has_body = coalesce(octet_length("payload"), lit(0)) > 0
    flags = [
        is_successful_response().alias("answered"),
        (is_successful_response() & has_body).alias("delivered"),
    ]
    last_success = F.max(when(col("delivered"), col("fetched_at")))
    return (
        union_with_source("feed", feeds)
        .select("feed", "response_id", "fetched_at", *flags)
        .dropDuplicates(["feed", "response_id"])
        .groupBy("feed", to_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("response_count"),
            count_if(~col("answered")).alias("failed_count"),
            count_if(col("answered") & ~col("delivered")).alias("empty_count"),
            last_success.alias("last_success_at"),
            last_success.isNull().alias("outage"),
        )
    )
