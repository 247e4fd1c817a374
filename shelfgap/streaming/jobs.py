"""Streaming job entry points.

Each job processes the files added to `data_dir` since its last run with the same `out_dir`, updates its output
table after every micro-batch, and returns that table. State tables used for lookups are bucketed, so a small batch
reads only a small part of them.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfgap.defaults import RUN_DATE
from shelfgap.plans.extracts.indices import get_latest_observations
from shelfgap.plans.extracts.prices import extract_weekly_prices
from shelfgap.plans.extracts.rates import extract_daily_rates
from shelfgap.plans.history.merges import PRICE_KEY
from shelfgap.plans.marts.facts import fact_fx, monthly_rates
from shelfgap.session import materialize
from shelfgap.sources.schemas import ARRIVAL_ORDER
from shelfgap.streaming import boards, exposures, monitors, pressure
from shelfgap.streaming.arrivals import upsert_latest
from shelfgap.streaming.runner import StreamJob


def stream_price_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert weekly prices from incoming bars, applying corrections and ignoring stale redeliveries."""
    job = StreamJob(spark, "stream_price_ingest", data_dir, out_dir)
    prices = job.table("prices", bucket_by="date")
    tickers_df = job.static("commodity_tickers")

    def process_batch(bars_df: DataFrame) -> None:
        upsert_latest(
            prices,
            extract_weekly_prices(bars_df, tickers_df, run_date),
            PRICE_KEY,
            ARRIVAL_ORDER,
        )

    return job.run(job.stream("price_bars"), "append", process_batch, prices)


def stream_fx_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update monthly average exchange rates from incoming responses, including revisions to earlier days.

    The state holds only one rate per day, so recomputing all months in every batch is cheap.
    """
    job = StreamJob(spark, "stream_fx_monthly", data_dir, out_dir)
    monthly_table = job.table("monthly_rates")
    daily_df = extract_daily_rates(job.stream("fx_responses"), run_date)
    return job.run(
        daily_df,
        "complete",
        lambda batch_df: monthly_table.replace(monthly_rates(batch_df)),
        monthly_table,
    )


def stream_cpi_inflation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update each category's latest inflation metrics as releases and revisions arrive."""
    job = StreamJob(spark, "stream_cpi_inflation", data_dir, out_dir)
    board = job.table("latest_inflation")
    history = job.table("indices", bucket_by="idbank")
    series_df = job.static("cpi_series")

    def process_batch(responses_df: DataFrame) -> None:
        boards.update_inflation(
            board, history, series_df, get_latest_observations(responses_df, run_date)
        )

    return job.run(job.stream("cpi_responses"), "append", process_batch, board)


def stream_momentum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a summary table of each commodity's latest price and short-term momentum."""
    job = StreamJob(spark, "stream_momentum", data_dir, out_dir)
    board = job.table("board", bucket_by="commodity")
    board_df = job.run(
        job.stream("commodity_prices"),
        "append",
        partial(boards.update_momentum, board),
        board,
    )
    return board_df.select(*boards.MOMENTUM_COLUMNS)


def stream_category_pressure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the squeeze mart from the weekly price and monthly index streams."""
    job = StreamJob(spark, "stream_category_pressure", data_dir, out_dir)
    mart = job.table("pressure", bucket_by="inflation_category")
    fx_df = materialize(fact_fx(job.static("fx_rates")))
    bridge_df = materialize(job.static("category_bridge").distinct())
    observations_df = pressure.observations(
        job.stream("commodity_prices"), job.stream("cpi_indices")
    )
    process_batch = partial(
        pressure.update_mart,
        mart,
        job.table("observations", bucket_by="name"),
        fx_df,
        bridge_df,
    )
    return job.run(observations_df, "append", process_batch, mart)


def stream_band_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per commodity and day with incoming prices outside the commodity's plausible band."""
    job = StreamJob(spark, "stream_band_alerts", data_dir, out_dir)
    alerts = job.table("alerts")
    breaches = job.table("breaches", bucket_by="alert_date")
    process_batch = partial(
        monitors.update_alerts, alerts, breaches, job.static("commodity_tickers")
    )
    return job.run(
        job.stream("commodity_prices", "row_index"), "append", process_batch, alerts
    )


def stream_exposure_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain current product counts per brand and exposure as catalogue updates arrive."""
    job = StreamJob(spark, "stream_exposure_counts", data_dir, out_dir)
    counts = job.table("counts", bucket_by="brand")
    process_batch = partial(
        exposures.update_counts, counts, job.table("members", bucket_by="product_id")
    )
    return job.run(job.stream("food_products"), "append", process_batch, counts)


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the response feeds for failed and empty fetches, which would silently leave tables stale."""
    job = StreamJob(spark, "stream_feed_health", data_dir, out_dir)
    health_table = job.table("daily_health")
    health_df = monitors.summarize_feed_health(
        {feed: job.stream(f"{feed}_responses") for feed in ("fx", "cpi", "product")}
    )
    return job.run(
        health_df,
        "update",
        lambda batch_df: health_table.upsert(batch_df, ["feed", "fetch_date"]),
        health_table,
    )
