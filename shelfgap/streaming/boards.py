"""Summary tables (boards) with one row per series, updated incrementally for the series in each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, max_by, struct

from shelfgap.operators.latest import newest
from shelfgap.operators.merge import filter_changed_keys
from shelfgap.operators.series import date_window, get_latest_rows, with_pct_changes
from shelfgap.plans.extracts.indices import deduplication_order
from shelfgap.plans.history.merges import PRICE_KEY
from shelfgap.plans.marts.facts import (
    ROLLING_WEEKS,
    normalize_prices,
    with_index_metrics,
    with_price_metrics,
)
from shelfgap.plans.marts.pressure import MOMENTUM_LAGS
from shelfgap.plans.marts.star import TABLES
from shelfgap.sources.schemas import ARRIVAL_ORDER
from shelfgap.sources.store import Table
from shelfgap.streaming.arrivals import upsert_latest

# Number of recent weeks needed to compute a commodity's momentum metrics.
LOOKBACK_WEEKS = max(ROLLING_WEEKS, 1 + max(MOMENTUM_LAGS.values()))
MOMENTUM_COLUMNS = TABLES["mart_momentum"].columns


def update_momentum(board: Table, prices: DataFrame) -> None:
    """Apply a batch of raw prices to the momentum board.

    Each row stores the `recent_weeks` used to compute its metrics. This is the only state, so state size
    stays bounded as history grows, and it is committed together with the metrics.
    """
    weekly_df = newest(normalize_prices(prices), PRICE_KEY, ARRIVAL_ORDER)
    if board.exists():
        affected_df = filter_changed_keys(
            board.read_near(prices), prices, ["commodity"]
        )
        existing_df = affected_df.select("commodity", inline("recent_weeks"))
        weekly_df = newest(
            weekly_df.unionByName(existing_df).repartition("commodity"),
            PRICE_KEY,
            ARRIVAL_ORDER,
        )
    recent_df = with_price_metrics(
        get_latest_rows(weekly_df, ["commodity"], LOOKBACK_WEEKS)
    )
    momentum_df = (
        with_pct_changes(recent_df, ["commodity"], "price_usd", MOMENTUM_LAGS)
        .groupBy("commodity")
        .agg(
            max_by(struct(*MOMENTUM_COLUMNS), "date").alias("latest"),
            collect_list(struct("date", "price_usd", *ARRIVAL_ORDER)).alias(
                "recent_weeks"
            ),
        )
    )
    board.upsert(momentum_df.select("latest.*", "recent_weeks"), ["commodity"])


def update_inflation(
    board: Table, history: Table, series_df: DataFrame, updates_df: DataFrame
) -> None:
    """Upsert the latest index per series and month, then recompute the latest metrics for the affected series."""
    upsert_latest(history, updates_df, ["idbank", "date"], deduplication_order())
    changed_df = history.last_written()
    indices_df = filter_changed_keys(
        history.read_near(changed_df), changed_df, ["idbank"]
    )
    row_number = F.row_number().over(date_window(["idbank"])).cast("long")
    latest_df = get_latest_rows(
        with_index_metrics(indices_df, "idbank").withColumn(
            "observation_count", row_number
        ),
        ["idbank"],
        1,
    )
    inflation_df = latest_df.join(series_df, "idbank").select(
        "idbank",
        "category",
        "observation_count",
        "date",
        "cpi_index",
        "mom_change_pct",
        "yoy_inflation_pct",
    )
    board.upsert(inflation_df, ["idbank"])
