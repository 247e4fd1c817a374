"""Entry points for the history jobs.

Each job maintains a table in `out_dir`. The first run seeds it from the raw layer in `data_dir`; every run then
applies the landed data. An interrupted run leaves either the old or the new table, and a rerun completes the job.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgap.defaults import BACKFILL_DATES, COUNTRY, INCREMENTAL_START, RUN_DATE
from shelfgap.operators.latest import newest
from shelfgap.plans.extracts.indices import monthly_indices
from shelfgap.plans.extracts.prices import extract_weekly_prices
from shelfgap.plans.extracts.products import (
    ENTRY_KEY,
    extract_country_entries,
    filter_complete_entries,
)
from shelfgap.plans.extracts.rejects import BadFeedError
from shelfgap.plans.history import backfill, incremental, refresh
from shelfgap.plans.history.merges import (
    INDEX_KEY,
    PRICE_KEY,
    merge_into,
    replace_date_ranges,
    with_outcomes,
)
from shelfgap.plans.history.versions import build_product_versions
from shelfgap.plans.marts.dimensions import (
    EXPOSURE_COLUMN,
    current_products,
    filter_with_product_id,
    with_exposure,
)
from shelfgap.plans.marts.facts import current_prices, normalize_indices
from shelfgap.session import materialize, resolve_output_folder, run_concurrently
from shelfgap.sources import files
from shelfgap.sources.feeds import read_bars, read_feed
from shelfgap.sources.schemas import ARRIVAL_ORDER, PRODUCT_ATTRIBUTES
from shelfgap.sources.store import Table
from shelfgap.sources.tables import read_table

INDEX_VALUE_COLUMNS = ("category", "cpi_index")


def upsert_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert landed bars into `price_history` and return all rows with their merge outcome."""
    table = Table(spark, resolve_output_folder(spark, out_dir), "price_history")
    _seed_table_if_missing(table, data_dir, "commodity_prices", current_prices)
    merge_log = merge_into(
        table,
        _extract_prices(read_feed(spark, data_dir, "price_bars"), data_dir, run_date),
        PRICE_KEY,
    )
    previous_price = col("previous.price_usd").alias("previous_price_usd")
    return with_outcomes(table.read(), merge_log, PRICE_KEY).select(
        *PRICE_KEY, "price_usd", previous_price, "outcome"
    )


def upsert_cpi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert newly published and revised indices into `index_history` and return the changed rows."""
    table = Table(spark, resolve_output_folder(spark, out_dir), "index_history")
    _seed_table_if_missing(
        table,
        data_dir,
        "cpi_indices",
        lambda df: newest(
            normalize_indices(df), INDEX_KEY, ARRIVAL_ORDER, INDEX_VALUE_COLUMNS
        ),
    )
    responses = read_feed(spark, data_dir, "cpi_responses")
    series = read_table(spark, data_dir, "cpi_series")
    source_df = monthly_indices(responses, series, run_date).select(
        *INDEX_KEY, *INDEX_VALUE_COLUMNS
    )
    changes = merge_into(table, source_df, INDEX_KEY).where(
        col("outcome") != "unchanged"
    )
    previous_index = col("previous.cpi_index").alias("previous_index")
    return changes.select(*INDEX_KEY, *INDEX_VALUE_COLUMNS, previous_index, "outcome")


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Upsert landed pages into `current_products` and return all products with their previous and current exposure."""
    table = Table(spark, resolve_output_folder(spark, out_dir), "current_products")
    keys = ["product_id"]
    _seed_table_if_missing(table, data_dir, "food_products", current_products)
    entries = filter_with_product_id(
        filter_complete_entries(
            extract_country_entries(
                read_feed(spark, data_dir, "product_responses"), country
            )
        )
    )
    source_df = with_exposure(
        newest(entries, keys, ["fetched_at", *ENTRY_KEY], PRODUCT_ATTRIBUTES)
    )
    merge_log = merge_into(table, source_df, keys)
    previous_exposure = col("previous")[EXPOSURE_COLUMN].alias("previous_exposure")
    return with_outcomes(table.read(), merge_log, keys).select(
        *source_df.columns, previous_exposure, "outcome"
    )


def replace_price_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite each commodity's refetched date range in `price_history` and return a summary.

    Weeks missing from the extract are deleted, so the job fails fast if any landed file is unreadable.
    """
    bars = read_bars(spark, data_dir)
    if unreadable := bars.unreadable.first():
        raise BadFeedError(
            f"No date range is replaced, because {unreadable.file} cannot be read."
        )
    table = Table(spark, resolve_output_folder(spark, out_dir), "price_history")
    _seed_table_if_missing(table, data_dir, "commodity_prices", current_prices)
    return replace_date_ranges(
        table, materialize(_extract_prices(bars.rows, data_dir, run_date))
    )


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: date = INCREMENTAL_START,
) -> DataFrame:
    """Refresh `fact_commodities` from new and late-arriving loads and return the changed facts.

    The first run builds the table from the rows fetched before `start_date`, and treats the rest as new.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    fact_table = Table(spark, out_dir, "fact_commodities")
    processed_files = Table(spark, out_dir, "fact_commodities_loads")
    prices = read_table(spark, data_dir, "commodity_prices")
    return incremental.classify_changes(
        incremental.refresh_facts(fact_table, processed_files, prices, start_date)
    )


def history_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_dir: str | None = None,
    run_date: date = RUN_DATE,
    country: str = COUNTRY,
) -> DataFrame:
    """Merge all landed feeds into the history, rebuild the marts and report, and return the changed scores.

    The four raw tables in `history_dir` (default: `out_dir`) are overwritten with the merged data. Any that
    do not exist yet are seeded from `data_dir`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    return refresh.refresh_history(
        spark, data_dir, history_dir or out_dir, out_dir, run_date, country
    )


def pressure_as_known(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Backfill point-in-time squeeze scores for past run dates, alongside their current values.

    Each run date is written to its own table under `pressure_as_known`, so it can be rerun independently.
    """
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("commodity_prices", "cpi_indices", "category_bridge")
    ]
    scores = materialize(backfill.pressure_as_known(*inputs, run_dates))
    backfill_dir = files.join(
        resolve_output_folder(spark, out_dir), "pressure_as_known"
    )

    def write_snapshot(run_date: date) -> None:
        Table(spark, backfill_dir, run_date.isoformat()).publish(
            scores.where(col("run_date") == run_date)
        )

    run_concurrently(spark, write_snapshot, set(run_dates))
    return scores


def product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build `dim_product_history`, an SCD Type 2 dimension of product attributes and exposure."""
    versions = build_product_versions(read_table(spark, data_dir, "food_products"))
    return Table(
        spark, resolve_output_folder(spark, out_dir), "dim_product_history"
    ).publish(versions)


def _seed_table_if_missing(
    table: Table,
    data_dir: str,
    raw_table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    if not table.exists():
        table.replace(transform(read_table(table.spark, data_dir, raw_table)))


def _extract_prices(bars: DataFrame, data_dir: str, run_date: date) -> DataFrame:
    tickers = read_table(bars.sparkSession, data_dir, "commodity_tickers")
    return extract_weekly_prices(bars, tickers, run_date).select(
        *PRICE_KEY, "price_usd"
    )
