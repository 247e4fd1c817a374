"""Merge landed feeds into the stored history, rebuild the marts and report, and log the changed scores.

The merge is idempotent, so an interrupted run can be restarted. A restart would lose the pre-merge scores,
so they are saved first and retained until the change log that refers to them is written.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lead, lit, when

from shelfgap.defaults import RUN_TIME_UTC
from shelfgap.functions.rules import squeeze_score
from shelfgap.operators.latest import repartition_by_series, newest
from shelfgap.operators.merge import (
    classify_changes,
    prefilter_by_key_hash,
    union_all,
    exclude_by_key_hash,
)
from shelfgap.plans.extracts import indices, prices, products, rates
from shelfgap.plans.history.merges import INDEX_KEY, PRICE_KEY
from shelfgap.plans.marts import facts, star
from shelfgap.plans.marts.dimensions import (
    filter_with_product_id,
    get_observation_dates,
)
from shelfgap.plans.marts.pressure import PAIR_KEY, category_pressure, filter_to_months
from shelfgap.plans.reports.document import REPORT_FILE, publish
from shelfgap.session import materialize, run_concurrently, shuffled_once
from shelfgap.sources import files
from shelfgap.sources.feeds import feed_exists, read_feed
from shelfgap.sources.schemas import ARRIVAL_ORDER, CODE_LISTS, RAW_TABLES
from shelfgap.sources.store import Table
from shelfgap.sources.tables import conform_to_schema, find_table, read_table

log = logging.getLogger(__name__)

PRICES_TABLE = "commodity_prices"
SCORE_KEY = ("date", *PAIR_KEY)
# A score is restated if any of these columns changes. The mart's exchange rates do not affect the score.
SCORE_INPUTS = (
    "cpi_index",
    "yoy_inflation_pct",
    "commodity_price_usd",
    "commodity_yoy_pct",
)


def refresh_history(
    spark: SparkSession,
    landed_dir: str,
    history_dir: str,
    out_dir: str,
    run_date: date,
    country: str,
) -> DataFrame:
    """Overwrite the raw tables in `history_dir` and the marts and report in `out_dir`, and return `pressure_changes`.

    Raw tables are read from `history_dir`, falling back to `landed_dir`. Code lists use the reverse order.
    """
    stored = {
        name: _read_first_available(spark, name, history_dir, landed_dir)
        for name in RAW_TABLES
    }
    code_lists = {
        name: _read_first_available(spark, name, landed_dir, history_dir)
        for name in CODE_LISTS
    }
    landed = _extract_landed_feeds(spark, landed_dir, code_lists, run_date, country)
    merged = _merge_raw_tables(stored, landed)
    baseline_table = Table(spark, out_dir, "previous_scores")
    changes_table = Table(spark, out_dir, "pressure_changes")

    def write_raw_table(name: str) -> DataFrame:
        return Table(spark, history_dir, name).publish(
            _conform_to_raw_schema(merged[name], name)
        )

    with shuffled_once(
        get_price_versions(
            facts.normalize_prices(stored[PRICES_TABLE]), landed[PRICES_TABLE]
        )
    ) as versions:
        old_prices, new_prices = (
            _conform_to_raw_schema(versions.where(~col(flag)), PRICES_TABLE)
            for flag in ("landed", "replaced")
        )
        # The merge never removes a date, so these dates also cover the old prices.
        price_dates = materialize(get_observation_dates(new_prices))
        if baseline_table.next_number() == changes_table.next_number():
            baseline_table.replace(
                _select_score_inputs(
                    _build_pressure_mart(
                        old_prices, price_dates, stored, code_lists["category_bridge"]
                    )
                )
            )
        history = dict(
            zip(merged, run_concurrently(spark, write_raw_table, merged))
        ) | {PRICES_TABLE: new_prices}
        marts = star.write_all(
            spark,
            history
            | code_lists
            | {star.OBSERVATION_DATE_TABLES[PRICES_TABLE]: price_dates},
            out_dir,
            gathered=[PRICES_TABLE],
        )
        # Publishing moves the source files of `versions`, so this must be the last action that reads them.
        Table(spark, history_dir, PRICES_TABLE).publish(new_prices)
    publish(
        spark,
        out_dir,
        datetime.combine(run_date, RUN_TIME_UTC),
        files.join(out_dir, REPORT_FILE),
    )
    return changes_table.publish(
        diff_scores(
            baseline_table.read(), _select_score_inputs(marts["mart_category_pressure"])
        )
    )


def diff_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `inserted`, `deleted` and `restated` scores, each with its `previous_score`.

    Scores are derived from `SCORE_INPUTS`, so only those columns are compared and only changed rows are scored.
    """

    def compute_score(prefix: str, excluded_outcome: str) -> Column:
        score = squeeze_score(
            col(f"{prefix}commodity_yoy_pct"), col(f"{prefix}yoy_inflation_pct")
        )
        return when(col("outcome") != excluded_outcome, score)

    changes = classify_changes(
        before, after, SCORE_KEY, deletes=True, series=PAIR_KEY
    ).where(col("outcome") != "unchanged")
    score_columns = compute_score("", "deleted").alias(
        "cost_squeeze_score"
    ), compute_score("previous.", "inserted").alias("previous_score")
    return changes.select(*SCORE_KEY, *SCORE_INPUTS, *score_columns, "outcome").replace(
        "updated", "restated", "outcome"
    )


def get_price_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest stored and `landed` prices per commodity and date, flagging superseded ones as `replaced`.

    The result is partitioned by commodity, so the old facts, merged history and new facts need no further shuffle.
    """
    keys = [*PRICE_KEY, "landed"]
    stored_prices = stored.withColumn("landed", lit(False))
    landed_prices = landed.withColumn("landed", lit(True))
    next_date = lead("date").over(
        Window.partitionBy("commodity").orderBy("date", "landed")
    )
    is_replaced = coalesce(next_date == col("date"), lit(False))
    return newest(
        repartition_by_series(
            stored_prices, keys, ARRIVAL_ORDER, settled=landed_prices
        ),
        keys,
        ARRIVAL_ORDER,
    ).withColumn("replaced", is_replaced)


def merge_indices(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert indices by series and date, also giving landed rows precedence over other series in their category.

    The facts deduplicate by fetch time, so a landed row's `fetched_at` is moved just past that of any conflicting
    stored row that is not already older. Only categories with multiple series are checked for conflicts.
    """
    unmatched_df = materialize(_get_latest_unmatched_rows(stored, landed, INDEX_KEY))
    series = union_all(
        df.select("category", "idbank") for df in (unmatched_df, landed)
    ).distinct()
    multi_series_categories = (
        series.groupBy("category").count().where(col("count") > 1).select("category")
    )
    stored_candidates, landed_candidates = (
        prefilter_by_key_hash(df, "category", multi_series_categories)
        for df in (unmatched_df, landed)
    )
    stored_fetch_times = stored_candidates.groupBy("category", "date").agg(
        F.max("fetched_at").alias("rival")
    )
    adjusted_fetched_at = greatest(
        "fetched_at", col("rival") + expr("INTERVAL 1 MICROSECOND")
    )
    adjusted_df = landed_candidates.join(
        stored_fetch_times, ["category", "date"], "left"
    ).withColumn("fetched_at", adjusted_fetched_at)
    return union_all(
        [
            unmatched_df,
            adjusted_df.drop("rival"),
            exclude_by_key_hash(landed, "category", multi_series_categories),
        ]
    )


def _extract_landed_feeds(
    spark: SparkSession,
    landed_dir: str,
    code_lists: Mapping,
    run_date: date,
    country: str,
) -> dict[str, DataFrame]:
    """Extract and materialize the landed feeds, keyed by raw table name."""
    extracts = {
        "fx_rates": rates.extract_daily_rates(
            read_feed(spark, landed_dir, "fx_responses"), run_date
        ),
        "commodity_prices": prices.extract_weekly_prices(
            read_feed(spark, landed_dir, "price_bars"),
            code_lists["commodity_tickers"],
            run_date,
            gather=True,
        ),
        "cpi_indices": indices.with_row_ids(
            indices.monthly_indices(
                read_feed(spark, landed_dir, "cpi_responses"),
                code_lists["cpi_series"],
                run_date,
            )
        ),
    }
    if feed_exists(spark, landed_dir, "product_responses"):
        entries = products.filter_complete_entries(
            products.extract_country_entries(
                read_feed(spark, landed_dir, "product_responses"), country
            )
        )
        latest_entries = newest(
            filter_with_product_id(entries),
            ["product_id"],
            ["fetched_at", *products.ENTRY_KEY],
        )
        extracts["food_products"] = conform_to_schema(
            products.with_row_ids(latest_entries), RAW_TABLES["food_products"]
        )
    else:
        log.warning(
            "No product feed has landed in %s; going on without it.", landed_dir
        )
    return dict(zip(extracts, run_concurrently(spark, materialize, extracts.values())))


def _merge_raw_tables(stored: Mapping, landed: Mapping) -> dict[str, DataFrame]:
    """Merge rates, indices and products to one row per key, preferring the landed row to the latest stored one."""
    merged = {
        "cpi_indices": merge_indices(
            facts.normalize_indices(stored["cpi_indices"]), landed["cpi_indices"]
        )
    }

    def upsert_landed_rows(
        name: str, target_df: DataFrame, keys: Sequence[str]
    ) -> None:
        source_df = landed.get(name, target_df.limit(0))
        merged[name] = _exclude_landed_keys(target_df, source_df, keys).unionByName(
            source_df
        )

    upsert_landed_rows(
        "fx_rates", stored["fx_rates"].withColumnRenamed("obs_date", "date"), ["date"]
    )
    if stored["food_products"] is not None:
        upsert_landed_rows(
            "food_products",
            newest(
                filter_with_product_id(stored["food_products"]),
                ["product_id"],
                ARRIVAL_ORDER,
            ),
            ["product_id"],
        )
    return merged


def _conform_to_raw_schema(df: DataFrame, name: str) -> DataFrame:
    return conform_to_schema(df.withColumnRenamed("date", "obs_date"), RAW_TABLES[name])


def _exclude_landed_keys(
    stored: DataFrame, landed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return stored.join(landed, list(keys), "left_anti")


def _get_latest_unmatched_rows(
    stored: DataFrame, landed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest stored row for each series and date that has no match in `landed`.

    Landed keys act as tombstones that outrank stored rows, so the deduplication and anti-join share one shuffle.
    """
    tombstones = landed.select(*keys).dropna().withColumn("_landed", lit(True))
    order_by = ["_landed", *ARRIVAL_ORDER]
    combined_df = repartition_by_series(
        stored.withColumn("_landed", lit(False)), keys, order_by, settled=tombstones
    )
    return newest(combined_df, keys, order_by).where(~col("_landed")).drop("_landed")


def _read_first_available(
    spark: SparkSession, name: str, *folders: str
) -> DataFrame | None:
    for folder in folders:
        if (df := find_table(spark, folder, name)) is not None:
            return df
    return None if name in star.OPTIONAL_TABLES else read_table(spark, folders[0], name)


def _build_pressure_mart(
    partitioned_prices: DataFrame,
    price_dates: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    bridge: DataFrame,
) -> DataFrame:
    commodities = facts.fact_commodities(
        prefilter_by_key_hash(
            partitioned_prices, "commodity", bridge.select("commodity")
        )
    )
    paired_indices = prefilter_by_key_hash(
        raw_tables["cpi_indices"], "category", bridge.select("inflation_category")
    )
    inflation = facts.fact_inflation(facts.gathered(paired_indices, "category"))
    inflation = filter_to_months(inflation, price_dates.select("obs_date"))
    return category_pressure(
        commodities, inflation, facts.fact_fx(raw_tables["fx_rates"]), bridge
    )


def _select_score_inputs(pressure: DataFrame) -> DataFrame:
    return pressure.select(*SCORE_KEY, *SCORE_INPUTS)
