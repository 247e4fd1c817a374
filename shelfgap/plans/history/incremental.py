"""Incrementally refresh the price fact table from new loads.

Each stored fact keeps the `fetched_at` and `row_id` of its price, so late-arriving data can be compared with
the stored price without rereading old raw rows. New loads are detected by file, because both ids and fetch
times can arrive out of order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfgap.operators.latest import newest
from shelfgap.operators.merge import filter_changed_keys
from shelfgap.plans.history.merges import PRICE_KEY
from shelfgap.plans.marts.facts import (
    PRICE_LAGS,
    fetched_before,
    normalize_prices,
    with_price_metrics,
)
from shelfgap.session import materialize
from shelfgap.sources import files
from shelfgap.sources.schemas import ARRIVAL_ORDER
from shelfgap.sources.store import Table
from shelfgap.sources.tables import read_parquet

METRICS = ("price_usd", *PRICE_LAGS, "rolling_13w_avg")
# Table metadata marking a fact table that stores the `ARRIVAL_ORDER` columns of its prices.
REFRESHABLE_METADATA = {"keeps_arrival": True}


def refresh_facts(
    table: Table, processed_files: Table, prices: DataFrame, start_date: date
) -> DataFrame:
    """Apply the input files of `prices` that are not yet in `processed_files`, and return the changed facts.

    A table without `REFRESHABLE_METADATA` is first bootstrapped from the rows fetched before `start_date`. Files are
    recorded after their rows are committed and reprocessing is idempotent, so an interrupted run loses no data.
    """
    spark = prices.sparkSession
    input_files = materialize(
        files.list_files(
            spark, [files.to_escaped_path(uri) for uri in prices.inputFiles()]
        )
    )
    if table.note() != REFRESHABLE_METADATA:
        processed_files.replace(input_files.limit(0))
        weekly_prices = newest(
            normalize_prices(prices).where(fetched_before(start_date)),
            PRICE_KEY,
            ARRIVAL_ORDER,
        )
        table.replace(
            with_price_metrics(weekly_prices).select(
                "date", "commodity", *METRICS, *ARRIVAL_ORDER
            ),
            REFRESHABLE_METADATA,
        )
        new_prices = prices.where(~fetched_before(start_date))
    else:
        # These paths are a subset of those Spark has just listed in this process.
        new_paths = [
            files.to_escaped_path(file.uri)
            for file in input_files.subtract(processed_files.read()).collect()
        ]
        new_prices = read_parquet(spark.read, prices.schema, new_paths)
    changes = apply_loads(table, new_prices)
    processed_files.replace(input_files)
    return changes


def apply_loads(table: Table, prices: DataFrame) -> DataFrame:
    """Upsert new or replayed raw prices into the fact table and return the changed facts.

    The result includes `previous`, a struct of the stored values that is null for a new week. Only series
    with incoming rows are recomputed, and only changed facts are written.
    """
    incoming = materialize(newest(normalize_prices(prices), PRICE_KEY, ARRIVAL_ORDER))
    values = struct(*METRICS, *ARRIVAL_ORDER)
    affected_facts = filter_changed_keys(table.read(), incoming, ["commodity"])
    # Both sides have one row per week, so the merge and the window functions can share one shuffle by commodity.
    weekly_prices = (
        affected_facts.select(*incoming.columns, values.alias("previous"))
        .unionByName(incoming, allowMissingColumns=True)
        .repartition("commodity")
        .groupBy(*PRICE_KEY)
        .agg(
            F.max(struct(*ARRIVAL_ORDER, "price_usd")).alias("winner"),
            F.max("previous").alias("previous"),
        )
        .select(*PRICE_KEY, "winner.*", "previous")
    )
    changes = materialize(
        with_price_metrics(weekly_prices).where(~values.eqNullSafe(col("previous")))
    )
    if not changes.isEmpty():
        table.upsert(changes, PRICE_KEY, note=REFRESHABLE_METADATA)
    return changes


def classify_changes(changes: DataFrame) -> DataFrame:
    """Label changed facts as `inserted`, `repriced` or `restated`, omitting changes to only the rolling average."""

    def has_changed(name: str) -> Column:
        return ~col(name).eqNullSafe(col("previous")[name])

    outcome = (
        when(col("previous").isNull(), "inserted")
        .when(has_changed("price_usd"), "repriced")
        .when(has_changed("wow_change_pct") | has_changed("yoy_change_pct"), "restated")
    )
    previous_yoy = col("previous.yoy_change_pct").alias("previous_yoy_pct")
    return changes.where(outcome.isNotNull()).select(
        "date", "commodity", *METRICS, previous_yoy, outcome.alias("outcome")
    )
