"""Incrementally update the squeeze mart from independent price and index streams.

Scores depend on each series' history, so state is kept in a table rather than Spark's state store. Each batch appends
its latest record per series and date, and the table is periodically compacted to the latest records overall.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfgap.functions.dates import month_start
from shelfgap.operators.latest import newest
from shelfgap.operators.merge import (
    classify_changes,
    union_with_source,
    union_all,
    filter_changed_keys,
)
from shelfgap.operators.skew import salted_join
from shelfgap.plans.marts.facts import (
    normalize_indices,
    normalize_prices,
    with_index_metrics,
    with_price_metrics,
)
from shelfgap.plans.marts.pressure import (
    PAIR_KEY,
    compute_squeeze_scores,
    get_monthly_pair_inflation,
)
from shelfgap.session import materialize
from shelfgap.sources.schemas import ARRIVAL_ORDER
from shelfgap.sources.store import Table

OBSERVATION_KEY = ("side", "name", "date")
MART_KEY = ("date", *PAIR_KEY)


def observations(prices_df: DataFrame, indices_df: DataFrame) -> DataFrame:
    """Union both streams with shared `name` and `value` columns. `side` names the series' bridge table column."""
    streams_by_side = {
        "commodity": normalize_prices(prices_df).withColumnsRenamed(
            {"commodity": "name", "price_usd": "value"}
        ),
        "inflation_category": (
            normalize_indices(indices_df)
            .drop("idbank")
            .withColumnsRenamed({"category": "name", "cpi_index": "value"})
        ),
    }
    return union_with_source("side", streams_by_side)


def update_mart(
    mart: Table, history: Table, fx: DataFrame, bridge: DataFrame, batch: DataFrame
) -> None:
    """Append a batch of observations to the history and recompute the affected months.

    A late row shifts the year-over-year baseline of later months, so each pair is recomputed from its earliest
    change onwards. Only changed rows are written, and rows that no longer exist are deleted.
    """
    if history.is_fragmented():
        history.replace(newest(history.read(), OBSERVATION_KEY, ARRIVAL_ORDER))
    history.append(newest(batch, OBSERVATION_KEY, ARRIVAL_ORDER))
    pairs_df = _find_affected_pairs(bridge, history.last_written())
    is_affected = col("date") >= col("since")
    indices_df, prices_df = (
        _get_current_series(history, pairs_df, side) for side in PAIR_KEY
    )
    commodities_df = with_price_metrics(
        prices_df.toDF("commodity", "date", "price_usd")
    )
    inflation_df = with_index_metrics(indices_df.toDF("category", "date", "cpi_index"))
    scores_df = compute_squeeze_scores(
        get_monthly_pair_inflation(inflation_df, pairs_df).where(is_affected),
        commodities_df,
        fx,
    )
    if not mart.exists():
        mart.replace(scores_df)
        return
    changes_df = classify_changes(
        mart.read_near(pairs_df).join(pairs_df, list(PAIR_KEY)).where(is_affected),
        scores_df,
        MART_KEY,
        deletes=True,
    )
    outcome = col("outcome")
    mart.upsert(
        changes_df.where(outcome != "unchanged").withColumn(
            "gone", outcome == "deleted"
        ),
        MART_KEY,
        "gone",
    )


def _find_affected_pairs(bridge: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return pairs with a changed observation on either side, with the earliest changed month as `since`."""
    pair_dfs = []
    for side in PAIR_KEY:
        earliest_df = (
            _filter_side(changed_df, side)
            .groupBy(side)
            .agg(month_start(F.min("date")).alias("since"))
        )
        pair_dfs.append(salted_join(bridge, earliest_df, [side], spread_by=PAIR_KEY))
    return materialize(
        union_all(pair_dfs).groupBy(*PAIR_KEY).agg(F.min("since").alias("since"))
    )


def _get_current_series(history: Table, pairs_df: DataFrame, side: str) -> DataFrame:
    """Return the latest value per date for each series on the given side of the pairs.

    There are few rows per date, so one shuffle serves both deduplication and the downstream window functions.
    """
    history_df = history.read_near(pairs_df.select(col(side).alias("name")))
    series_df = filter_changed_keys(
        _filter_side(history_df, side), pairs_df, [side]
    ).repartition(side)
    return newest(series_df, [side, "date"], ARRIVAL_ORDER, ["value"])


def _filter_side(df: DataFrame, side: str) -> DataFrame:
    return df.where(col("side") == side).withColumnRenamed("name", side)
