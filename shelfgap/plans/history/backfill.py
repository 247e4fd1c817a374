"""Backfill point-in-time squeeze scores for past run dates, excluding later revisions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, stack, when

from shelfgap.functions.numbers import null_to_zero
from shelfgap.functions.rules import squeeze_score
from shelfgap.operators.latest import newest
from shelfgap.operators.merge import prefilter_by_key_hash
from shelfgap.operators.series import month_end_rows, with_pct_changes
from shelfgap.plans.marts.facts import (
    MONTHS_PER_YEAR,
    WEEKS_PER_YEAR,
    fetched_before,
    normalize_indices,
    normalize_prices,
)
from shelfgap.plans.marts.pressure import PAIR_KEY, join_bridge
from shelfgap.sources.schemas import ARRIVAL_ORDER

# Sentinel as-of date for the current snapshot, which includes every row.
FINAL_AS_OF_DATE = date.max


def pressure_as_known(
    prices: DataFrame, indices: DataFrame, bridge: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the latest month known per run date and pair, with its point-in-time and current scores.

    The raw tables are scanned once regardless of the number of run dates. Rows are exploded per run date only
    within a task; each month is shuffled as a single row with one column per run date.
    """
    as_of_dates = [*sorted(set(run_dates)), FINAL_AS_OF_DATE]
    commodity_keys = ["commodity", "run_date"]
    category_keys = ["category", "run_date"]
    paired_prices = prefilter_by_key_hash(
        normalize_prices(prices), "commodity", bridge.select("commodity")
    )
    weekly_prices = _get_values_as_of(
        paired_prices, "commodity", "price_usd", as_of_dates
    )
    weekly_prices = with_pct_changes(
        weekly_prices, commodity_keys, "price_usd", {"cost_yoy": WEEKS_PER_YEAR}
    )
    costs = month_end_rows(weekly_prices, commodity_keys).where(
        col("price_usd").isNotNull()
    )
    costs = _pivot_changes_by_view(costs, "commodity", "cost_yoy", as_of_dates)

    paired_indices = prefilter_by_key_hash(
        normalize_indices(indices), "category", bridge.select("inflation_category")
    )
    monthly_cpi = _get_values_as_of(
        paired_indices, "category", "cpi_index", as_of_dates
    )
    inflation = with_pct_changes(
        monthly_cpi, category_keys, "cpi_index", {"shelf_yoy": MONTHS_PER_YEAR}
    )
    inflation = _pivot_changes_by_view(inflation, "category", "shelf_yoy", as_of_dates)
    inflation = join_bridge(
        inflation.withColumnRenamed("category", "inflation_category"),
        bridge,
        "inflation_category",
    )

    def compute_score_as_of(day: date) -> Column:
        cost_yoy = col(f"cost_yoy_{day}")
        shelf_yoy = col(f"shelf_yoy_{day}")
        return when(
            cost_yoy.isNotNull() & shelf_yoy.isNotNull(),
            squeeze_score(cost_yoy, shelf_yoy),
        ).alias(str(day))

    monthly_scores = inflation.join(costs, ["commodity", "date"]).select(
        *PAIR_KEY, "date", *map(compute_score_as_of, as_of_dates)
    )
    unpivot_expr = stack(
        lit(len(as_of_dates)),
        *[expr for day in as_of_dates for expr in (lit(day), col(str(day)))],
    )
    scores = (
        _repartition_for_fanout(monthly_scores, PAIR_KEY)
        .select(
            *PAIR_KEY,
            "date",
            unpivot_expr.alias("run_date", "known_score"),
            col(str(FINAL_AS_OF_DATE)).alias("final_score"),
        )
        .where(col("known_score").isNotNull() & (col("run_date") != FINAL_AS_OF_DATE))
    )
    return newest(
        scores,
        ["run_date", *PAIR_KEY],
        ["date"],
        ["date", "known_score", "final_score"],
    )


def _get_values_as_of(
    df: DataFrame, key: str, value_column: str, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return the latest known value per series and date as of each `run_date`.

    `as_of_dates` must be ascending. Only the last fetch between two consecutive dates is kept. It is valid from the
    later date (`since`) until superseded (`until`). A row with a null `fetched_at` is used only for the current
    snapshot, and only if no other version exists.
    """
    since_candidates = [when(fetched_before(day), day) for day in as_of_dates[:-1]]
    since = coalesce(
        *since_candidates, when(col("fetched_at").isNotNull(), FINAL_AS_OF_DATE)
    )
    versions = newest(
        df.withColumn("since", since),
        [key, "date", "since"],
        ARRIVAL_ORDER,
        [value_column],
    )
    is_effective = col("run_date") >= coalesce("since", lit(FINAL_AS_OF_DATE))
    not_superseded = col("until").isNull() | (col("run_date") < col("until"))
    return (
        _repartition_for_fanout(versions, [key])
        .withColumn(
            "until",
            lead("since").over(Window.partitionBy(key, "date").orderBy("since")),
        )
        .withColumn("run_date", explode(lit(as_of_dates)))
        .where(is_effective & not_superseded)
        .select(key, "date", "run_date", value_column)
    )


def _pivot_changes_by_view(
    changes: DataFrame, key: str, change_column: str, as_of_dates: Sequence[date]
) -> DataFrame:
    """Pivot `change_column` by as-of date, giving null for a missing month and 0 for an unknown change."""
    filled_change = null_to_zero(col(change_column))
    columns = [
        F.max(when(col("run_date") == day, filled_change)).alias(
            f"{change_column}_{day}"
        )
        for day in as_of_dates
    ]
    return changes.groupBy(key, "date").agg(*columns)


def _repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Use twice the configured shuffle partitions before a fan-out. The explicit count prevents AQE coalescing."""
    return df.repartition(
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
