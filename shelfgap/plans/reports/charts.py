"""Chart data for any number of series: one row per series, bar or matrix cell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bround, col, count, element_at

from shelfgap.functions.rules import direction
from shelfgap.operators.latest import last_non_null_per_key
from shelfgap.operators.merge import union_with_source
from shelfgap.operators.ordered import with_row_number
from shelfgap.operators.series import month_end_rows, collect_series_arrays
from shelfgap.operators.skew import salted_join
from shelfgap.plans.marts.pressure import PAIR_KEY
from shelfgap.session import materialize


def get_monthly_prices(commodities: DataFrame) -> DataFrame:
    """Return the last price per commodity and month, falling back to an earlier week if the last is null."""
    non_null_prices = commodities.where(col("price_usd").isNotNull()).select(
        "commodity", "date", "price_usd"
    )
    return month_end_rows(non_null_prices, ["commodity"])


def monthly_price_series(commodities: DataFrame) -> DataFrame:
    """Collect each commodity's months and prices into parallel arrays."""
    return collect_series_arrays(
        get_monthly_prices(commodities), ["commodity"], {"prices": col("price_usd")}
    )


def inflation_series(inflation: DataFrame) -> DataFrame:
    """Collect each category's months and YoY inflation rates into parallel arrays, skipping null rates."""
    rate = col("yoy_inflation_pct")
    return collect_series_arrays(
        inflation.where(rate.isNotNull()), ["category"], {"yoy_values": rate}
    )


def momentum_series(momentum: DataFrame) -> DataFrame:
    """Return each commodity's recent weeks as parallel arrays, plus the latest week's changes, preserving nulls."""
    array_cols = {"prices": col("price_usd"), "wow_pct": bround("wow_change_pct", 2)}
    change_cols = {
        "change_4w": col("change_4w_pct"),
        "change_12w": col("change_12w_pct"),
    }
    series_df = collect_series_arrays(momentum, ["commodity"], array_cols | change_cols)
    return series_df.withColumns(
        {name: bround(element_at(name, -1), 1) for name in change_cols}
    )


def get_latest_yoy_change(facts: DataFrame, key_col: str, change_col: str) -> DataFrame:
    """Return each series' latest non-null YoY change, regardless of age, as `label`, `date` and `yoy_pct`."""
    changes = facts.select(
        col(key_col).alias("label"), "date", col(change_col).alias("yoy_pct")
    )
    return last_non_null_per_key(changes.where(col("yoy_pct").isNotNull()), ["label"])


def yoy_ranking(commodities: DataFrame, inflation: DataFrame) -> DataFrame:
    """Rank commodities and categories separately by latest YoY change, in ascending order."""
    changes_by_kind = {
        "commodity": get_latest_yoy_change(commodities, "commodity", "yoy_change_pct"),
        "category": get_latest_yoy_change(inflation, "category", "yoy_inflation_pct"),
    }
    latest_changes = union_with_source("kind", changes_by_kind).withColumn(
        "direction", direction(col("yoy_pct"))
    )
    return with_row_number(latest_changes, ["kind"], ["yoy_pct", "label"], "yoy_rank")


def compute_mean_scores(pressure: DataFrame) -> DataFrame:
    """Compute the month count and mean squeeze score for each category-commodity pair."""
    agg_exprs = [
        count("*").alias("month_count"),
        avg("cost_squeeze_score").alias("mean_score"),
    ]
    return pressure.groupBy(*PAIR_KEY).agg(*agg_exprs)


def squeeze_matrix_mean(pressure: DataFrame) -> DataFrame:
    """Return the populated cells of the category-by-commodity mean score matrix, with their axis indices.

    The matrix stays sparse because a dense one grows with the product of its dimensions.
    """
    cells = materialize(compute_mean_scores(pressure))
    labels = cells.unpivot([], list(PAIR_KEY), "axis", "label").distinct()
    numbered_labels = materialize(with_row_number(labels, ["axis"], ["label"], "place"))
    indexed_cells = cells
    for axis, index_col in zip(PAIR_KEY, ("y_index", "x_index")):
        axis_indices = (
            numbered_labels.where(col("axis") == axis)
            .select("label", col("place") - 1)
            .toDF(axis, index_col)
        )
        indexed_cells = salted_join(
            indexed_cells, axis_indices, [axis], spread_by=PAIR_KEY, measured_on=cells
        )
    return indexed_cells.select(
        *PAIR_KEY, "y_index", "x_index", "month_count", "mean_score"
    )
