"""Jointly estimate the share of each category's inflation driven by each of its commodities.

A category can have any number of commodities, but an optimal fit uses fewer commodities than there are months.
Each task therefore fits only a working set: the active commodities plus the top-scoring candidates. Spark then
scores the rest against the residual, and this repeats until none of them can reduce the error, which gives the
exact optimum. A category with few commodities converges after the first fit.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    create_map,
    desc_nulls_last,
    element_at,
    explode,
    first,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    pandas_udf,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shelfgap.functions.evaluation import evaluate_once
from shelfgap.functions.numbers import null_to_zero
from shelfgap.functions.vectors import dot, vector_sum
from shelfgap.models.solvers import TOLERANCE, nonnegative_least_squares
from shelfgap.models.training import snap_loss_to_zero
from shelfgap.operators.merge import union_all
from shelfgap.operators.skew import salted_join
from shelfgap.plans.marts.pressure import PAIR_KEY, filter_finite_changes
from shelfgap.session import materialize

MIN_MONTHS = 12
WORKING_SET_SIZE = 200
CATEGORY_KEYS = ["inflation_category"]


def cost_share_fit(
    pressure: DataFrame, working_set_size: int = WORKING_SET_SIZE
) -> DataFrame:
    """Return the cost share per category and commodity from a non-negative least-squares fit of the inflation rate."""
    return fit_pair_shares(pressure, working_set_size).select(
        *PAIR_KEY,
        size("shelf").cast("long").alias("month_count"),
        "cost_share",
        "intercept",
        snap_loss_to_zero(col("error")).alias("mean_squared_error"),
    )


def fit_pair_shares(
    pressure: DataFrame, working_set_size: int = WORKING_SET_SIZE
) -> DataFrame:
    """Return each pair's series and `cost_share`, with the `intercept`, `residual` and `error` of its category's fit."""
    design_columns = materialize(_build_design_columns(pressure))
    empty_shares = create_map().cast("map<string,double>")
    candidates = design_columns.withColumns(
        {"shares": empty_shares, "residual": col("shelf"), "error": lit(np.inf)}
    )
    converged = []
    while True:
        fits = materialize(
            _fit_working_sets(_select_working_set(candidates, working_set_size))
        )
        needs_refit = (col("width") > working_set_size) & (
            col("error") < col("error_before") * (1 - TOLERANCE)
        )
        converged.append(
            fits.where(~needs_refit).select(
                *CATEGORY_KEYS, "shares", "intercept", "residual", "error"
            )
        )
        pending = fits.where(needs_refit).select(
            *CATEGORY_KEYS, "shares", "residual", "error"
        )
        if pending.isEmpty():
            break
        candidates = salted_join(
            design_columns, pending, CATEGORY_KEYS, spread_by=["commodity"]
        )
    fitted = salted_join(
        design_columns, union_all(converged), CATEGORY_KEYS, spread_by=["commodity"]
    )
    return fitted.withColumn(
        "cost_share", null_to_zero(col("shares")[col("commodity")])
    ).drop("shares")


def _build_design_columns(pressure: DataFrame) -> DataFrame:
    """Build one row per pair, with centred `costs` and inflation rates (`shelf`) over the category's complete months.

    `newest` holds the raw observation for the latest of those months.
    """
    points = filter_finite_changes(pressure).select(
        *PAIR_KEY, "date", "commodity_yoy_pct", "yoy_inflation_pct"
    )
    history = sort_array(collect_list(struct(*points.columns[2:])))
    pairs = materialize(points.groupBy(*PAIR_KEY).agg(history.alias("history")))
    commodity_counts = pairs.groupBy(*CATEGORY_KEYS).agg(count("*").alias("width"))
    complete_months = (
        pairs.select(*CATEGORY_KEYS, explode("history.date").alias("date"))
        .groupBy(*CATEGORY_KEYS, "date")
        .count()
        .join(commodity_counts, CATEGORY_KEYS)
        .where(col("count") >= col("width"))
        .groupBy(*CATEGORY_KEYS, "width")
        .agg(collect_list("date").alias("dates"))
        .where(size("dates") >= MIN_MONTHS)
    )
    costs = col("months.commodity_yoy_pct")
    mean = when(array_min(costs) == array_max(costs), costs[0]).otherwise(
        vector_sum(costs) / size(costs)
    )
    return (
        salted_join(pairs, complete_months, CATEGORY_KEYS, spread_by=["commodity"])
        .withColumn(
            "months",
            F.filter("history", lambda month: array_contains("dates", month["date"])),
        )
        .withColumn("mean_cost", evaluate_once(mean))
        .select(
            *PAIR_KEY,
            "width",
            "mean_cost",
            transform(costs, lambda cost: cost - col("mean_cost")).alias("costs"),
            col("months.yoy_inflation_pct").alias("shelf"),
            element_at("months", -1).alias("newest"),
        )
    )


def _select_working_set(candidates: DataFrame, top_n: int) -> DataFrame:
    """Select the active commodities plus the `top_n` inactive ones most correlated with the residual.

    Spark applies the row number limit before the shuffle, so no task receives all rows of a large category.
    """
    is_active = map_contains_key("shares", col("commodity"))
    costs = col("costs")
    gain = try_divide(dot(costs, col("residual")), sqrt(dot(costs, costs)))
    rank = row_number().over(
        Window.partitionBy(*CATEGORY_KEYS).orderBy(desc_nulls_last("gain"), "commodity")
    )
    ranked_inactive = (
        candidates.where(~is_active).withColumn("gain", gain).withColumn("place", rank)
    )
    return candidates.where(is_active).unionByName(
        ranked_inactive.where(col("place") <= top_n).drop("gain", "place")
    )


def _fit_working_sets(working_sets: DataFrame) -> DataFrame:
    @pandas_udf("weights array<double>, residual array<double>")
    def solve_nnls(costs: pd.Series, inflation_rates: pd.Series) -> pd.DataFrame:
        fits = []
        for columns, rates in zip(costs, inflation_rates):
            columns = np.column_stack(columns)
            target = rates - rates.mean()
            weights = nonnegative_least_squares(columns, target)
            fits.append((weights, target - columns @ weights))
        return pd.DataFrame(fits, columns=["weights", "residual"])

    members = sort_array(collect_list(struct("commodity", "mean_cost", "costs")))
    weights = col("fit.weights")
    residual = col("fit.residual")
    month_count = size("shelf")
    shares = map_filter(
        map_from_arrays("members.commodity", weights), lambda _, share: share > 0
    )
    return (
        working_sets.groupBy(
            *CATEGORY_KEYS, "width", col("error").alias("error_before")
        )
        .agg(members.alias("members"), first("shelf").alias("shelf"))
        .withColumn("fit", solve_nnls("members.costs", "shelf"))
        .select(
            *CATEGORY_KEYS,
            "width",
            "error_before",
            shares.alias("shares"),
            residual.alias("residual"),
            (
                vector_sum(col("shelf")) / month_count
                - dot(weights, col("members.mean_cost"))
            ).alias("intercept"),
            (dot(residual, residual) / month_count).alias("error"),
        )
    )
