"""Margin squeeze analytics: affected categories, duration and FX effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lead,
    min_by,
    row_number,
    struct,
    try_divide,
)

from shelfgap.functions.dates import month_index
from shelfgap.functions.numbers import pct_change
from shelfgap.functions.rules import squeeze_score
from shelfgap.operators.ordered import with_row_number
from shelfgap.operators.series import date_window, value_at_month_offset
from shelfgap.plans.marts.pressure import PAIR_KEY, filter_non_null_changes


def squeeze_episodes(pressure: DataFrame) -> DataFrame:
    """Return each run of consecutive months in which a pair's score was positive, with its duration and peak."""
    score = col("cost_squeeze_score")
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    episode_id = month_index(col("date")) - row_number().over(date_window(PAIR_KEY))
    return (
        pressure.withColumn(
            "is_newest", lead("date").over(date_window(PAIR_KEY)).isNull()
        )
        .where(score > 0)
        .withColumn("run", episode_id)
        .groupBy(*PAIR_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("month_count"),
            F.max(score).alias("peak_score"),
            min_by("date", struct(-score, "date")).alias("peak_date"),
            avg(score).alias("mean_score"),
            bool_or("is_newest").alias("ongoing"),
        )
        .drop("run")
    )


def category_vulnerability(pressure: DataFrame) -> DataFrame:
    """Rank categories by the share of months in which any of their commodities had a positive squeeze score."""
    # Negate the score so that the minimum struct has the highest score, with ties broken by commodity name.
    severity_key = struct((-col("cost_squeeze_score")).alias("negated"), "commodity")
    score = -col("worst.negated")
    monthly_worst = (
        filter_non_null_changes(pressure)
        .groupBy("inflation_category", "date")
        .agg(F.min(severity_key).alias("worst"))
    )
    category_stats = monthly_worst.groupBy("inflation_category").agg(
        count("*").alias("month_count"),
        count_if(score > 0).alias("squeezed_months"),
        (count_if(score > 0) / count("*")).alias("squeezed_share"),
        avg(score).alias("mean_score"),
        F.max(score).alias("worst_score"),
        F.min("worst")["commodity"].alias("worst_commodity"),
    )
    order_by = [-col("squeezed_share"), -col("worst_score"), "inflation_category"]
    return with_row_number(category_stats, [], order_by, "vulnerability_rank")


def fx_adjusted_squeeze(pressure: DataFrame) -> DataFrame:
    """Restate the squeeze score for a buyer paying in euros. The rate is USD per EUR, so a rise lowers costs."""
    cost_yoy = col("commodity_yoy_pct")
    fx_yoy = col("fx_yoy_pct")
    cost_yoy_eur = try_divide(cost_yoy - fx_yoy, 100 + fx_yoy) * 100
    return pressure.where(cost_yoy.isNotNull() & (fx_yoy != -100)).select(
        "date",
        *PAIR_KEY,
        "cost_squeeze_score",
        cost_yoy_eur.alias("commodity_yoy_eur_pct"),
        (cost_yoy_eur - cost_yoy).alias("fx_effect"),
        squeeze_score(cost_yoy_eur, col("yoy_inflation_pct")).alias(
            "eur_squeeze_score"
        ),
    )


def squeeze_attribution(pressure: DataFrame) -> DataFrame:
    """Decompose each pair's month-over-month score change into three additive effects.

    The `base_effect` comes from an old price change leaving the YoY comparison, even if current prices are flat.
    The `price_effect` comes from this month's price change, and the `shelf_effect` from the change in inflation.
    """
    price = col("commodity_price_usd")
    cost_yoy = col("commodity_yoy_pct")
    inflation_yoy = col("yoy_inflation_pct")
    previous_month_cols = {
        "price_before": value_at_month_offset(price, PAIR_KEY, -1),
        "cost_before": value_at_month_offset(cost_yoy, PAIR_KEY, -1),
        "shelf_before": value_at_month_offset(inflation_yoy, PAIR_KEY, -1),
    }
    cost_yoy_delta = cost_yoy - col("cost_before")
    shelf_effect = col("shelf_before") - inflation_yoy
    price_effect = pct_change(price, col("price_before")) * (
        1 + col("cost_before") / 100
    )
    return (
        filter_non_null_changes(pressure)
        .withColumns(previous_month_cols)
        .where(col("price_before") != 0)
        .select(
            "date",
            *PAIR_KEY,
            (cost_yoy_delta + shelf_effect).alias("score_change"),
            price_effect.alias("price_effect"),
            (cost_yoy_delta - price_effect).alias("base_effect"),
            shelf_effect.alias("shelf_effect"),
        )
    )


def squeeze_breadth(pressure: DataFrame) -> DataFrame:
    """Count the squeezed categories per commodity and month, and identify the worst affected one."""
    score = col("cost_squeeze_score")
    return (
        filter_non_null_changes(pressure)
        .groupBy("commodity", "date")
        .agg(
            count("*").alias("category_count"),
            count_if(score > 0).alias("squeezed_count"),
            avg(score).alias("mean_score"),
            F.max(score).alias("worst_score"),
            min_by("inflation_category", struct(-score, "inflation_category")).alias(
                "worst_category"
            ),
        )
    )
