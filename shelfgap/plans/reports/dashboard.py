"""Tables for the dashboard's overview, cost shock, inflation and risk pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    bround,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from shelfgap import defaults
from shelfgap.functions.dates import format_year_month
from shelfgap.functions.numbers import format_decimal, null_to_zero
from shelfgap.functions.rules import direction, first_matching_label, risk_level
from shelfgap.operators.latest import last_non_null_per_key, newest
from shelfgap.operators.merge import union_all
from shelfgap.operators.ordered import with_row_number
from shelfgap.plans.marts.pressure import PAIR_KEY, filter_non_null_changes

FX_LABEL = "EUR / USD"
HEADLINE_LABEL = "France CPI (All Items)"
MAX_SAMPLE_BRANDS = 5
POINT_COLUMNS = (
    "inflation_category",
    "date",
    "commodity",
    "commodity_yoy_pct",
    "yoy_inflation_pct",
    "cost_squeeze_score",
)


def overview_kpis(
    commodities: DataFrame, inflation: DataFrame, fx: DataFrame
) -> DataFrame:
    """Build KPI cards from the latest records for the exchange rate, headline CPI and each commodity."""
    non_null_prices = commodities.where(col("price_usd").isNotNull())
    latest_prices = newest(
        non_null_prices,
        ["commodity"],
        ["date"],
        ["date", "price_usd", "yoy_change_pct"],
    )
    headline_cpi = inflation.where(col("category") == defaults.HEADLINE_CATEGORY)
    latest_cpi = newest(
        headline_cpi.where(col("yoy_inflation_pct").isNotNull()), ["category"], ["date"]
    )
    latest_fx = fx.orderBy(desc("date")).limit(1)
    return union_all(
        [
            _build_kpi_cards(
                latest_fx, "fx", lit(FX_LABEL), "fx_eur_usd", "yoy_change_pct", places=4
            ),
            _build_kpi_cards(
                latest_cpi, "cpi", lit(HEADLINE_LABEL), "cpi_index", "yoy_inflation_pct"
            ),
            _build_kpi_cards(
                latest_prices,
                "commodity",
                concat("commodity", lit(" (USD)")),
                "price_usd",
                "yoy_change_pct",
            ),
        ]
    )


def _build_kpi_cards(
    rows: DataFrame, kind: str, label: Column, value: str, yoy_col: str, places: int = 1
) -> DataFrame:
    return rows.select(
        lit(kind).alias("kind"),
        label.alias("label"),
        "date",
        col(value).alias("latest_value"),
        col(yoy_col).alias("yoy_pct"),
        direction(col(yoy_col)).alias("direction"),
        format_decimal(col(value), places).alias("value_text"),
        format_decimal(F.abs(yoy_col), 1).alias("change_text"),
    )


def category_drilldown(pressure: DataFrame, category: str | None = None) -> DataFrame:
    """Number one category's monthly rows by date and commodity. Defaults to the first category by name."""
    if category is None:
        category = pressure.agg(F.min("inflation_category")).first()[0]
    return all_drilldowns(pressure.where(col("inflation_category") == category))


def all_drilldowns(pressure: DataFrame) -> DataFrame:
    """Number the monthly rows within each category, ordered by date and commodity."""
    numbered_df = with_row_number(
        pressure.select(*POINT_COLUMNS),
        ["inflation_category"],
        ["date", "commodity"],
        "point_no",
    )
    return numbered_df.select("point_no", *POINT_COLUMNS)


def shock_heatmap(commodities: DataFrame) -> DataFrame:
    """Sum and count the weekly YoY price changes per month and commodity."""
    return (
        commodities.where(col("yoy_change_pct").isNotNull())
        .groupBy(format_year_month(col("date")).alias("month"), "commodity")
        .agg(F.sum("yoy_change_pct").alias("yoy_sum"), count("*").alias("week_count"))
    )


def pass_through_points(pressure: DataFrame) -> DataFrame:
    """Label each month `pass_through` if inflation exceeds the cost change, `squeeze` if lower, else `neutral`."""
    cost_yoy = col("commodity_yoy_pct")
    cpi_yoy = col("yoy_inflation_pct")
    label = first_matching_label(
        {"pass_through": cpi_yoy > cost_yoy, "squeeze": cpi_yoy < cost_yoy}, "neutral"
    )
    return filter_non_null_changes(pressure).select(
        "date", *PAIR_KEY, cost_yoy, cpi_yoy, label.alias("side")
    )


def with_risk(exposures: DataFrame, commodities: DataFrame) -> DataFrame:
    """Add the latest YoY change, rounded to one decimal, and the risk level for each row's `commodity`.

    The risk level uses the rounded value, so 30.04 does not exceed 30. Only the few commodities in
    `defaults.EXPOSURES` are read and broadcast.
    """
    changes = commodities.where(col("commodity").isin(*defaults.EXPOSURES))
    latest_changes = last_non_null_per_key(
        changes.select("commodity", "date", "yoy_change_pct"), ["commodity"]
    ).drop("date")
    rounded_yoy = bround(null_to_zero(col("yoy_change_pct")), 1)
    return exposures.join(broadcast(latest_changes), "commodity", "left").select(
        *exposures.columns,
        rounded_yoy.alias("commodity_yoy_pct"),
        risk_level(rounded_yoy).alias("risk_level")
    )


def summarize_exposures(brands: DataFrame) -> DataFrame:
    """Return the product count and the first five brands ingested for each exposure in `brand_exposures`."""
    ingestion_window = Window.partitionBy("commodity").orderBy("first_row_id", "brand")
    ordered_brands = sort_array(collect_list(struct("place", "brand")))["brand"]
    # Spark pushes the row number limit below the shuffle, so the window never processes the full set of brands.
    samples = (
        brands.withColumn("place", row_number().over(ingestion_window))
        .where(col("place") <= MAX_SAMPLE_BRANDS)
        .groupBy("commodity")
        .agg(array_join(ordered_brands, ", ").alias("sample_brands"))
    )
    return (
        brands.groupBy("commodity")
        .agg(F.sum("product_count").alias("product_count"))
        .join(samples, "commodity")
    )


def risk_table(brands: DataFrame, commodities: DataFrame) -> DataFrame:
    """Rank the catalogue's small set of exposures by latest YoY price change, in descending order."""
    rank = row_number().over(Window.orderBy(desc("commodity_yoy_pct"), "commodity"))
    return with_risk(summarize_exposures(brands), commodities).withColumn(
        "risk_rank", rank.cast("long")
    )


def squeeze_matrix_latest(pressure: DataFrame) -> DataFrame:
    """Pivot each category's latest scores to one column per benchmark, plus the mean of its other commodities.

    Cells with no matching category-commodity pair default to 0.
    """
    benchmark_conditions = {
        name.lower(): col("commodity") == name for name in defaults.BENCHMARKS
    }
    pivot_key = first_matching_label(benchmark_conditions, "other_mean")
    agg_exprs = [
        null_to_zero(avg(when(pivot_key == name, col("cost_squeeze_score")))).alias(
            name
        )
        for name in (*benchmark_conditions, "other_mean")
    ]
    return (
        newest(pressure, PAIR_KEY, ["date"], ["cost_squeeze_score"])
        .groupBy("inflation_category")
        .agg(*agg_exprs)
    )
