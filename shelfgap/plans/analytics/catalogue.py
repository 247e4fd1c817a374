"""Commodity risk across the product catalogue.

Products are pre-aggregated by brand and exposure to avoid skew. Even a brand that accounts for a
third of the catalogue is reduced to a few rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    grouping_id,
    min_by,
    struct,
    when,
)

from shelfgap import defaults
from shelfgap.functions.rules import squeeze_score
from shelfgap.operators.series import month_end_rows
from shelfgap.plans.marts.dimensions import EXPOSURE_COLUMN, current_products
from shelfgap.plans.reports.dashboard import with_risk
from shelfgap.sources.schemas import ARRIVAL_ORDER

NO_VALUE = "(none)"
ALL_VALUES = "(all)"


def brand_risk(brands: DataFrame, commodities: DataFrame) -> DataFrame:
    """Aggregate `brand_exposures` by brand: product counts by risk level, mean YoY cost change and top exposure."""
    product_count = col("product_count")
    exposure = col("commodity")
    counts_by_level = [
        F.sum(when(col("risk_level") == level, product_count).otherwise(0)).alias(
            f"{level.lower()}_count"
        )
        for level in defaults.RISK_LEVELS
    ]
    top_exposure = min_by(
        exposure,
        when(exposure != defaults.NO_EXPOSURE, struct(-product_count, exposure)),
    )
    return (
        with_risk(brands, commodities)
        .groupBy("brand")
        .agg(
            F.sum(product_count).alias("product_count"),
            *counts_by_level,
            (
                F.sum(product_count * col("commodity_yoy_pct")) / F.sum(product_count)
            ).alias("mean_yoy_pct"),
            top_exposure.alias("top_exposure"),
        )
    )


def catalogue_weighted_pressure(
    products: DataFrame, commodities: DataFrame, inflation: DataFrame
) -> DataFrame:
    """Compute each brand's monthly cost change, weighted by current product mix, and its gap to food inflation.

    The small monthly benchmark table is broadcast. Rows are repartitioned by brand before that join fans them out.
    """
    current = current_products(
        products.select("product_id", "brand", "category", *ARRIVAL_ORDER)
    )
    product_mix = current.where(col(EXPOSURE_COLUMN) != defaults.NO_EXPOSURE).groupBy(
        "brand", col(EXPOSURE_COLUMN).alias("commodity")
    )
    food_inflation = inflation.where(col("category") == defaults.FOOD_CATEGORY).select(
        "date", "yoy_inflation_pct"
    )
    monthly_benchmarks = (
        month_end_rows(
            commodities.where(col("commodity").isin(*defaults.BENCHMARKS)),
            ["commodity"],
        )
        .where(col("yoy_change_pct").isNotNull())
        .join(broadcast(food_inflation), "date", "left")
    )
    weighted_cost_yoy = F.sum(col("count") * col("yoy_change_pct")) / F.sum("count")
    return (
        product_mix.count()
        .repartition("brand")
        .join(broadcast(monthly_benchmarks), "commodity")
        .groupBy("brand", "date")
        .agg(
            F.sum("count").alias("covered_products"),
            weighted_cost_yoy.alias("cost_yoy_pct"),
            squeeze_score(weighted_cost_yoy, F.max("yoy_inflation_pct")).alias(
                "squeeze_score"
            ),
        )
    )


def exposure_breakdown(products: DataFrame) -> DataFrame:
    """Count current products and brands by exposure, nutrition grade and origin, with all subtotals."""
    dimensions = ["exposure", "nutriscore", "origin_country"]
    current = current_products(products.drop("product_name")).withColumnRenamed(
        EXPOSURE_COLUMN, "exposure"
    )
    return (
        current.fillna(NO_VALUE, dimensions)
        .groupBy(*dimensions, "brand")
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("long").alias("total_level"),
            F.sum("count").alias("product_count"),
            count_distinct("brand").alias("brand_count"),
        )
        .fillna(ALL_VALUES, dimensions)
        .select("total_level", *dimensions, "product_count", "brand_count")
    )
