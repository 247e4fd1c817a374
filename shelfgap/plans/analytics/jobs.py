"""Analytics jobs. `data_dir` contains either the marts or the raw tables to derive them from."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.plans.analytics import (
    catalogue,
    network,
    pass_through,
    prices,
    sketches,
    squeeze,
)
from shelfgap.plans.marts.pressure import get_monthly_costs
from shelfgap.plans.marts.star import load


def cost_cpi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's inflation with the cost changes of each of its commodities."""
    return pass_through.cost_cpi_correlation(
        load(spark, data_dir, "mart_category_pressure")
    )


def rolling_cost_cpi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation between input cost changes and inflation for each month."""
    return pass_through.rolling_cost_cpi_correlation(
        load(spark, data_dir, "mart_category_pressure")
    )


def pass_through_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many months a commodity's cost changes take to reach a category's shelf prices."""
    return pass_through.pass_through_lag(
        load(spark, data_dir, "mart_category_pressure")
    )


def shock_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each price shock that was not passed through to shelf prices."""
    pressure = load(spark, data_dir, "mart_category_pressure")
    inflation = load(spark, data_dir, "fact_inflation")
    return pass_through.shock_absorption(pressure, inflation)


def squeeze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every continuous period of margin compression."""
    return squeeze.squeeze_episodes(load(spark, data_dir, "mart_category_pressure"))


def category_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the frequency and severity of their margin squeezes."""
    return squeeze.category_vulnerability(
        load(spark, data_dir, "mart_category_pressure")
    )


def fx_adjusted_squeeze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the squeeze score in euros and isolate the FX effect."""
    return squeeze.fx_adjusted_squeeze(load(spark, data_dir, "mart_category_pressure"))


def squeeze_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly change in the squeeze score into price, base and shelf price effects."""
    return squeeze.squeeze_attribution(load(spark, data_dir, "mart_category_pressure"))


def squeeze_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the squeezed categories per commodity and month."""
    return squeeze.squeeze_breadth(load(spark, data_dir, "mart_category_pressure"))


def monthly_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every commodity, in the bridge table or not, to the monthly price and YoY change used for scoring."""
    return get_monthly_costs(load(spark, data_dir, "fact_commodities"))


def prices_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every weekly price to euros at the last known daily rate."""
    return prices.prices_in_eur(
        load(spark, data_dir, "fact_commodities"), load(spark, data_dir, "fx_rates")
    )


def price_rebase_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every commodity's monthly prices to 100."""
    return prices.price_rebase_100(load(spark, data_dir, "fact_commodities"))


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's median price change by month of the year, to help time purchases."""
    return prices.price_seasonality(load(spark, data_dir, "fact_commodities"))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, maximum run-up and maximum drawdown per commodity and year."""
    return prices.price_volatility(load(spark, data_dir, "fact_commodities"))


def benchmark_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's correlation and beta against the benchmark futures."""
    return prices.benchmark_comovement(load(spark, data_dir, "fact_commodities"))


def risk_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every week in which a commodity's risk level changed."""
    return prices.risk_band_transitions(load(spark, data_dir, "fact_commodities"))


def brand_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each brand's products by commodity risk level."""
    return catalogue.brand_risk(
        load(spark, data_dir, "brand_exposures"),
        load(spark, data_dir, "fact_commodities"),
    )


def catalogue_weighted_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly cost pressure by weighting cost changes by its product mix."""
    inputs = [
        load(spark, data_dir, name)
        for name in ("food_products", "fact_commodities", "fact_inflation")
    ]
    return catalogue.catalogue_weighted_pressure(*inputs)


def exposure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products and brands by exposure, nutrition grade and origin, with all subtotals."""
    return catalogue.exposure_breakdown(load(spark, data_dir, "food_products"))


def approx_yoy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distribution of YoY price changes across all commodities."""
    return sketches.yoy_quantiles(load(spark, data_dir, "fact_commodities"))


def approx_catalogue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and brand counts for each exposure, per load month and overall."""
    return sketches.catalogue_counts(load(spark, data_dir, "food_products"))


def approx_dominant_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the brands that dominate each commodity exposure."""
    return sketches.dominant_brands(load(spark, data_dir, "dim_product"))


def bridge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the categories and commodities that share cost risk, directly or transitively."""
    return network.bridge_components(load(spark, data_dir, "category_bridge"))
