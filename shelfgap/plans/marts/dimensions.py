"""Build the date and product dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, quarter, year

from shelfgap.functions.dates import month_name
from shelfgap.functions.rules import exposure
from shelfgap.operators.latest import newest
from shelfgap.sources.schemas import ARRIVAL_ORDER, PRODUCT_ATTRIBUTES

EXPOSURE_COLUMN = "primary_commodity_exposure"


def get_observation_dates(raw_df: DataFrame) -> DataFrame:
    """Return each distinct `obs_date` in raw prices or indices with its earliest fetch time."""
    return raw_df.groupBy("obs_date").agg(F.min("fetched_at").alias("fetched_at"))


def dim_date(prices: DataFrame, indices: DataFrame) -> DataFrame:
    """Build the sorted date dimension from price and index observation dates. Gaps are not filled."""
    dates = prices.select("obs_date").union(indices.select("obs_date")).distinct()
    return dates.orderBy("obs_date").select(
        col("obs_date").alias("date"),
        year("obs_date").cast("long").alias("year"),
        month("obs_date").cast("long").alias("month"),
        quarter("obs_date").cast("long").alias("quarter"),
        month_name(col("obs_date")).alias("month_name"),
    )


def with_exposure(products: DataFrame) -> DataFrame:
    """Add each product's primary commodity exposure, derived from its category."""
    return products.withColumn(EXPOSURE_COLUMN, exposure(col("category")))


def filter_with_product_id(products: DataFrame) -> DataFrame:
    """Drop catalogue rows with a null `product_id`."""
    return products.where(col("product_id").isNotNull())


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension from catalogue rows with an id, adding exposure. Duplicates are kept."""
    return with_exposure(filter_with_product_id(products)).select(
        "product_id", *PRODUCT_ATTRIBUTES, EXPOSURE_COLUMN
    )


def brand_exposures(products: DataFrame) -> DataFrame:
    """Return the catalogue row count and earliest `row_id` per brand and exposure (aliased as `commodity`)."""
    return (
        with_exposure(filter_with_product_id(products))
        .groupBy("brand", col(EXPOSURE_COLUMN).alias("commodity"))
        .agg(count("*").alias("product_count"), F.min("row_id").alias("first_row_id"))
    )


def current_products(products: DataFrame) -> DataFrame:
    """Return the latest row per product with its exposure. Pass only the attribute columns you need."""
    attributes = [name for name in PRODUCT_ATTRIBUTES if name in products.columns]
    return with_exposure(
        newest(
            filter_with_product_id(products), ["product_id"], ARRIVAL_ORDER, attributes
        )
    )
