"""Approximate aggregations using mergeable sketches. Tasks shuffle a few kilobytes per group instead of its rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from shelfgap.functions.dates import month_start, format_year_month
from shelfgap.plans.marts.dimensions import (
    EXPOSURE_COLUMN,
    filter_with_product_id,
    with_exposure,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Maximum rank error of a quantile, as a fraction of the number of values.
RANK_ERROR = 0.001

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent, and nearly exact counts at low cardinality.
REGISTER_BITS = 14
ALL_MONTHS = "all"

# With this many counters, the error in a brand's count is below 0.2 percent of the rows. A threshold of
# 0.75 percent therefore includes every brand with at least 1 percent, and none with less than 0.5.
BRAND_COUNTERS = 2000
DOMINANT_SHARE = 0.0075


def yoy_quantiles(commodities: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of the YoY price change across all weeks and commodities."""
    approx_quantiles = percentile_approx(
        "yoy_change_pct", list(QUANTILES.values()), int(1 / RANK_ERROR)
    )
    return (
        commodities.where(col("yoy_change_pct").isNotNull())
        .groupBy(month_start(col("date")).alias("date"))
        .agg(count("*").alias("value_count"), approx_quantiles.alias("quantiles"))
        .select(
            "date",
            "value_count",
            *[col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


def catalogue_counts(products: DataFrame) -> DataFrame:
    """Estimate distinct product and brand counts per exposure, by fetch month and overall.

    Totals are unions of the monthly sketches. Values are hashed first because sketches ignore empty strings.
    """
    source_cols = {"product_estimate": "product_id", "brand_estimate": "brand"}
    sketches = [
        hll_sketch_agg(xxhash64(column), REGISTER_BITS).alias(name)
        for name, column in source_cols.items()
    ]
    return (
        with_exposure(filter_with_product_id(products))
        .groupBy(
            col(EXPOSURE_COLUMN).alias("exposure"),
            month_start(to_date("fetched_at")).alias("month"),
        )
        .agg(count("*").alias("row_count"), *sketches)
        .withColumn(
            "period", explode(array(format_year_month(col("month")), lit(ALL_MONTHS)))
        )
        .groupBy("exposure", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[_estimate_cardinality(name).alias(name) for name in source_cols]
        )
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate a distinct count from HLL sketches. The self-union makes it independent of input order and duplicates."""
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def dominant_brands(dim_product: DataFrame) -> DataFrame:
    """Return the brands that account for about 1 percent or more of an exposure's catalogue rows."""
    top_brands = call_function(
        "approx_top_k", col("brand"), lit(BRAND_COUNTERS), lit(BRAND_COUNTERS)
    )
    return (
        dim_product.groupBy(col(EXPOSURE_COLUMN).alias("exposure"))
        .agg(count("*").alias("exposure_rows"), top_brands.alias("frequent"))
        .select("exposure", "exposure_rows", inline("frequent"))
        .where(col("count") >= DOMINANT_SHARE * col("exposure_rows"))
        .select(
            "exposure",
            col("item").alias("brand"),
            "exposure_rows",
            col("count").alias("row_estimate"),
        )
    )
