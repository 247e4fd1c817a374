"""Mart jobs. Each reads the raw tables in `data_dir` and overwrites its output tables in `out_dir`."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfgap.defaults import INCREMENTAL_START
from shelfgap.operators.merge import union_all
from shelfgap.plans.marts import dimensions, releases, star
from shelfgap.session import resolve_output_folder
from shelfgap.sources.schemas import RAW_TABLES
from shelfgap.sources.tables import find_table

log = logging.getLogger(__name__)


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the observation dates of prices and indices."""
    return _rebuild_table(spark, data_dir, out_dir, "dim_date")


def dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag every catalogue row with its commodity exposure. Nothing is written if the catalogue is missing.

    If `out_dir` is given, also write `brand_exposures`, which the risk tables depend on.
    """
    if find_table(spark, data_dir, "food_products") is None:
        log.warning("%s has no catalogue; skipping dim_product.", data_dir)
        return dimensions.dim_product(
            spark.createDataFrame([], RAW_TABLES["food_products"])
        )
    if out_dir:
        _rebuild_table(spark, data_dir, out_dir, "brand_exposures")
    return _rebuild_table(spark, data_dir, out_dir, "dim_product")


def fact_commodities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the weekly change, yearly change and 13-week mean of every commodity's price."""
    return _rebuild_table(spark, data_dir, out_dir, "fact_commodities")


def fact_inflation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly and yearly inflation of every index category."""
    return _rebuild_table(spark, data_dir, out_dir, "fact_inflation")


def fact_fx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly mean EUR/USD rate and its yearly change."""
    return _rebuild_table(spark, data_dir, out_dir, "fact_fx")


def category_pressure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how far input cost growth exceeds retail inflation, per month, category and commodity."""
    return _rebuild_table(spark, data_dir, out_dir, "mart_category_pressure")


def momentum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the 4-week and 12-week price changes over each commodity's latest 16 weeks."""
    return _rebuild_table(spark, data_dir, out_dir, "mart_momentum")


def build_all_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the whole star schema and return the row counts and date range of each written table."""
    written_tables = star.write_all(
        spark, star.read_inputs(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return union_all(
        _compute_table_stats(name, df) for name, df in written_tables.items()
    )


def publish_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_cutoff: date = INCREMENTAL_START,
) -> DataFrame:
    """Publish the marts from data known before `first_cutoff`, then from all data, and compare them by month."""
    inputs = star.read_inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    with releases.shared_by_releases(inputs, first_cutoff) as inputs:
        prepartitioned = ("commodity_prices", "cpi_indices")
        first_manifest = releases.release(
            spark,
            releases.filter_inputs_as_of(inputs, first_cutoff),
            out_dir,
            prepartitioned,
        )
        return releases.compare_releases(
            first_manifest, releases.release(spark, inputs, out_dir, prepartitioned)
        )


def _rebuild_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    return star.publish(
        star.derive(spark, data_dir, name), resolve_output_folder(spark, out_dir), name
    )


def _compute_table_stats(name: str, df: DataFrame) -> DataFrame:
    date_col = col("date") if "date" in df.columns else lit(None).cast("date")
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count(star.TABLES[name].telling_column).alias("filled_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
