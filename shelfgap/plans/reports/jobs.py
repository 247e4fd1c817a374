"""Reporting jobs. `data_dir` contains either the marts or the raw tables to derive them from."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfgap.defaults import RUN_DATE, RUN_TIME_UTC
from shelfgap.plans.marts import star
from shelfgap.plans.marts.star import load
from shelfgap.plans.reports import charts, dashboard, document, findings, pages
from shelfgap.session import resolve_output_folder, run_concurrently
from shelfgap.sources import files
from shelfgap.sources.json_files import publish_records
from shelfgap.sources.tables import find_table

FACT_TABLES = ("fact_commodities", "fact_inflation", "fact_fx")
RUN_TIMESTAMP = datetime.combine(RUN_DATE, RUN_TIME_UTC)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and YoY change for the exchange rate, headline CPI and each commodity."""
    return dashboard.overview_kpis(
        *[load(spark, data_dir, name) for name in FACT_TABLES]
    )


def category_drilldown(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return one category's cost change, inflation and squeeze score over time."""
    return dashboard.category_drilldown(
        load(spark, data_dir, "mart_category_pressure"), category
    )


def risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level, product count and sample brands for each commodity exposure in the catalogue."""
    return dashboard.risk_table(
        load(spark, data_dir, "brand_exposures"),
        load(spark, data_dir, "fact_commodities"),
    )


def shock_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate YoY price changes by month and commodity."""
    return dashboard.shock_heatmap(load(spark, data_dir, "fact_commodities"))


def pass_through_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month, category and commodity as cost pass-through, margin squeeze or neutral."""
    return dashboard.pass_through_points(
        load(spark, data_dir, "mart_category_pressure")
    )


def squeeze_matrix_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest squeeze scores to one row per category and one column per benchmark."""
    return dashboard.squeeze_matrix_latest(
        load(spark, data_dir, "mart_category_pressure")
    )


def squeeze_matrix_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated cells of the category-by-commodity matrix of mean squeeze scores."""
    return charts.squeeze_matrix_mean(load(spark, data_dir, "mart_category_pressure"))


def yoy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commodities and categories separately by latest YoY change."""
    return charts.yoy_ranking(
        load(spark, data_dir, "fact_commodities"),
        load(spark, data_dir, "fact_inflation"),
    )


def monthly_price_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one JSON record per commodity with its monthly prices."""
    series = charts.monthly_price_series(load(spark, data_dir, "fact_commodities"))
    return publish_records(
        series,
        files.join(resolve_output_folder(spark, out_dir), "monthly_price_series"),
    )


def inflation_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one JSON record per category with its YoY inflation history."""
    series = charts.inflation_series(load(spark, data_dir, "fact_inflation"))
    return publish_records(
        series, files.join(resolve_output_folder(spark, out_dir), "inflation_series")
    )


def momentum_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one JSON record per commodity with its last 16 weeks and short-term changes."""
    series = charts.momentum_series(load(spark, data_dir, "mart_momentum"))
    return publish_records(
        series, files.join(resolve_output_folder(spark, out_dir), "momentum_series")
    )


def latest_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null values for each category-commodity pair."""
    return findings.latest_pressure(load(spark, data_dir, "mart_category_pressure"))


def pressure_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-commodity pairs with the greatest cost pressure and the greatest cost relief."""
    return findings.get_pressure_findings(
        load(spark, data_dir, "mart_category_pressure")
    )


def commodity_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodities with the highest and lowest YoY price change."""
    return findings.commodity_regime(load(spark, data_dir, "fact_commodities"))


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodities with the strongest and weakest 12-week momentum."""
    return findings.momentum_leaders(load(spark, data_dir, "mart_momentum"))


def fx_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly exchange rate and its three-month change."""
    return findings.fx_context(load(spark, data_dir, "fact_fx"))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness as the latest date with valid data for each source."""
    return findings.source_coverage(
        *[load(spark, data_dir, name) for name in FACT_TABLES]
    )


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all headline findings in one row, with null for any finding that lacks supporting data."""
    has_marts = all(
        find_table(spark, data_dir, name) is not None
        for name in document.REQUIRED_MARTS
    )
    return document.summary(
        document.read_marts(
            spark, data_dir if has_marts else _write_marts(spark, data_dir, None)
        )
    )


def report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_instant: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Write the required marts, publish the report, and return its metadata, KPIs and findings by JSON path."""
    out_dir = _write_marts(spark, data_dir, out_dir)
    report = document.publish(
        spark, out_dir, run_instant, files.join(out_dir, document.REPORT_FILE)
    )
    return document.flatten_report_summary(report)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the marts, write all page datasets to the `dashboard` folder, and return their summary statistics."""
    out_dir = resolve_output_folder(spark, out_dir)
    star.write_all(spark, star.read_inputs(spark, data_dir), out_dir)
    return pages.write_pages(spark, out_dir, files.join(out_dir, "dashboard"))


def _write_marts(spark: SparkSession, raw_dir: str, out_dir: str | None) -> str:
    inputs = star.read_inputs(spark, raw_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    for layer in (FACT_TABLES, star.BUILD_LAYERS[-1]):
        run_concurrently(spark, partial(star.write, spark, inputs, out_dir), layer)
    return out_dir
