"""Datasets for the four dashboard pages, built only from stored marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, min_by

from shelfgap.operators.merge import union_all
from shelfgap.plans.analytics.catalogue import brand_risk
from shelfgap.plans.reports import charts, dashboard, findings
from shelfgap.session import run_concurrently
from shelfgap.sources import files
from shelfgap.sources.store import Table
from shelfgap.sources.tables import read_table

REQUIRED_MARTS = (
    "fact_commodities",
    "fact_inflation",
    "fact_fx",
    "mart_category_pressure",
    "brand_exposures",
)


class PageDataset(NamedTuple):
    """A dataset for a dashboard page, with the measure column that the page displays."""

    page: str
    name: str
    measure: str
    rows: DataFrame


def build_page_datasets(spark: SparkSession, mart_dir: str) -> list[PageDataset]:
    """Build the datasets for every page. A missing mart raises an error rather than being recomputed."""
    commodities, inflation, fx, pressure, brands = (
        read_table(spark, mart_dir, name) for name in REQUIRED_MARTS
    )
    return [
        PageDataset(
            "overview",
            "overview_kpis",
            "latest_value",
            dashboard.overview_kpis(commodities, inflation, fx),
        ),
        PageDataset("overview", "fact_commodities", "price_usd", commodities),
        PageDataset("overview", "fact_fx", "fx_eur_usd", fx),
        PageDataset("overview", "fact_inflation", "yoy_inflation_pct", inflation),
        PageDataset(
            "cost_shock",
            "shock_heatmap",
            "yoy_sum",
            dashboard.shock_heatmap(commodities),
        ),
        PageDataset(
            "cost_shock",
            "yoy_ranking",
            "yoy_pct",
            charts.yoy_ranking(commodities, inflation.limit(0)),
        ),
        PageDataset(
            "cost_shock",
            "pass_through_points",
            "commodity_yoy_pct",
            dashboard.pass_through_points(pressure),
        ),
        PageDataset(
            "inflation",
            "category_drilldown",
            "cost_squeeze_score",
            dashboard.all_drilldowns(pressure),
        ),
        PageDataset(
            "risk",
            "risk_table",
            "commodity_yoy_pct",
            dashboard.risk_table(brands, commodities),
        ),
        PageDataset(
            "risk", "brand_risk", "mean_yoy_pct", brand_risk(brands, commodities)
        ),
        PageDataset(
            "risk",
            "latest_pressure",
            "cost_squeeze_score",
            findings.latest_pressure(pressure),
        ),
    ]


def write_pages(spark: SparkSession, mart_dir: str, out_dir: str) -> DataFrame:
    """Overwrite each dataset at `out_dir/PAGE/DATASET` and return one row of statistics per written dataset."""

    def write_dataset(dataset: PageDataset) -> DataFrame:
        written_df = Table(
            spark, files.join(out_dir, dataset.page), dataset.name
        ).publish(dataset.rows)
        return _compute_dataset_stats(dataset._replace(rows=written_df))

    return union_all(
        run_concurrently(spark, write_dataset, build_page_datasets(spark, mart_dir))
    )


def _compute_dataset_stats(dataset: PageDataset) -> DataFrame:
    has_brands = "sample_brands" in dataset.rows.columns
    return dataset.rows.agg(
        lit(dataset.page).alias("page"),
        lit(dataset.name).alias("dataset"),
        count("*").alias("row_count"),
        count(dataset.measure).alias("value_count"),
        F.min(dataset.measure).alias("min_value"),
        F.max(dataset.measure).alias("max_value"),
        avg(F.abs(dataset.measure)).alias("mean_abs_value"),
        (
            min_by("sample_brands", "risk_rank")
            if has_brands
            else lit(None).cast("string")
        ).alias("sample_brands"),
    )
