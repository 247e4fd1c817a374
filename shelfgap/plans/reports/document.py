"""The JSON report: metadata, KPIs, headline findings and chart data.

The document stays small regardless of the number of series. It embeds single-row findings and the benchmark
and exchange rate charts, whose size is bounded by the date range. Executors write charts covering all series
to sidecar JSON Lines files, and the document records their `folder` and `record_count`.
"""

import posixpath
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from shelfgap import defaults
from shelfgap.functions.numbers import finite_or_null, null_to_zero
from shelfgap.operators.merge import rows_to_struct, combine_scalars
from shelfgap.operators.series import collect_series_arrays
from shelfgap.plans.marts.pressure import momentum
from shelfgap.plans.quality.documents import REPORT_KEYS, check_documents
from shelfgap.plans.reports import charts, findings
from shelfgap.session import run_concurrently
from shelfgap.sources import files
from shelfgap.sources.json_files import (
    EXPLICIT_NULLS,
    flatten_documents,
    read_documents,
    write_records,
)
from shelfgap.sources.tables import find_table, read_table

REPORT_FILE = "report.json"
REQUIRED_MARTS = (
    "fact_commodities",
    "fact_inflation",
    "fact_fx",
    "mart_category_pressure",
)

# Maps each KPI key to its commodity. The key includes the unit of the price quote.
PRICE_KPIS = {
    "cocoa_usd_t": "Cocoa",
    "coffee_usd_lb": "Coffee",
    "wheat_usd_bu": "Wheat",
}


class IncompleteReportError(ValueError):
    """Raised when a new report is missing keys required by downstream consumers."""


class Marts(NamedTuple):
    """Input tables for the report."""

    commodities: DataFrame
    inflation: DataFrame
    fx: DataFrame
    pressure: DataFrame
    momentum: DataFrame


class SidecarChart(NamedTuple):
    """Chart data stored in a `folder` relative to the report, with its `records` read back from storage."""

    folder: str
    record_count: int
    records: DataFrame


def read_marts(spark: SparkSession, mart_dir: str) -> Marts:
    """Read the marts, treating a missing momentum table as empty. Non-finite values, invalid in JSON, become null."""
    tables = [read_table(spark, mart_dir, name) for name in REQUIRED_MARTS]
    momentum_df = find_table(spark, mart_dir, "mart_momentum")
    tables.append(
        momentum(tables[0].where(lit(False))) if momentum_df is None else momentum_df
    )
    return Marts(*map(_nullify_non_finite, tables))


def kpis(marts: Marts) -> DataFrame:
    """Return one row with the latest exchange rate and benchmark prices. Missing values default to 0."""
    prices = marts.commodities.where(col("commodity").isin(*PRICE_KPIS.values()))
    prices_and_fx = prices.unionByName(marts.fx, allowMissingColumns=True)

    def get_latest_value(value_col: str, commodity: str | None) -> Column:
        return null_to_zero(
            max_by(value_col, when(col("commodity").eqNullSafe(commodity), col("date")))
        )

    price_exprs = [
        get_latest_value("price_usd", commodity).alias(key)
        for key, commodity in PRICE_KPIS.items()
    ]
    return prices_and_fx.agg(
        get_latest_value("fx_eur_usd", None).alias("fx_eur_usd"), *price_exprs
    )


def summary(marts: Marts, cost_changes: DataFrame | None = None) -> DataFrame:
    """Return one row with a struct per headline finding, or null where a finding is unavailable.

    Pass `cost_changes` to reuse each commodity's latest YoY change if it has already been computed.
    """
    finding_dfs = {
        "commodity_regime": findings.summarize_regime(
            _get_latest_cost_changes(marts) if cost_changes is None else cost_changes
        ),
        "fx_context": findings.fx_context(marts.fx),
        "momentum": findings.momentum_leaders(marts.momentum),
    }
    struct_dfs = {name: rows_to_struct(df) for name, df in finding_dfs.items()}
    struct_dfs["ends"] = rows_to_struct(
        findings.find_top_pressure_and_relief(marts.pressure)
    )
    return combine_scalars(struct_dfs).select("ends.*", *finding_dfs)


def payload(
    marts: Marts, run_instant: datetime, sidecar_charts: Mapping[str, SidecarChart]
) -> DataFrame:
    """Build the report as a single nested row. A timezone-naive `run_instant` is treated as UTC."""
    is_benchmark = col("commodity").isin(*defaults.BENCHMARKS)
    inline_charts = {
        "commodities": _aggregate_to_map(
            charts.monthly_price_series(marts.commodities.where(is_benchmark))
        ),
        "fx": rows_to_struct(
            collect_series_arrays(marts.fx, [], {"values": col("fx_eur_usd")})
        ),
        "momentum": _aggregate_to_map(
            charts.momentum_series(marts.momentum.where(is_benchmark))
        ),
    }
    sidecar_refs = [
        struct(
            lit(chart.folder).alias("folder"),
            lit(chart.record_count).alias("record_count"),
        ).alias(name)
        for name, chart in sidecar_charts.items()
    ]
    # Source coverage only needs each series' latest date with a YoY change, which these two charts already contain.
    cost_changes = sidecar_charts["yoy_commodity"].records.withColumnRenamed(
        "yoy_pct", "yoy_change_pct"
    )
    cpi_changes = sidecar_charts["yoy_inflation"].records.withColumnRenamed(
        "yoy_pct", "yoy_inflation_pct"
    )
    sections = {
        "sources": rows_to_struct(
            findings.source_coverage(cost_changes, cpi_changes, marts.fx)
        ),
        "kpis": rows_to_struct(kpis(marts)),
        "summary": rows_to_struct(
            summary(marts, sidecar_charts["yoy_commodity"].records)
        ),
    }
    run_instant_utc = (
        run_instant.astimezone(timezone.utc) if run_instant.tzinfo else run_instant
    )
    last_updated = lit(f"{run_instant_utc:%Y-%m-%dT%H:%M:%SZ}").alias("last_updated")
    return combine_scalars(sections | inline_charts).select(
        struct(last_updated, "sources").alias("metadata"),
        "kpis",
        "summary",
        struct(*inline_charts, *sidecar_refs).alias("charts"),
    )


def publish(
    spark: SparkSession, mart_dir: str, run_instant: datetime, path: str
) -> DataFrame:
    """Build the report, validate its required keys, overwrite `path` and return the written report.

    Chart files go to a new folder and the document is written last, so readers always see a consistent version.
    """
    marts = read_marts(spark, mart_dir)
    report_dir = posixpath.dirname(path) or "."
    version_dir = files.join("charts", uuid.uuid4().hex)
    document = payload(
        marts, run_instant, _write_charts(marts, report_dir, version_dir)
    )
    report_json = document.select(to_json(struct("*"), EXPLICIT_NULLS)).first()[0]
    staging_path = files.join(report_dir, version_dir, "draft.json")
    files.write_text(spark, staging_path, report_json)
    if missing_keys := check_documents(
        read_documents(spark, staging_path), REPORT_KEYS
    ).first()["missing_keys"]:
        raise IncompleteReportError(
            f"{staging_path} lacks {', '.join(missing_keys)}, so {path} is left as it was."
        )
    files.write_text(spark, path, report_json, replace=True)
    return read_documents(spark, path)


def flatten_report_summary(report: DataFrame) -> DataFrame:
    """Flatten a written report's metadata, KPIs and findings to one value per row."""
    return flatten_documents(report, ("metadata", "kpis", "summary"), depth=3)


def _get_latest_cost_changes(marts: Marts) -> DataFrame:
    return charts.get_latest_yoy_change(
        marts.commodities, "commodity", "yoy_change_pct"
    )


def _write_charts(
    marts: Marts, report_dir: str, version_dir: str
) -> dict[str, SidecarChart]:
    """Write the sidecar charts with one record per bar, series or populated cell. Record order is not guaranteed."""
    chart_dfs = {
        "yoy_commodity": _get_latest_cost_changes(marts),
        "yoy_inflation": charts.get_latest_yoy_change(
            marts.inflation, "category", "yoy_inflation_pct"
        ),
        "inflation_timeseries": charts.inflation_series(
            marts.inflation
        ).withColumnRenamed("yoy_values", "values"),
        "squeeze_matrix": charts.compute_mean_scores(marts.pressure),
    }

    def write_chart(name: str) -> SidecarChart:
        records = write_records(
            chart_dfs[name], files.join(report_dir, version_dir, name)
        )
        return SidecarChart(files.join(version_dir, name), records.count(), records)

    return dict(
        zip(chart_dfs, run_concurrently(marts.fx.sparkSession, write_chart, chart_dfs))
    )


def _aggregate_to_map(series: DataFrame) -> DataFrame:
    """Aggregate all rows into a single map from the first column to a struct of the remaining columns."""
    key_col, *value_cols = series.columns
    return series.agg(
        map_from_entries(sort_array(collect_list(struct(key_col, struct(*value_cols)))))
    )


def _nullify_non_finite(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )
