"""Headline findings. Extremes are computed by aggregation to avoid a sort, with ties broken by ascending name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, when

from shelfgap.operators.latest import last_non_null_per_key
from shelfgap.operators.merge import union_with_source
from shelfgap.operators.series import get_latest_rows, with_pct_changes
from shelfgap.plans.marts.pressure import MOMENTUM_LAGS, PAIR_KEY
from shelfgap.plans.reports.charts import get_latest_yoy_change

FX_CONTEXT_MONTHS = 3


def latest_pressure(pressure: DataFrame) -> DataFrame:
    """Return the latest non-null value of every column for each category-commodity pair."""
    return last_non_null_per_key(pressure, PAIR_KEY)


def find_top_pressure_and_relief(pressure: DataFrame) -> DataFrame:
    """Return the pairs with the highest (`top_pressure`) and lowest (`top_relief`) latest score in one row.

    `top_relief` is null unless the lowest score is negative. An empty mart produces no rows.
    """
    pairs = latest_pressure(pressure).select(
        "commodity",
        col("inflation_category").alias("category"),
        col("cost_squeeze_score").alias("score"),
        "commodity_yoy_pct",
        col("yoy_inflation_pct").alias("inflation_yoy_pct"),
    )
    extremes = _get_extreme_rows(pairs, col("score"), ["category", "commodity"])
    top_relief = when(col("laggard.score") < 0, col("laggard"))
    return extremes.select("leader", top_relief).toDF("top_pressure", "top_relief")


def get_pressure_findings(pressure: DataFrame) -> DataFrame:
    """Unpivot the result of `find_top_pressure_and_relief` to one row per non-null `finding`."""
    extremes = find_top_pressure_and_relief(pressure)
    findings = extremes.unpivot([], extremes.columns, "finding", "pair").where(
        col("pair").isNotNull()
    )
    return findings.select("finding", "pair.*")


def commodity_regime(commodities: DataFrame) -> DataFrame:
    """Return the commodities with the highest and lowest latest non-null YoY change."""
    return summarize_regime(
        get_latest_yoy_change(commodities, "commodity", "yoy_change_pct")
    )


def summarize_regime(changes: DataFrame) -> DataFrame:
    """Return the series with the highest and lowest change in the output of `get_latest_yoy_change`."""
    return _get_leader_and_laggard(changes, "yoy_pct", ["yoy_pct"])


def momentum_leaders(momentum: DataFrame) -> DataFrame:
    """Return the commodities with the highest and lowest latest non-null 12-week change."""
    changes = momentum.select(col("commodity").alias("label"), "date", *MOMENTUM_LAGS)
    return _get_leader_and_laggard(
        last_non_null_per_key(changes, ["label"]), "change_12w_pct", list(MOMENTUM_LAGS)
    )


def fx_context(fx: DataFrame) -> DataFrame:
    """Return the latest monthly exchange rate and its percentage change over a three-row lag."""
    fx_changes = with_pct_changes(
        fx, [], "fx_eur_usd", {"change_3m_pct": FX_CONTEXT_MONTHS}
    )
    return get_latest_rows(fx_changes, [], 1).select(
        col("fx_eur_usd").alias("latest"), "change_3m_pct"
    )


def source_coverage(
    commodities: DataFrame, inflation: DataFrame, fx: DataFrame
) -> DataFrame:
    """Return one row with each source's as-of date, ignoring price and CPI rows with a null YoY change."""
    valid_dfs = {
        "commodities": commodities.where(col("yoy_change_pct").isNotNull()),
        "inflation": inflation.where(col("yoy_inflation_pct").isNotNull()),
        "fx": fx,
    }
    dates = union_with_source(
        "source", {name: df.select("date") for name, df in valid_dfs.items()}
    )
    as_of_exprs = [
        F.max(when(col("source") == name, col("date"))).alias(f"{name}_as_of")
        for name in valid_dfs
    ]
    return dates.agg(*as_of_exprs, count_if(col("source") == "fx").alias("fx_points"))


def _get_extreme_rows(
    rows: DataFrame, value: Column, names: Sequence[str]
) -> DataFrame:
    """Return the rows with the highest and lowest `value` as two structs, or no rows for empty input."""
    row_struct = struct(*rows.columns)
    max_row = min_by(row_struct, struct(value.isNull(), -value, *names)).alias("leader")
    min_row = min_by(row_struct, struct(value.isNull(), value, *names)).alias("laggard")
    return rows.agg(max_row, min_row).where(col("leader").isNotNull())


def _get_leader_and_laggard(
    rows: DataFrame, metric_col: str, output_cols: Sequence[str]
) -> DataFrame:
    columns = []
    for extreme in ("leader", "laggard"):
        columns += [
            col(extreme)["label"].alias(extreme),
            *[col(extreme)[name].alias(f"{extreme}_{name}") for name in output_cols],
        ]
    return _get_extreme_rows(rows, col(metric_col), ["label"]).select(*columns)
