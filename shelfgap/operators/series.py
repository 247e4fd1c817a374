"""Operators for long-format time series, with one row per key and `date`.

Series length is bounded by the date range, so windows partitioned by key are safe even if the raw data is
skewed. Operators on the same key reuse one shuffle. Series read from a `stored` table have no shuffle to
reuse, so selective operators reduce their rows before shuffling.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
)

from shelfgap.functions.dates import day_text, month_index, month_start
from shelfgap.functions.numbers import pct_change


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` whose range frames are measured in calendar months."""
    return Window.partitionBy(*keys).orderBy(month_index(col("date")))


def value_at_month_offset(value: Column, keys: Sequence[str], months: int) -> Column:
    """Return a monthly series' value exactly `months` calendar months later (earlier if negative), or null."""
    return F.max(value).over(month_window(keys).rangeBetween(months, months))


def with_pct_changes(
    series: DataFrame, keys: Sequence[str], value_col: str, lags: Mapping[str, int]
) -> DataFrame:
    """Add the percent change of `value_col` for each output column name and row offset in `lags`.

    Offsets count rows, not periods, so a gap in a series moves the baseline further back.
    """
    lagged_cols = {
        name: lag(value_col, offset).over(date_window(keys))
        for name, offset in lags.items()
    }
    change_cols = {name: pct_change(col(value_col), col(name)) for name in lags}
    return series.withColumns(lagged_cols).withColumns(change_cols)


def get_latest_rows(
    series: DataFrame, keys: Sequence[str], count: int, stored: bool = False
) -> DataFrame:
    """Return the latest `count` rows of each series."""
    if stored:
        recency_rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("date"))
        )
        return (
            series.withColumn("_age", recency_rank)
            .where(col("_age") <= count)
            .drop("_age")
        )
    lead_date = lead("date", count).over(date_window(keys))
    return (
        series.withColumn("_later", lead_date)
        .where(col("_later").isNull())
        .drop("_later")
    )


def month_end_rows(
    series: DataFrame, keys: Sequence[str], stored: bool = False
) -> DataFrame:
    """Return the last row per series and calendar month, with `date` truncated to the start of the month."""
    month = month_start(col("date"))
    if stored:
        last_values = [
            max_by(name, "_day").alias(name)
            for name in series.columns
            if name not in (*keys, "date")
        ]
        with_month = series.withColumn("_day", col("date")).withColumn("date", month)
        return (
            with_month.groupBy(*keys, "date").agg(*last_values).select(*series.columns)
        )
    return (
        series.withColumn("_next", lead("date").over(date_window(keys)))
        .where(~month.eqNullSafe(month_start(col("_next"))))
        .withColumn("date", month)
        .drop("_next")
    )


def collect_series_arrays(
    series: DataFrame, keys: Sequence[str], arrays: Mapping[str, Column]
) -> DataFrame:
    """Collect each series into one row of parallel arrays: `dates` as strings, plus `arrays`. Nulls are preserved."""
    point = struct("date", *[value.alias(name) for name, value in arrays.items()])
    collected = series.groupBy(*keys).agg(
        sort_array(collect_list(point)).alias("_points")
    )
    dates = transform("_points.date", day_text).alias("dates")
    return collected.select(
        *keys, dates, *[col("_points")[name].alias(name) for name in arrays]
    )
