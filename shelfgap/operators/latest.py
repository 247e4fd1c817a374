"""Select the latest data per key: either a whole row or the last non-null value of each column.

Both use aggregations rather than windows. Partial aggregation reduces each key to one row per task before the
shuffle, so a hot key that holds a third of the table costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from shelfgap.operators.skew import find_hot_keys


def newest(
    df: DataFrame,
    keys: Sequence[str],
    time_columns: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return `columns` (default: all) from each key's latest row by `time_columns`, including null values."""
    return top_row_per_key(df, keys, time_columns, columns)


def repartition_by_series(
    df: DataFrame,
    keys: Sequence[str],
    time_columns: Sequence[str],
    by_range: bool = False,
    period: Column | None = None,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Repartition fetched rows by series, the first of `keys`, so that `newest` and later windows share one shuffle.

    Skewed series are first deduplicated with `newest`, within each fetch `period` if one is given. Rows are sorted
    before the shuffle so that their keys compress well. With `by_range`, series are range-partitioned, so sorting
    by series needs no extra shuffle either.

    `settled` rows are already deduplicated, so they cannot cause skew. They are read once and unioned with the rest.
    """
    series_key = col(keys[0])
    if hot_keys := find_hot_keys(df, keys[0]):
        is_hot = series_key.isNull() | series_key.isin(
            [key for key in hot_keys if key is not None]
        )
        hot_rows = df.where(is_hot).withColumn("_period", lit(period))
        df = df.where(~is_hot).unionByName(
            newest(hot_rows, [*keys, "_period"], time_columns).drop("_period")
        )
    if settled is not None:
        df = df.unionByName(settled, allowMissingColumns=True)
    df = df.sortWithinPartitions(*keys)
    return df.repartitionByRange(series_key) if by_range else df.repartition(series_key)


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return `columns` (default: all) from the row with the highest `order_by` value for each key."""
    columns = columns or [name for name in df.columns if name not in keys]
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    if len(columns) == 1:
        return df.groupBy(*keys).agg(max_by(columns[0], sort_key).alias(columns[0]))
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*columns), sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "date"
) -> DataFrame:
    """Return each column's last non-null value per key. A result row may combine values from different dates."""
    aggregations = [
        max_by(name, when(col(name).isNotNull(), col(order_by))).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations).select(*df.columns)
