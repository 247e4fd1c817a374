"""Operators that union DataFrames, combine them column-wise, or compare them by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

# Number of hash buckets for keys, which bounds the broadcast size in `prefilter_by_key_hash`.
NAME_SLOTS = 2**21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(source_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding a leading `source_column` that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(source_column), "*") for label, df in dfs.items()
    )


def filter_changed_keys(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys appear in `changes`. Those keys are deduplicated first to avoid join skew."""
    return df.join(changes.select(*keys).distinct(), list(keys), "left_semi")


def prefilter_by_key_hash(df: DataFrame, key: str, key_values: DataFrame) -> DataFrame:
    """Keep the rows whose `key` is in the single-column `key_values`, plus a few false positives from hash collisions.

    This does not shuffle `df`, so it cheaply removes most non-matching rows ahead of an exact join.
    """
    return _join_hash_buckets(df, key, key_values, "left_semi")


def exclude_by_key_hash(df: DataFrame, key: str, key_values: DataFrame) -> DataFrame:
    """Return exactly the rows that `prefilter_by_key_hash` drops."""
    return _join_hash_buckets(df, key, key_values, "left_anti")


def classify_changes(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    deletes: bool = False,
    series: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows with `previous`, a struct of the existing values, and their merge `outcome`.

    The outcome is `inserted`, `updated` or `unchanged`, based on exact, null-safe comparison.
    With `deletes`, existing keys missing from `incoming` are also returned, as `deleted`. Both sides must be unique
    on `keys`, so the join has no hot key.

    If no key is null, `series` may list the key columns that identify a short series. Its rows are then
    partitioned together, so their keys compress well in the shuffle.
    """
    value_columns = [name for name in incoming.columns if name not in keys]
    before = existing.select(*keys, struct(*value_columns).alias("previous"))
    after = incoming.select(*keys, struct(*value_columns).alias("_incoming"))
    outcome = (
        when(col("previous").isNull(), "inserted")
        .when(col("_incoming").isNull(), "deleted")
        .when(col("_incoming") == col("previous"), "unchanged")
        .otherwise("updated")
    )
    if series:
        sort_keys = [*series, *[key for key in keys if key not in series]]
        combined = (
            after.unionByName(before, allowMissingColumns=True)
            .sortWithinPartitions(*sort_keys)
            .repartition(*series)
        )
        aggregations = [
            first(side, ignorenulls=True).alias(side)
            for side in ("_incoming", "previous")
        ]
        matched = (
            combined.groupBy(*sort_keys)
            .agg(*aggregations)
            .where(lit(deletes) | col("_incoming").isNotNull())
        )
    else:
        matched = after.join(before, list(keys), "full" if deletes else "left")
    return matched.select(*keys, "_incoming.*", "previous", outcome.alias("outcome"))


def rows_to_struct(df: DataFrame) -> DataFrame:
    """Pack each row into a single struct column."""
    return df.select(struct(*df.columns))


def combine_scalars(scalars: Mapping[str, DataFrame]) -> DataFrame:
    """Combine single-column DataFrames of at most one row into exactly one row, with a column for each.

    An empty DataFrame yields a null, whereas a join would drop the entire row.
    """
    renamed_dfs = [df.toDF(name) for name, df in scalars.items()]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        renamed_dfs,
    )
    return combined.agg(
        *[first(name, ignorenulls=True).alias(name) for name in scalars]
    )


def _join_hash_buckets(
    df: DataFrame, key: str, key_values: DataFrame, how: str
) -> DataFrame:
    bucket = pmod(xxhash64(key), NAME_SLOTS)
    buckets = key_values.toDF(key).select(bucket.alias("_slot")).distinct()
    return df.join(broadcast(buckets), bucket == col("_slot"), how)
