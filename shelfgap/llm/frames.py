"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    xxhash64,
)

from shelfgap.operators.skew import salted_join
from shelfgap.session import materialize

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 500_000


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small; otherwise joins will shuffle it."""
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if its row count is small, otherwise salt hot keys."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, [key], [spread_by], how)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], fields: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows that executors can read without starting Python workers."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative integers with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def get_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return bind_once(
        values, lambda array: aggregate(get_steps(array), array, scan_step)
    )


def bounded_sample(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample the `limit` distinct rows of a narrow table with the smallest hashes, independent of partitioning."""
    row_hash = xxhash64(lit(seed), *rows.columns)
    # Pre-filter by hash so that only rows likely to be in the sample are shuffled.
    fraction = min(
        1.0,
        (2 * limit + 100)
        / max(rows.agg(approx_count_distinct(row_hash)).first()[0], 1),
    )
    return (
        rows.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash, *rows.columns)
        .limit(limit)
    )


def join_sample_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a `bounded_sample` by `doc_id`, taking the maximum text if an id has several."""
    joined_df = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(materialize(sample)), "doc_id"
    )
    return joined_df.groupBy(*sample.columns).agg(F.max("text").alias("text"))
