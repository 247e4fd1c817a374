"""Hot key detection and salting for skewed joins."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Target number of rows per task for a single key.
CHUNK_ROWS = 5_000

# Salt only the hottest keys to bound the broadcast size. No other key holds much over 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Using more salts than the cluster has tasks would only replicate lookup rows.
MAX_SALTS = 50_000
# Maximum number of keys `find_hot_keys` returns, and minimum number of sampled rows for a key to qualify.
MAX_NAMED_KEYS, MIN_DRAWS = 1_000, 10


def sample_one_in(n: int, hash_value: Column) -> Column:
    """Return a predicate that is true for about one in `n` 64-bit hashes. Deterministic across task retries."""
    return hash_value <= -(2**63) + (2**64 - 1) // n


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the most frequent values of `key` that exceed one task's target size. Use only to distribute work.

    Sampling is random rather than hash-based, so that heavily duplicated rows are also detected.
    """
    sample_counts = (
        df.select(key)
        .sample(MIN_DRAWS / CHUNK_ROWS, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_draws"))
    )
    hot_keys = (
        sample_counts.where(col("_draws") >= MIN_DRAWS)
        .orderBy(desc("_draws"), key)
        .limit(MAX_NAMED_KEYS)
    )
    return [row[key] for row in hot_keys.collect()]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    piece_rows: int = CHUNK_ROWS,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df` to `lookup` on `keys`, salting the hot keys of `df` to spread them across tasks.

    `spread_by` lists the columns that distinguish rows within a key. Hot keys are estimated with an extra
    column-pruned scan of `df`, or of a cheaper table with the same keys (`measured_on`). Only their `lookup` rows
    are replicated. Unlike AQE skew handling, this also works when `lookup` is an aggregate on the same keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}.")
    keys = list(keys)
    hot_keys = broadcast(
        (df if measured_on is None else measured_on)
        .where(sample_one_in(piece_rows, xxhash64(*keys, *spread_by)))
        .groupBy(*keys)
        .agg(least(count("*"), lit(MAX_SALTS)).cast("int").alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    row_hash = F.hash(*spread_by)
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(operator.or_, [col(key).isNull() for key in keys])
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
