"""Find a highly correlated proxy for each commodity without an all-pairs comparison.

Profiles are bucketed with random-hyperplane locality-sensitive hashing (LSH; Charikar, STOC 2002), so that
correlated profiles tend to collide:

1. Near-duplicates are matched first. A proxy with a correlation of 0.99 is within 0.01 of the optimum, so a
   large group of duplicates costs only one comparison per member.
2. The number of hyperplanes per table is chosen from measured bucket sizes, and the number of tables so that
   a pair at the minimum correlation collides in at least one table with 99 percent probability.
3. Each bucket is searched with matrix products, which yield one row per commodity rather than per pair. Buckets
   too large for one task are split into tiles that cover the whole bucket, so no candidate is dropped.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    min_by,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from shelfgap.functions.vectors import dot
from shelfgap.models.profiles import PROFILE_WEEKS
from shelfgap.models.solvers import find_nearest_neighbours
from shelfgap.operators.latest import top_row_per_key
from shelfgap.operators.skew import salted_join
from shelfgap.session import materialize

MIN_CORRELATION = 0.9
NEAR_DUPLICATE_CORRELATION = 0.99
MISS_PROBABILITY = 0.01

NEAR_DUPLICATE_BITS = 40
TABLE_BITS = range(4, NEAR_DUPLICATE_BITS + 1, 2)
TILE_ROWS = 10_000
# Shuffling one profile takes about as long as this many comparisons.
COMPARISONS_PER_ROW = 5000


def find_closest_proxies(profiles: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return the best `proxy` found for each commodity and their exact `correlation`, if it is at least 0.9."""
    signature = _lsh_signatures(tables=1, bits=NEAR_DUPLICATE_BITS)[0]
    hashed = materialize(
        profiles.select("commodity", "profile", signature.alias("signature"))
    )
    near_duplicates = materialize(_match_near_duplicates(hashed))
    flagged = hashed.join(near_duplicates, "commodity", "left")
    flagged = materialize(
        flagged.select(*hashed.columns, col("proxy").isNull().alias("seeking"))
    )
    lsh_matches = _search_buckets(flagged, _choose_bit_count(flagged), tile_rows)
    best_matches = top_row_per_key(
        near_duplicates.unionByName(lsh_matches),
        ["commodity"],
        ["correlation", "proxy"],
    )
    return best_matches.withColumn("correlation", least("correlation", lit(1.0)))


def required_table_count(bits: int) -> int:
    """Return how many hash tables of `bits` hyperplanes are needed to keep the miss rate within `MISS_PROBABILITY`."""
    collision_probability = (1 - math.acos(MIN_CORRELATION) / math.pi) ** bits
    return math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-collision_probability))


def _lsh_signatures(tables: int, bits: int) -> Column:
    """Compute one integer signature per hash table. Each bit records which side of a hyperplane the profile is on."""
    planes = np.random.default_rng([tables, bits]).standard_normal(
        (tables, PROFILE_WEEKS, bits)
    )

    @pandas_udf("array<long>")
    def hash_profiles(profiles: pd.Series) -> pd.Series:
        vectors = np.stack(profiles)
        bit_values = 1 << np.arange(bits)
        return pd.Series(
            list(
                np.column_stack(
                    [(vectors @ table > 0) @ bit_values for table in planes]
                )
            )
        )

    return hash_profiles("profile")


def _match_near_duplicates(hashed: DataFrame) -> DataFrame:
    """Match each profile with the first commodity that shares its signature, if the two are near-duplicates."""
    anchors = (
        hashed.groupBy("signature")
        .agg(
            F.min("commodity").alias("proxy"),
            min_by("profile", "commodity").alias("anchor"),
            count("*").alias("size"),
        )
        .where(col("size") > 1)
    )
    pair = ["commodity", "proxy"]
    symmetric_pairs = array(
        struct(*pair),
        struct(*[col(old).alias(new) for old, new in zip(pair[::-1], pair)]),
    )
    matches = (
        salted_join(hashed, anchors, ["signature"], spread_by=["commodity"])
        .where(col("commodity") != col("proxy"))
        .withColumn("correlation", dot(col("profile"), col("anchor")))
        .where(col("correlation") >= NEAR_DUPLICATE_CORRELATION)
        .select(inline(symmetric_pairs), "correlation")
    )
    return top_row_per_key(matches, ["commodity"], ["correlation", "proxy"])


def _bucket_sizes(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("members"), count_if("seeking").alias("seekers")
    )


def _choose_bit_count(flagged: DataFrame) -> int:
    """Choose the number of hyperplanes with the lowest cost, estimated from signature prefixes.

    More hyperplanes give smaller buckets but require more hash tables.
    """
    prefixes = flagged.select(
        "seeking", "signature", explode(lit(list(TABLE_BITS))).alias("bits")
    )
    sizes = _bucket_sizes(
        prefixes, "bits", expr(f"shiftright(signature, {NEAR_DUPLICATE_BITS} - bits)")
    )
    cost = F.sum(col("members").cast("double") * (col("seekers") + COMPARISONS_PER_ROW))
    cost_per_table = dict(sizes.groupBy("bits").agg(cost).collect())
    return min(
        TABLE_BITS,
        key=lambda bits: required_table_count(bits) * cost_per_table.get(bits, 0),
    )


def _search_buckets(flagged: DataFrame, bits: int, tile_rows: int) -> DataFrame:
    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        names = tile["commodity"].to_numpy()
        query_idx = np.flatnonzero(tile["seeks"])
        candidate_idx = np.flatnonzero(tile["offered"])
        if not len(candidate_idx):
            return pd.DataFrame()
        profiles = np.stack(tile["profile"])
        nearest_idx = find_nearest_neighbours(profiles, query_idx, candidate_idx)
        correlations = (profiles[query_idx] * profiles[nearest_idx]).sum(axis=1)
        return pd.DataFrame(
            {
                "commodity": names[query_idx],
                "proxy": names[nearest_idx],
                "correlation": correlations,
            }
        )

    bucket_key = ["table", "bucket"]
    hashed = materialize(
        flagged.withColumn(
            "signature", _lsh_signatures(required_table_count(bits), bits)
        )
    )
    members = hashed.select(
        "commodity", "profile", "seeking", posexplode("signature").alias(*bucket_key)
    )
    sizes = _bucket_sizes(members, *bucket_key).where(col("seekers") > 0)

    # Split each bucket into a grid of tiles, replicating queries across one row and candidates down one column.
    height, width = (
        ceil(col(count_col) / tile_rows).cast("int")
        for count_col in ("seekers", "members")
    )
    row, column = (pmod(F.hash("commodity"), length) for length in (height, width))
    query_tiles = when(
        col("seeking"), sequence(row * width, (row + 1) * width - 1)
    ).otherwise(array())
    candidate_tiles = sequence(column, column + (height - 1) * width, width)
    tile = col("tile")
    role_flags = [
        (col("seeking") & (floor(tile / width) == row)).alias("seeks"),
        (pmod(tile, width) == column).alias("offered"),
    ]
    return (
        salted_join(members, sizes, bucket_key, spread_by=["commodity"])
        .withColumn("tile", explode(array_union(query_tiles, candidate_tiles)))
        .select(*bucket_key, "tile", "commodity", "profile", *role_flags)
        .groupBy(*bucket_key, "tile")
        .applyInPandas(
            search_tile, "commodity string, proxy string, correlation double"
        )
        .where(
            (col("correlation") >= MIN_CORRELATION) & (col("proxy") != col("commodity"))
        )
    )
