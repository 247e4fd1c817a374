"""Shared vector search helpers: input validation, tiling of query blocks against shards, and top-k merging."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shelfgap.session import materialize

# Approximate number of candidates, and of queries, per tile.
TILE_ROWS = 4_096

# Takes a shard, a query block and k, and yields shard row indices and their scores for each query.
TileScorer = Callable[
    [pa.Table, pa.Table, int], Iterable[tuple[np.ndarray, np.ndarray]]
]


def select_valid_vectors(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """Select `vec_id` and `vector` from rows of `vectors(vec_id, embedding)` with an id and only finite components.

    Rows are deduplicated by id, keeping the greatest vector.
    """
    typed = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda x: F.abs(x) < float("inf")
    )
    if nonzero:
        is_valid &= exists("vector", lambda x: x != 0)
    return typed.where(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def to_padded_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices of equal width, zero-padding shorter lists."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = []
    for column, row_lengths in zip(columns, lengths):
        values = pc.list_flatten(column).to_numpy()
        matrices.append(np.zeros((len(row_lengths), width), values.dtype))
        matrices[-1][np.arange(width) < row_lengths[:, None]] = values
    return matrices


def search_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    scorer: TileScorer,
    score_type: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top k candidates found by `scorer` across all shards as `query_id`, `rank`, `vec_id` and `score`.

    `candidates` must already be materialized. Both sides are hash-partitioned by id, so duplicate vectors add no skew.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = materialize(queries)
    shard_count, block_count = (
        df.count() // tile_rows + 1 for df in (candidates, queries)
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        results = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(block):
            # Request k + 1 results because a query may match itself.
            for query_id, (indices, scores) in zip(
                block["vec_id"].to_pylist(), scorer(shard, block, k + 1)
            ):
                order = _top_k_indices(ids[indices], scores, k + 1)
                order = order[ids[indices[order]] != query_id][:k]
                results["query_id"] += [query_id] * len(order)
                results["vec_id"] += ids[indices[order]].tolist()
                results["score"] += scores[order].tolist()
        types = [
            pa.int64(),
            pa.int64(),
            pa.int64() if score_type == "long" else pa.float64(),
        ]
        return pa.table(results, pa.schema(zip(results, types)))

    shards = candidates.withColumns(
        {"shard": _hash_bucket(shard_count), "block": _explode_buckets(block_count)}
    )
    blocks = queries.withColumns(
        {"shard": _explode_buckets(shard_count), "block": _hash_bucket(block_count)}
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, including ties, ordered by descending score and then by id."""
    pivot = max(len(scores) - k, 0)
    top_indices = np.flatnonzero(scores >= np.partition(scores, pivot)[pivot])
    return top_indices[np.lexsort((ids[top_indices], -scores[top_indices]))]


def _hash_bucket(bucket_count: int) -> Column:
    return pmod(xxhash64("vec_id"), bucket_count).cast("int")


def _explode_buckets(bucket_count: int) -> Column:
    return explode(sequence(lit(0), lit(bucket_count - 1)))
