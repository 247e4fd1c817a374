"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Each shard sorts its rows by every dimension. A query scans all sorted lists in lockstep, in the direction given by the
sign of each component, and fully scores every row it sees. The values at the current depth give an upper bound on the
score of any unseen row, so the scan stops as soon as that bound falls below the kth best score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from shelfgap.llm.vectors import (
    TILE_ROWS,
    to_padded_matrices,
    search_tiles,
    select_valid_vectors,
)
from shelfgap.session import materialize


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's k largest inner products.

    Both inputs have `vec_id` and `embedding`, and each component x is quantized to floor(`scale` * x). Self-matches
    are excluded, and ties are broken by the smaller id. If there are fewer than k candidates, all are returned.

    Rows with a null id or a null or non-finite vector are dropped. Rows are deduplicated by id, keeping the maximum
    vector. Shorter and empty vectors are zero-padded. Other columns are ignored, and empty input returns no rows.
    The job fails if components are so large that a score could overflow 64 bits.
    """

    def quantize(df: DataFrame) -> DataFrame:
        return select_valid_vectors(df).withColumn(
            "vector", transform("vector", lambda x: floor(x * scale))
        )

    return search_tiles(
        materialize(quantize(vectors)),
        quantize(queries),
        k,
        _score_with_sorted_lists,
        "long",
        tile_rows,
    )


class SortedLists:
    """Row indices of an integer matrix sorted by each dimension: all ascending lists, then all descending lists."""

    def __init__(self, vectors: np.ndarray):
        ascending = np.ascontiguousarray(np.argsort(vectors, axis=0).T)
        self.vectors = vectors
        self.lists = np.concatenate([ascending, ascending[:, ::-1]])

    def walk(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan until the top k rows and their ties are known, and return the indices and scores of all rows seen.

        The depth grows fourfold between threshold checks, so that rows are processed in large batches.
        """
        row_count, dimension_count = self.vectors.shape
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        list_indices = dimensions + dimension_count * (query[dimensions] > 0)
        is_seen = np.zeros(row_count, bool)
        scores = np.zeros(row_count, np.int64)
        depth = 0
        while not is_seen.all():
            was_seen = is_seen.copy()
            start = depth
            depth = min(row_count, max(k, 4 * depth))
            is_seen[self.lists[list_indices, start:depth].ravel()] = True
            new_rows = np.flatnonzero(is_seen & ~was_seen)
            scores[new_rows] = self.vectors.take(new_rows, axis=0) @ query
            threshold = (
                self.vectors[self.lists[list_indices, depth - 1], dimensions]
                @ query[dimensions]
            )
            # An unseen row that ties with the kth could still win on id, so the bound must be strictly lower.
            if np.count_nonzero(is_seen & (scores > threshold)) >= k:
                break
        return np.flatnonzero(is_seen), scores[is_seen]


def _score_with_sorted_lists(
    shard: pa.Table, block: pa.Table, k: int
) -> Iterator[tuple]:
    vectors, queries = to_padded_matrices(shard["vector"], block["vector"])
    score_bound = (
        (np.abs(queries.astype(float)) + 1)
        @ (np.abs(vectors.astype(float)).max(axis=0) + 1)
    ).max()
    if score_bound >= 2.0**62:
        raise OverflowError(
            "The inner products might not fit 64 bits; choose a smaller scale."
        )
    # float32 is several times faster and represents every integer below 2 ** 24 exactly.
    dtype = np.float32 if score_bound < 2**24 else np.int64
    sorted_lists = SortedLists(vectors.astype(dtype))
    return (sorted_lists.walk(query, k) for query in queries.astype(dtype))
