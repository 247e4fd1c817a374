"""Approximate nearest neighbour search by cosine similarity on a permutation index (Amato and Savino, InfoScale 2008).

Similar vectors rank a set of pivots in a similar order. Each vector is represented by its ordered nearest pivots, and
is added with that position to each pivot's posting list. A query reads the posting lists of its own nearest pivots,
ranks the vectors by Spearman's footrule distance, and reranks the top candidates by exact cosine similarity.
Each shard has its own inverted index, so the posting list of a hot pivot is distributed across all tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, coalesce, lit

from shelfgap.llm.frames import bounded_sample
from shelfgap.llm.vectors import (
    TILE_ROWS,
    to_padded_matrices,
    search_tiles,
    select_valid_vectors,
)
from shelfgap.llm.words import lists, sizes_to_offsets, concat_ranges
from shelfgap.session import materialize

_VECTOR_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. `sample_size` caps the sample used for pivot selection; the rest trade runtime for recall.

    In each shard, the top `rerank_share` of rows by footrule distance is reranked, with a minimum of `min_reranked`.
    All rows with a distance up to kth + `rerank_margin` * (max - kth) are also reranked, with no limit on their number.
    """

    sample_size: int = 4_096
    pivot_count: int = 1_024
    indexed_pivots: int = 64
    searched_pivots: int = 128
    rerank_share: float = 0.1
    min_reranked: int = 100
    rerank_margin: float = 0.25
    tile_rows: int = TILE_ROWS
    seed: int = 0


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized table of each valid `vec_id` with its `vector` and `permutation`."""

    pivots: pa.Array
    rows: DataFrame
    settings: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexConfig = IndexConfig()
    ) -> "PermutationIndex":
        """Index `vectors(vec_id, embedding)`, selecting pivots from a hash-based sample of distinct vectors.

        Rows with a null id or a null, empty, zero or non-finite vector are dropped. Rows are deduplicated by id,
        keeping the maximum vector. Shorter vectors are zero-padded. Other columns are ignored.
        """
        valid_df = materialize(select_valid_vectors(vectors, nonzero=True))
        sample_df = bounded_sample(
            valid_df.select("vector"), settings.sample_size, settings.seed
        )
        pivots = _select_pivots(
            sample_df.toArrow()["vector"].combine_chunks(), settings.pivot_count
        )
        return cls(
            pivots,
            materialize(_with_permutation(valid_df, pivots, settings.indexed_pivots)),
            settings,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate k nearest neighbours of each row in `queries(vec_id, embedding)`.

        The output columns are `query_id`, `rank`, `vec_id` and the cosine `score`. Self-matches are excluded, and ties
        are broken by the smaller id. If there are fewer than k candidates, all are returned. Empty input returns no
        rows. Queries are filtered and deduplicated as in `build`.
        """
        query_df = _with_permutation(
            select_valid_vectors(queries, nonzero=True),
            self.pivots,
            self.settings.searched_pivots,
        )
        scorer = partial(_rerank_shortlists, settings=self.settings)
        return search_tiles(
            self.rows, query_df, k, scorer, "double", self.settings.tile_rows
        )

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of `search` against brute-force search, or 1 if there are no true neighbours."""
        exact_df = search_tiles(
            self.rows,
            select_valid_vectors(queries, nonzero=True),
            k,
            _score_all,
            "double",
            self.settings.tile_rows,
        )
        approx_df = self.search(queries, k).select(
            "query_id", "vec_id", lit(1.0).alias("hit")
        )
        hits_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left").fillna(
            {"hit": 0.0}
        )
        return hits_df.agg(coalesce(avg("hit"), lit(1.0))).first()[0]


class InvertedIndex:
    """Maps each pivot to the rows of a shard whose permutation contains it, and to its position in each."""

    def __init__(self, permutations: np.ndarray, pivot_count: int):
        self.row_count, self.length = permutations.shape
        self.rows, self.positions = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), self.length
        )
        self.sizes = np.bincount(permutations.ravel(), minlength=pivot_count)
        self.starts = sizes_to_offsets(self.sizes)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to `permutation`.

        A missing pivot is ranked just past the end of the longer permutation. Every row starts at the distance between
        disjoint permutations, and each matching posting reduces it.
        """
        missing_rank = max(self.length, len(permutation))
        sizes = self.sizes[permutation]
        postings = concat_ranges(self.starts[permutation], sizes)
        max_ranks = np.maximum(
            self.positions[postings], np.repeat(np.arange(len(permutation)), sizes)
        )
        max_distance = sum(
            n * missing_rank - n * (n - 1) // 2 for n in (self.length, len(permutation))
        )
        return max_distance - 2 * np.bincount(
            self.rows[postings], missing_rank - max_ranks, self.row_count
        )


def _select_pivots(sample: pa.Array, pivot_count: int) -> pa.Array:
    """Select pivots by farthest-first traversal, so a cluster of near-duplicates cannot dominate a permutation."""
    vectors, norms = _rescale_vectors(*to_padded_matrices(sample))
    max_similarity = np.full(len(sample), -1.0)
    pivot_indices = np.zeros(min(pivot_count, len(sample)), np.int64)
    for i in range(len(pivot_indices)):
        pivot_indices[i] = pivot = max_similarity.argmin()
        max_similarity = np.maximum(
            max_similarity, vectors @ vectors[pivot] / (norms * norms[pivot])
        )
    return sample.take(pivot_indices)


def _with_permutation(df: DataFrame, pivots: pa.Array, length: int) -> DataFrame:
    length = min(length, len(pivots))

    @arrow_udf("array<int>")
    def rank_pivots(column: pa.Array) -> pa.Array:
        (vectors, _), (pivot_vectors, pivot_norms) = map(
            _rescale_vectors, to_padded_matrices(column, pivots)
        )
        nearest_pivots = np.zeros((len(vectors), length), np.int32)
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            nearest_pivots[batch] = np.argsort(
                -(vectors[batch] @ pivot_vectors.T) / pivot_norms, axis=1
            )[:, :length]
        return lists(np.arange(len(vectors) + 1) * length, nearest_pivots.ravel())

    return df.withColumn("permutation", rank_pivots("vector"))


def _rerank_shortlists(
    shard: pa.Table, block: pa.Table, k: int, settings: IndexConfig
) -> Iterator[tuple]:
    (vectors, norms), (queries, query_norms) = map(
        _rescale_vectors, to_padded_matrices(shard["vector"], block["vector"])
    )
    inverted_index = InvertedIndex(
        *to_padded_matrices(shard["permutation"]), settings.pivot_count
    )
    cutoff_index = (
        min(
            len(shard),
            max(
                k, settings.min_reranked, math.ceil(settings.rerank_share * len(shard))
            ),
        )
        - 1
    )
    for query, query_norm, permutation in zip(
        queries, query_norms, *to_padded_matrices(block["permutation"])
    ):
        distances = inverted_index.footrule(permutation)
        kth_dist, cutoff, max_dist = np.sort(distances)[
            [min(k - 1, cutoff_index), cutoff_index, -1]
        ]
        candidates = np.flatnonzero(
            distances
            <= max(cutoff, kth_dist + settings.rerank_margin * (max_dist - kth_dist))
        )
        yield candidates, _cosines(
            vectors[candidates], norms[candidates], query, query_norm
        )


def _score_all(shard: pa.Table, block: pa.Table, k: int) -> Iterator[tuple]:
    (vectors, norms), queries = map(
        _rescale_vectors, to_padded_matrices(shard["vector"], block["vector"])
    )
    return (
        (np.arange(len(vectors)), _cosines(vectors, norms, query, norm))
        for query, norm in zip(*queries)
    )


def _cosines(
    vectors: np.ndarray, norms: np.ndarray, query: np.ndarray, query_norm: float
) -> np.ndarray:
    """Return the cosine similarity of each vector to `query`.

    Sums row by row, because a matrix product may round identical rows differently and so break their tie.
    """
    return (vectors * query).sum(axis=1) / (norms * query_norm)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two to prevent overflow without changing cosines."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))
