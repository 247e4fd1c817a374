import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from shelfgap.llm import jobs
from shelfgap.llm.permutation_index import InvertedIndex, PermutationIndex, IndexConfig
from shelfgap.llm.statements import TOP_INNER_PRODUCTS_SQL
from shelfgap.llm.threshold_search import SortedLists, top_k
from tests.compare import assert_rows_equal
from tests.tables import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (10, None),
    (11, [1.0, None]),
    (12, [math.nan, 1.0]),
    (13, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def compute_exact_top_k(vectors: dict, query_ids, k: int, similarity_fn) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = sorted(
            (-similarity_fn(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return rows


def cosine(a, b) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def quantized_product(a, b) -> int:
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def make_df_with_conflicting_columns(spark, rows):
    return make_df(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "0 AS vector", "0 AS shard", "0 AS score"
    )


def test_threshold_search_matches_brute_force_across_tiles_with_ties(spark):
    vectors = dict(
        enumerate(
            (np.random.default_rng(0).integers(-2, 3, (200, 3)) / 300).tolist(), 100
        )
    )
    vectors |= {0: [], 1: [0.0, 0.0, 0.0], 2: [0.5], 3: [0.1, 0.2, 0.3, 0.4]}
    vectors_df = make_df_with_conflicting_columns(
        spark, [*vectors.items(), *INVALID_VECTORS, (2, [0.5]), (2, [0.25])]
    )
    assert_rows_equal(
        top_k(vectors_df, vectors_df, 5, tile_rows=64),
        compute_exact_top_k(vectors, vectors, 5, quantized_product),
    )


def test_threshold_search_terminates_early_on_correlated_dimensions():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 1000, (5000, 1)) * [1, -1, 1] + rng.integers(
        0, 20, (5000, 3)
    )
    query = np.array([3, -2, 0])
    visited, scores = SortedLists(vectors).walk(query, 5)
    assert len(visited) < 200
    assert sorted(scores)[-5:] == sorted(vectors @ query)[-5:]


def test_top_k_computes_large_scores_exactly_and_rejects_potential_overflow(spark):
    large_values_df = make_df(
        spark, VECTOR_SCHEMA, [(0, [2**30 + 1]), (1, [2**30 + 3])]
    )
    assert top_k(large_values_df, large_values_df, 1, scale=1).first().score == (
        2**30 + 1
    ) * (2**30 + 3)
    overflow_df = make_df(spark, VECTOR_SCHEMA, [(0, [1e12]), (1, [1e12])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(overflow_df, overflow_df, 1).collect()


def test_index_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [4.0],
        2: [2.0, 0.0],
        3: [-1e200, 1e199],
        4: [3e-200, 4e-200],
    }
    vectors_df = make_df_with_conflicting_columns(
        spark,
        [
            *vectors.items(),
            *INVALID_VECTORS,
            (5, [0.0, 0.0]),
            (6, []),
            (2, [2.0, 0.0]),
            (2, [1.0, 9.0]),
        ],
    )
    assert_rows_equal(
        PermutationIndex.build(vectors_df).search(vectors_df, 5),
        compute_exact_top_k(vectors, vectors, 5, cosine),
    )


def test_index_maintains_recall_across_shards_with_many_near_duplicates(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    vectors[::3] = vectors[1] + vectors[::3] / 100
    vectors[::30] = vectors[1]
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = PermutationIndex.build(vectors_df, IndexConfig(tile_rows=1200))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert index.rows.count() == 3000
    assert index.recall(queries_df, 5) >= 0.95
    coarse_config = IndexConfig(
        pivot_count=8, rerank_share=0, min_reranked=1, rerank_margin=0
    )
    assert PermutationIndex.build(vectors_df, coarse_config).recall(queries_df, 5) < 0.7


def test_inverted_index_computes_footrule_distance():
    permutations = np.random.default_rng(3).permuted(
        np.tile(np.arange(12), (30, 1)), axis=1
    )
    ranks = np.argsort(permutations, axis=1)
    expected = np.abs(np.where(ranks < 4, ranks, 6) - np.minimum(ranks[0], 6)).sum(
        axis=1
    )
    assert (
        InvertedIndex(permutations[:, :4], 12).footrule(permutations[0, :6]) == expected
    ).all()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    query_df = make_df(spark, VECTOR_SCHEMA, [(0, [1.0])])
    assert_rows_equal(top_k(vectors_df, query_df, 5), [])
    assert_rows_equal(PermutationIndex.build(vectors_df).search(query_df, 5), [])


def test_top_inner_products_job_matches_reference_sql(spark, sample_dir, sample_sql):
    assert_rows_equal(
        jobs.top_inner_products(spark, sample_dir), sample_sql(TOP_INNER_PRODUCTS_SQL)
    )


def test_nearest_neighbours_job_meets_recall_target_with_exact_cosine_scores(
    spark, sample_dir, sample_sql
):
    vectors = dict(sample_sql("SELECT vec_id, embedding FROM embeddings"))
    exact_pairs = {
        (row[0], row[2])
        for row in compute_exact_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5, cosine
        )
    }
    results = jobs.nearest_neighbours(spark, sample_dir).collect()
    assert len(results) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.9 * len(exact_pairs)
    assert all(
        row.score
        == pytest.approx(cosine(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in results
    )
