import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shelfgap.llm import incidence, jaccard, jobs
from shelfgap.llm.jaccard import BlockingConfig, drop_near_duplicates, jaccard_join
from shelfgap.llm.statements import NEAR_DUPLICATES_SQL
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOC_SCHEMA, words
from tests.tables import make_df


def find_pairs_brute_force(
    docs: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for _, text in docs:
        tokens = re.findall(rb"\S+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
            }
            if tokens
            else set()
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    rows = []
    for start, (doc_id, _) in enumerate(docs):
        component = [start]
        for node in component:
            component += [
                neighbour for neighbour in adjacency[node] if neighbour not in component
            ]
        member_ids = [docs[node][0] for node in component if docs[node][0] is not None]
        rows.append(
            (
                doc_id,
                len(shingle_sets[start]),
                min(member_ids, default=None),
                len(adjacency[start]),
            )
        )
    return rows


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate edited copies, a chain of sliding windows and shared boilerplate, with many pairs near any threshold."""
    rng, token_lists = random.Random(seed), []
    boilerplate = words(rng, 40)
    chain_tokens = words(rng, 400)
    for _ in range(12):
        base_tokens = words(rng, rng.randint(20, 120)) + boilerplate * rng.randint(0, 1)
        for _ in range(rng.randint(1, 20)):
            variant = base_tokens[rng.randrange(8) :]
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(len(variant))] = words(rng, 1)[0]
            token_lists.append(variant)
    token_lists += [chain_tokens[offset : offset + 60] for offset in range(0, 300, 6)]
    token_lists += [boilerplate + words(rng, rng.randrange(25)) for _ in range(40)]
    doc_ids = rng.sample(range(100, 10_000), len(token_lists))
    return [(doc_id, " ".join(tokens)) for doc_id, tokens in zip(doc_ids, token_lists)]


LONG_DOC_WORDS = words(random.Random(0), 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, None),
    (5, "One Two"),
    (6, " one\x0b\x0ctwo\r\n"),
    (7, "one two"),
    (8, "one two three"),
    (9, "É"),
    (10, "é"),
    (11, "a b c d e f g h"),
    (12, "a b c d e f g"),
    (13, "a b c d e f"),
    (14, "same row"),
    (14, "same row"),
    (14, "same id"),
    (None, "same id"),
    (None, "no id"),
    (None, None),
    (15, " ".join(LONG_DOC_WORDS)),
    (-16, " ".join(LONG_DOC_WORDS[40_000:])),
    (17, " ".join(LONG_DOC_WORDS[:60_000])),
    (18, "x " * 999),
    (19, "x " * 5),
]


@pytest.mark.parametrize(
    ("width", "threshold", "blocking"),
    [
        (5, Fraction(3, 4), BlockingConfig()),
        (3, Fraction(3, 5), BlockingConfig(50_000, 100_000, 4, crowd_rows=3)),
    ],
)
def test_jaccard_join_matches_brute_force_on_near_duplicates_and_edge_cases(
    spark, width, threshold, blocking
):
    docs = generate_near_duplicate_corpus(width) + EDGE_CASE_ROWS
    conflicting_columns_df = (
        make_df(spark, DOC_SCHEMA, docs)
        .selectExpr("*", "1 AS size", "2 AS component_id", "3 AS row")
        .repartition(5)
    )
    assert_rows_equal(
        jaccard_join(conflicting_columns_df, width, float(threshold), blocking),
        find_pairs_brute_force(docs, width, threshold),
    )


def test_large_near_duplicate_cluster_is_linked_without_tile_fan_out(
    spark, monkeypatch
):
    base_tokens = [f"w{n}" for n in range(200)]
    tile_dfs = []
    original_tile_members = jaccard._tile_members
    docs = [
        (
            n,
            " ".join(
                [*base_tokens[: n % 200], f"edit{n}", *base_tokens[n % 200 + 1 :]]
            ),
        )
        for n in range(3000)
    ]
    monkeypatch.setattr(
        jaccard,
        "_tile_members",
        lambda *args: tile_dfs.append(original_tile_members(*args)) or tile_dfs[0],
    )
    assert_rows_equal(
        jaccard_join(make_df(spark, DOC_SCHEMA, docs)),
        [(n, 196, 0, 2999) for n in range(3000)],
    )
    assert tile_dfs[0].isEmpty()


def test_jaccard_join_returns_no_rows_for_empty_input(spark):
    assert_rows_equal(jaccard_join(make_df(spark, DOC_SCHEMA, [])), [])


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [("a", 3, "p q"), ("b", 2, "P Q"), ("d", 4, "r"), ("c", 4, "r")]
    rows += [("e", None, "s"), ("f", 5, None), ("g", 6, "")]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, f"_stays string, {DOC_SCHEMA}", rows)
    )
    assert_rows_equal(
        deduplicated_df, [("b", 2, "P Q"), ("c", 4, "r"), ("f", 5, None), ("g", 6, "")]
    )


@pytest.mark.parametrize(("left_count", "right_from"), [(120, 0), (50, 50)])
def test_overlap_counts_match_matrix_product_with_sparse_and_dense_columns(
    monkeypatch, left_count, right_from
):
    monkeypatch.setattr(incidence, "WORK_CELLS", 500)
    rng = np.random.default_rng(0)
    matrix = (rng.random((120, 300)) < rng.random(300) ** 6).astype(int)
    overlap = incidence.overlap_counts(
        np.nonzero(matrix)[1], matrix.sum(axis=1), left_count, right_from
    )
    assert (overlap == matrix[:left_count] @ matrix[right_from:].T).all()


def test_column_blocks_deduplicate_common_shingles_and_preserve_exclusive_counts():
    batches = [
        pa.record_batch(
            {"doc_id": [n, -n], "text": [f"common a{n} pair{n // 2}", "common"]}
        )
        for n in range(40)
    ]
    matrix = [
        rows
        for batch in batches
        for rows in incidence.build_matrix_rows(batch, width=1)
    ]
    block = pa.Table.from_batches(incidence.build_column_blocks(matrix, block_count=1))
    assert sum(map(len, block["keys"].to_pylist())) == 1 + 40 + 40
    assert (
        incidence.totals(incidence.count_exclusive_columns(block, 1))[
            "private"
        ].to_pylist()
        == [1] * 40
    )


def test_near_duplicates_job_matches_reference_sql(spark, sample_dir, sample_sql):
    assert_rows_equal(
        jobs.near_duplicates(spark, sample_dir), sample_sql(NEAR_DUPLICATES_SQL)
    )
