import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, length, lit, xxhash64

from shelfgap.llm import frames, jobs
from shelfgap.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    compute_token_budgets,
    sample_mixture,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import has_native_plan
from tests.tables import make_df

DOC_SCHEMA = "doc_id long, text string, domain string, lang string, source string"
GROUP_SIZES = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 10,
    ("web", "fr", "a"): 40,
    ("books", "en", None): 200,
}


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        # Source b's unused budget is reallocated only to its sibling.
        (MixtureConfig(tokens=120, max_epochs=1), [20, 10, 30, 60]),
        # The unused French budget is reallocated within the web domain.
        (MixtureConfig(tokens=300, max_epochs=1), [100, 10, 40, 150]),
        # Budget is reallocated across domains only when a domain is exhausted.
        (MixtureConfig(tokens=600, max_epochs=1), [350, 10, 40, 200]),
        (MixtureConfig(tokens=10**6, max_epochs=2.5), [2500, 25, 100, 500]),
        (
            MixtureConfig(
                tokens=100,
                weights={("books",): 0, (WILDCARD, "en"): 3, ("web", "en", "a"): 4},
            ),
            [60, 15, 25, 0],
        ),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, recipe, expected
):
    docs_df = make_df(
        spark,
        DOC_SCHEMA,
        [(n, "w " * size, *path) for n, (path, size) in enumerate(GROUP_SIZES.items())],
    )
    assert {
        tuple(row.path): row.budget
        for row in compute_token_budgets(docs_df, recipe).collect()
    } == dict(zip(GROUP_SIZES, expected))


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_each_leaf_samples_prefix_of_seeded_epochs_closest_to_budget(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    config = MixtureConfig(levels=("source",), tokens=4500, max_epochs=3, seed=7)
    sources = ["hot"] * 400 + ["rare"] * 30 + [None] * 60
    rows = [
        (n, "w " * rng.randint(1, 40), None, None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        rows[401],
        (None, "no id", None, None, "hot"),
        (-1, None, None, None, "rare"),
        (-2, "", *"xyz"),
    ]
    docs_df = make_df(spark, DOC_SCHEMA, rows).selectExpr(
        "*", "'mine' AS path", "-1 AS epoch"
    )
    doc_hash = xxhash64("doc_id", "text")
    epochs = range(4)
    sort_keys = array(
        *[xxhash64(lit(7), lit(epoch).cast("long"), doc_hash) for epoch in epochs]
    )
    candidates = (
        docs_df.where(length("text") > 0).withColumn("draws", sort_keys).collect()
    )
    expected = []
    for source in set(sources):
        candidate_counts = Counter(
            (epoch, row.draws[epoch], row.doc_id, row.text)
            for row in candidates
            if row.source == source
            for epoch in epochs
        )
        remaining_budget = 1500
        for (epoch, _, doc_id, text), copies in sorted(candidate_counts.items()):
            token_count = copies * len(text.split())
            expected += (
                [(doc_id, "mine", epoch)]
                * copies
                * (token_count / 2 < remaining_budget)
            )
            remaining_budget -= token_count
    mixture_df = sample_mixture(docs_df.repartition(5), config)
    assert has_native_plan(mixture_df)
    assert_rows_equal(mixture_df.select("doc_id", "path", "epoch"), expected)


def test_sampling_never_truncates_documents_and_handles_empty_input(spark):
    docs_df = make_df(spark, DOC_SCHEMA, [(1, "w " * 500_000, "d", "l", "s")])
    assert_rows_equal(
        sample_mixture(docs_df, MixtureConfig(corpus_share=0.6)).select(length("text")),
        [(1_000_000,)],
    )
    assert_rows_equal(sample_mixture(docs_df, MixtureConfig(corpus_share=0.4)), [])
    assert_rows_equal(sample_mixture(docs_df.limit(0), MixtureConfig()), [])


def test_source_mixture_job_matches_domain_weights(spark, data_root):
    token_counts = dict(
        jobs.source_mixture(spark, str(data_root / "sf0.1"))
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {"snippet": 0.1, "article": 0.6, "longform": 0.3}, abs=0.01
    )
