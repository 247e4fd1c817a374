"""Tests for the toxicity and quality classifiers. All prose, insults and spam in this file are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfgap.llm import jobs, policy, quality, toxicity
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOC_SCHEMA, generate_prose, words
from tests.tables import make_df

LABEL_SCHEMA = "doc_id long, label int"


def scores(spark, model, texts) -> list[float]:
    scored_df = make_df(spark, DOC_SCHEMA, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def insults(spark):
    """Return documents and labels. Every fourth document has a toxic word, or a word pair that is toxic only in that order."""
    rng = random.Random(0)
    docs = [(None, "grumph"), (900, None), (901, "")]
    labels = [(None, 1), (900, 0), (901, None)]
    for doc_id in range(800):
        filler = words(rng, 1)[0]
        phrase = (
            rng.choice(["Grumph!", f"you {filler} stink"])
            if doc_id % 4 == 0
            else f"stink {filler} you"
        )
        docs.append(
            (doc_id, f"{generate_prose(rng, 2)} {phrase} {generate_prose(rng, 2)}")
        )
        labels.append((doc_id, int(doc_id % 4 == 0)))
    conflicting_columns_df = make_df(spark, DOC_SCHEMA, docs + docs[:9]).selectExpr(
        "*", "1 AS label", "0 AS epoch"
    )
    return conflicting_columns_df, make_df(
        spark, LABEL_SCHEMA, labels + labels[:9] + [(999, 1)]
    )


def test_toxicity_model_detects_unigrams_skip_grams_and_insults_at_end_of_long_text(
    spark, insults
):
    model = toxicity.fit(*insults)
    long_text = generate_prose(random.Random(1), 30_000)
    toxic_scores = scores(
        spark, model, ["GRUMPH", "you unseen stink", long_text + " grumph."]
    )
    clean_scores = scores(spark, model, ["stink unseen you", long_text, "", None])
    assert min(toxic_scores) > 0.7 and max(clean_scores) < 0.3
    assert clean_scores[-1] == clean_scores[-2]
    assert len(model.weights) < 100


def test_toxicity_model_detects_unseen_inflections_by_stem(spark):
    rng = random.Random(3)
    inflections = [
        f"grümph{suffix}" if n % 4 == 0 else f"grün{suffix}"
        for n, suffix in enumerate(words(rng, 400))
    ]
    docs_df = make_df(
        spark,
        DOC_SCHEMA,
        [(n, f"{generate_prose(rng, 2)} {word}") for n, word in enumerate(inflections)],
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(len(inflections))]
    )
    toxic_score, clean_score = scores(
        spark, toxicity.fit(docs_df, labels_df), ["Grümphéd!", "Grünéd!"]
    )
    assert toxic_score > 0.7 and clean_score < 0.3
    assert (
        scores(
            spark,
            toxicity.fit(docs_df, labels_df, toxicity.ToxicityConfig(stem_lengths=())),
            ["Grümphéd!"],
        )[0]
        < 0.7
    )


def test_toxicity_model_is_independent_of_partitioning(spark, insults):
    config = toxicity.ToxicityConfig(examples_per_class=50, hash_bits=16)
    model_a, model_b = (
        toxicity.fit(*[df.repartition(partition_count) for df in insults], config)
        for partition_count in (1, 7)
    )
    assert np.array_equal(model_a.coordinates, model_b.coordinates) and np.array_equal(
        model_a.weights, model_b.weights
    )


def test_ftrl_update_matches_closed_form():
    optimizer = toxicity.FtrlOptimizer(
        toxicity.ToxicityConfig(hash_bits=4, alpha=2, beta=1, l1=0.1, l2=0.5)
    )
    optimizer.update(np.array([3, optimizer.space.intercept]), 1)
    assert optimizer.sparse_weights().to_pylist()[0] == {
        "coordinate": 3,
        "weight": pytest.approx(0.4 / (1.5 / 2 + 0.5)),
    }


def junk(rng: random.Random) -> str:
    tokens = words(rng, 40)
    return rng.choice(
        [
            " | ".join(tokens),
            "$$$ ".join(tokens),
            " ".join(tokens[:3] * 20),
            " ".join(tokens).upper(),
        ]
    )


def test_quality_model_and_class_prior_are_learned_without_negative_labels(spark):
    rng = random.Random(2)
    docs = [
        (n, generate_prose(rng) if n % 10 < 6 else junk(rng)) for n in range(2000)
    ] + [(None, "x"), (-1, None), (-2, "")]
    positive_ids = [(n,) for n in range(700) if n % 10 < 6] + [
        (None,),
        (-1,),
        (0,),
        (5000,),
    ]
    conflicting_columns_df = make_df(spark, DOC_SCHEMA, docs + docs[:5]).selectExpr(
        "*", "0 AS side", "0 AS row"
    )
    model = quality.fit(
        conflicting_columns_df,
        make_df(spark, "doc_id long", positive_ids),
        quality.QualityConfig(sample_size=1500),
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert min(scores(spark, model, [generate_prose(rng) for _ in range(100)])) > 0.5
    assert (
        max(
            scores(
                spark,
                model,
                [junk(rng) for _ in range(100)]
                + [generate_prose(rng, 50) + " | spam" * 300_000],
            )
        )
        < 0.3
    )
    assert scores(spark, model, [None, "", " \n"]) == [0, 0, 0]


def test_gradient_is_reversed_when_risk_estimate_is_negative():
    positives = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    weights = np.array([5.0])
    assert quality.risk_gradient(weights, positives, unlabelled, prior=0.5) > 0
    assert quality.risk_gradient(-weights, positives, unlabelled, prior=0.5) < 0


def test_models_return_neutral_score_without_training_data(spark):
    docs_df = make_df(spark, DOC_SCHEMA, [])
    labels_df = make_df(spark, LABEL_SCHEMA, [])
    for model in (toxicity.fit(docs_df, labels_df), quality.fit(docs_df, labels_df)):
        assert scores(spark, model, ["some words"]) == [0.5]
        assert_rows_equal(
            policy.QUALITY.verdicts(docs_df, model.score(col("text"))), []
        )


def test_held_out_labels_are_excluded_from_training(spark):
    # The CRC-32 checksums of "0" to "4" modulo 3 are 2, 2, 1, 1 and 1.
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(doc_id, 1) for doc_id in range(5)]
    )
    assert_rows_equal(policy.TOXICITY.training_labels(labels_df), [(0, 1), (1, 1)])


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, data_root, job, label):
    data_dir = data_root / "sf0.1"
    predictions_df = job(spark, str(data_dir)).join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id", "left"
    )
    predictions_pdf = predictions_df.toPandas()
    assert (
        len(predictions_pdf)
        == spark.read.parquet(str(data_dir / "documents.parquet")).count()
    )
    assert predictions_pdf.score.between(0, 1).all()
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].dropna()
    is_correct = held_out_pdf.predicted == held_out_pdf[label]
    assert (
        is_correct.mean() > 0.96
        and is_correct.groupby(held_out_pdf[label]).mean().min() > 0.75
    )
