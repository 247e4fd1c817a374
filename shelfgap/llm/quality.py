"""Quality classifier trained by non-negative positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017).

No negative examples are needed. Web text is a mixture of high-quality (positive) and low-quality (negative) documents,
so the negative risk equals the loss on unlabelled text minus the positive class prior times the loss on known
positives. That difference cannot be below zero, and whenever its estimate is, training reverses the gradient to avoid
overfitting. The class prior is estimated from the same two samples.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfgap.llm.frames import bounded_sample, join_sample_texts
from shelfgap.llm.words import (
    Words,
    lists,
    sizes_to_offsets,
    sorted_distinct,
    text_chunk_slices,
)
from shelfgap.operators.merge import union_with_source

# Word categories whose relative frequencies serve as language-independent features.
WORD_PATTERNS = {
    "signs only": r"^[^\pL\pN]+$",
    "with a symbol": r"[\pS#%&*\\_]",
    "with a run of signs": r"[\pP\pS]{2}",
    "with a digit": r"\pN",
    "in capitals": r"\p{Lu}{2}",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "short": r"^\p{Ll}{1,3}$",
    "overlong": r"^.{25}",
    "ending a sentence": r"\pL[.!?。]$",
    "ending a clause": r"\pL[,;:]$",
}
FEATURES = (
    *WORD_PATTERNS,
    "same as the word before",
    "seen before",
    "in a repeated trigram",
    "opening a line",
    "first",
)


@dataclass(frozen=True)
class QualityConfig:
    """Training settings. The driver collects features for at most `sample_size` positive and unlabelled rows each."""

    sample_size: int = 20_000
    prior: float | None = None
    steps: int = 800
    rate: float = 0.1
    l2: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear model: a weight for each of `FEATURES`, the intercept, and the positive class prior used in training."""

    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null texts and texts without words score 0."""

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            features = extract_features(texts)
            return pa.array(
                _sigmoid(features @ self.weights + self.intercept)
                * features.any(axis=1)
            )

        return predict_proba(text.cast("string"))


def fit(
    docs: DataFrame, positive_ids: DataFrame, settings: QualityConfig = QualityConfig()
) -> QualityModel:
    """Fit a model on `docs(doc_id, text)`, where `positive_ids(doc_id)` lists the known high-quality documents.

    Null ids, positive ids without a document and texts without words are excluded from training. Rows are deduplicated
    by id, keeping the maximum text, and long texts are not truncated. Other columns are ignored. With no positive
    examples, the model is untrained and scores 0.5 for every text that has words.
    """
    positives, unlabelled = _sample_features(docs, positive_ids, settings)
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros(len(FEATURES)), 0.0, 0.5)
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), 0.05)
    positives, unlabelled = (
        np.c_[(x - mean) / std, np.ones(len(x))] for x in (positives, unlabelled)
    )
    prior = settings.prior or estimate_prior(positives, unlabelled, settings)
    *weights, intercept = _minimise_with_adam(
        lambda w: risk_gradient(w, positives, unlabelled, prior), settings
    )
    return QualityModel(weights / std, float(intercept - weights @ (mean / std)), prior)


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient used to minimise the non-negative PU risk.

    Uses the sigmoid loss, which is bounded and so does not reward pushing positives to extreme scores.
    """
    pos_probs = _sigmoid(positives @ weights)
    unl_probs = _sigmoid(unlabelled @ weights)
    pos_grad, unl_grad = (
        p * (1 - p) @ x / len(x)
        for p, x in ((pos_probs, positives), (unl_probs, unlabelled))
    )
    neg_risk = unl_probs.mean() - prior * pos_probs.mean()
    neg_grad = unl_grad - prior * pos_grad
    return -neg_grad if neg_risk < 0 else neg_grad - prior * pos_grad


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, settings: QualityConfig
) -> float:
    """Estimate the positive class prior of the unlabelled data by best-bin estimation (Garg et al., NeurIPS 2021).

    A preliminary positive-vs-unlabelled classifier scores the documents. At a threshold that only positives pass, the
    unlabelled pass rate is the prior times the positive pass rate. The threshold with the lowest upper confidence
    bound is used.
    """
    weights = _minimise_with_adam(
        lambda w: _logistic_loss_gradient(positives, positives @ w, 1)
        + _logistic_loss_gradient(unlabelled, unlabelled @ w, 0),
        settings,
    )
    thresholds = np.sort(positives @ weights)
    unl_scores = np.sort(unlabelled @ weights)
    pos_rate, unl_rate = (
        1 - np.searchsorted(scores, thresholds) / len(scores)
        for scores in (thresholds, unl_scores)
    )
    margin = 1.5 * (len(positives) ** -0.5 + len(unlabelled) ** -0.5)
    best_index = np.argmin((unl_rate + margin) / pos_rate)
    return float(np.clip(unl_rate[best_index] / pos_rate[best_index], 0.01, 0.99))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text: fractions of its words, square-rooted to amplify small values."""
    return np.concatenate(
        [
            np.zeros((0, len(FEATURES))),
            *[
                _extract_chunk_features(texts[chunk])
                for chunk in text_chunk_slices(texts)
            ],
        ]
    )


def _extract_chunk_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    hashes = words.hashes()
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[words.offsets] = False
    pattern_masks = [
        np.asarray(pc.match_substring_regex(words.vocabulary, pattern))[words.codes]
        for pattern in WORD_PATTERNS.values()
    ]
    counts = [
        np.diff(sizes_to_offsets(mask)[words.offsets])
        for mask in (*pattern_masks, repeats_previous)
    ]
    counts += [
        [
            len(ngrams) - len(sorted_distinct(ngrams))
            for ngrams in words.grams(hashes, range(n))
        ]
        for n in (1, 3)
    ]
    counts += [
        pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1,
        np.ones(len(texts)),
    ]
    return np.sqrt(np.minimum(counts, words.counts) / np.maximum(words.counts, 1)).T


def _sample_features(
    docs: DataFrame, positive_ids: DataFrame, settings: QualityConfig
) -> list[np.ndarray]:
    """Collect the feature matrices of the positive and unlabelled samples, each sorted by `doc_id`."""

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return lists(
            np.arange(len(texts) + 1) * len(FEATURES), extract_features(texts).ravel()
        )

    samples = {
        source: bounded_sample(
            df.select("doc_id").dropna(), settings.sample_size, settings.seed
        )
        for source, df in (("trusted", positive_ids), ("unlabelled", docs))
    }
    texts_df = join_sample_texts(union_with_source("side", samples), docs)
    feature_table = (
        texts_df.select("doc_id", "side", featurize("text").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        feature_table["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return [
        features[(feature_table["side"].to_numpy() == source) & features.any(axis=1)]
        for source in samples
    ]


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], settings: QualityConfig
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The last weight is the intercept, which is not regularised."""
    weights, first_moment, second_moment = np.zeros((3, len(FEATURES) + 1))
    for step in range(1, settings.steps + 1):
        gradient = gradient_fn(weights) + settings.l2 * np.append(weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - settings.rate * (1 - step / settings.steps) * direction
    return weights


def _logistic_loss_gradient(
    features: np.ndarray, log_odds: np.ndarray, label: int
) -> np.ndarray:
    """Return the gradient of the mean logistic loss, assuming every row of `features` has the given label."""
    return (_sigmoid(log_odds) - label) @ features / len(features)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
