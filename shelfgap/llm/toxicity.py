"""Toxicity scoring with logistic regression trained by FTRL-proximal (McMahan et al., KDD 2013).

A text is represented as the set of its hashed unigrams, bigrams and skip-grams. Word stems are included too, so the
model generalises across inflections of a toxic term. Per-coordinate learning rates let it learn rare terms from a few
examples, and L1 regularisation keeps most weights at exactly zero, so the model stays small.
Weights are constrained to be non-negative, so padding a text with benign content can never lower its score.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence, xxhash64

from shelfgap.llm.frames import bounded_sample, join_sample_texts
from shelfgap.llm.words import Words, sorted_distinct, text_chunk_slices

# Bigrams, and skip-grams that skip one or two words.
PAIR_OFFSETS = ((0, 1), (0, 2), (0, 3))
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# All other features have the value 1. Only the intercept can lower a score, so it needs to update faster.
INTERCEPT_VALUE = 3.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. Training is sequential, so it runs in one task on up to `examples_per_class` texts per label.

    Word pairs far outnumber unigrams and would overfit, so they get a stronger L1 penalty. Stems are word prefixes
    with the lengths in `stem_lengths`, which keeps stemming language-independent.
    """

    examples_per_class: int = 15_000
    hash_bits: int = 23
    stem_lengths: tuple[int, ...] = (4, 6)
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 1.5
    pair_l1: float = 6.0
    l2: float = 0.01
    epochs: int = 3
    seed: int = 0


@dataclass(frozen=True)
class FeatureSpace:
    """Hashed features: 2 ** `bits` indices for unigrams and stems, as many for pairs, then one for the intercept."""

    bits: int
    stem_lengths: tuple[int, ...]

    @property
    def intercept(self) -> int:
        """The index of the intercept feature, which is active for every text."""
        return 2 << self.bits

    def coordinates(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted feature indices of each text."""
        for chunk in text_chunk_slices(texts):
            words = Words.of(texts[chunk])
            words = words.spelled(
                pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
            )
            word_hashes = words.hashes()
            stem_hashes = [words.stems(length).hashes() for length in self.stem_lengths]
            all_unigrams = zip(
                *[words.grams(hashes, (0,)) for hashes in (word_hashes, *stem_hashes)]
            )
            all_pairs = zip(
                *[words.grams(word_hashes, offsets) for offsets in PAIR_OFFSETS]
            )
            for unigrams, pairs in zip(all_unigrams, all_pairs):
                indices = (
                    np.concatenate([*unigrams, *pairs]) >> np.uint64(64 - self.bits)
                ).astype(np.int32)
                indices[sum(map(len, unigrams)) :] += 1 << self.bits
                yield np.append(sorted_distinct(indices), self.intercept)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model storing each feature's nonzero log-odds contribution. The feature space bounds its size."""

    space: FeatureSpace
    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the intercept-only score."""

        @arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            has_weight = np.zeros(self.space.intercept + 1, bool)
            has_weight[self.coordinates] = True
            for texts in batches:
                active_indices = (
                    idx[has_weight[idx]] for idx in self.space.coordinates(texts)
                )
                log_odds = (
                    self.weights[np.searchsorted(self.coordinates, idx)].sum()
                    for idx in active_indices
                )
                yield pa.array(map(_sigmoid, log_odds), pa.float64())

        return predict_proba(text.cast("string"))


class FtrlOptimizer:
    """FTRL-proximal optimizer. Tracks the adjusted gradient sum z and the squared gradient sum n per coordinate."""

    def __init__(self, settings: ToxicityConfig):
        self.settings = settings
        self.space = FeatureSpace(settings.hash_bits, settings.stem_lengths)
        self.state = np.zeros((self.space.intercept + 1, 2), np.float32)

    def update(self, indices: np.ndarray, label: int) -> None:
        """Update the state from one example, given as sorted feature indices with the intercept last."""
        z, n = self.state.take(indices, axis=0).T
        values = _values(indices)
        weights = self._weights(indices, z, n)
        gradient = (_sigmoid(float(weights @ values)) - label) * values
        new_n = n + gradient**2
        self.state[indices, 0] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.settings.alpha * weights
        )
        self.state[indices, 1] = new_n

    def sparse_weights(self) -> pa.RecordBatch:
        """Return the intercept and all nonzero weights by coordinate, each multiplied by its feature value."""
        min_l1 = min(self.settings.l1, self.settings.pair_l1)
        indices = np.append(
            np.flatnonzero(self.state[:-1, 0] < -min_l1), self.space.intercept
        )
        weights = self._weights(indices, *self.state[indices].T) * _values(indices)
        batch = pa.record_batch(
            {"coordinate": indices, "weight": weights.astype(np.float64)}
        )
        return batch.filter((weights > 0) | (indices == self.space.intercept))

    def _weights(self, indices: np.ndarray, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        settings = self.settings
        l1 = np.where(
            indices >> self.space.bits,
            np.float32(settings.pair_l1),
            np.float32(settings.l1),
        )
        numerator = np.maximum(-z - l1, 0)
        numerator[-1] = -z[-1]
        return numerator / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def fit(
    docs: DataFrame, labels: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on `docs(doc_id, text)` and `labels(doc_id, label)`, where 1 is toxic and 0 is clean.

    Null ids, other label values and labels without a document are ignored. Labels are deduplicated, an id with both
    labels yields one example for each, and an id with several texts uses the maximum. Null texts are treated as empty,
    and long texts are not truncated. Other columns are ignored. With no examples, every score is 0.5. The intercept is
    corrected for the class sampling rates, and the result does not depend on how the inputs are partitioned.
    """
    labels_df = (
        labels.where(col("doc_id").isNotNull())
        .select("doc_id", col("label").cast("int"))
        .distinct()
    )
    class_dfs = [labels_df.where(col("label") == label) for label in (0, 1)]
    clean_df, toxic_df = (
        bounded_sample(df, settings.examples_per_class, settings.seed)
        for df in class_dfs
    )
    clean_rate, toxic_rate = (
        min(1.0, settings.examples_per_class / max(df.count(), 1)) for df in class_dfs
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = FtrlOptimizer(settings)
        for batch in batches:
            for indices, label in zip(
                optimizer.space.coordinates(batch["text"]), batch["label"].to_pylist()
            ):
                optimizer.update(indices, label)
        yield optimizer.sparse_weights()

    weight_table = (
        join_sample_texts(clean_df.unionByName(toxic_df), docs)
        .repartition(1)
        .withColumn("epoch", explode(sequence(lit(1), lit(settings.epochs))))
        .sortWithinPartitions(
            "epoch", xxhash64(lit(settings.seed), "epoch", "doc_id", "label")
        )
        .select("text", "label")
        .mapInArrow(train_partition, "coordinate long, weight double")
        .toArrow()
    )
    weights = weight_table["weight"].to_numpy().copy()
    weights[-1:] += math.log(clean_rate / toxic_rate)
    feature_space = FeatureSpace(settings.hash_bits, settings.stem_lengths)
    return ToxicityModel(feature_space, weight_table["coordinate"].to_numpy(), weights)


def _values(indices: np.ndarray) -> np.ndarray:
    values = np.ones(len(indices), np.float32)
    values[-1] = INTERCEPT_VALUE
    return values


def _sigmoid(log_odds: float) -> float:
    return 0.5 + 0.5 * math.tanh(log_odds / 2)
