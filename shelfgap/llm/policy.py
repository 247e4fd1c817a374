"""Production settings shared by the jobs and the corpus pipeline."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, when

from shelfgap.llm import bpe, quality
from shelfgap.llm.mixing import WILDCARD, MixtureConfig

NEIGHBOURS, QUERY_EVERY = 5, 50
SHARDS, RECORD_OVERHEAD_BYTES = 24, 8
TOKENIZER_FILE = "byte_bpe_50k.json"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

# Articles get the highest weight, English gets 3x the weight of any other language, and sources are weighted equally.
MIXTURE_CONFIG = MixtureConfig(
    weights={("snippet",): 1, ("article",): 6, ("longform",): 3, (WILDCARD, "en"): 3},
    corpus_share=0.8,
    max_epochs=2,
)
ARTICLE_BYTES, LONGFORM_BYTES = 1_000, 8_000


@dataclass(frozen=True)
class ClassificationTask:
    """The label column, held-out fold and decision threshold of a binary classifier."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row's `doc_id` is in the held-out fold. Null ids are never held out."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, labels: DataFrame) -> DataFrame:
        """Return `doc_id` and `label` for the rows outside the held-out fold."""
        return labels.where(~self.is_held_out()).select(
            "doc_id", col(self.label).alias("label")
        )

    def verdicts(self, docs: DataFrame, score: Column) -> DataFrame:
        """Return a prediction for every row, with columns `doc_id`, `held_out`, `score` and `predicted`."""
        scored_df = docs.select(
            "doc_id", self.is_held_out().alias("held_out"), score.alias("score")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )


TOXICITY = ClassificationTask("toxic", folds=3, held_out_fold=1, threshold=0.7)
QUALITY = ClassificationTask("quality", folds=5, held_out_fold=0, threshold=0.3)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default batch of 64 MB is held off-heap by each task and again by its Python worker.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit the quality model on the positive labels and return its score for `text`. Negative labels are not used."""
    positives_df = QUALITY.training_labels(labels).where(col("label") == 1)
    return quality.fit(docs, positives_df).score(col("text"))


def select_query_vectors(vectors: DataFrame) -> DataFrame:
    """Select the embeddings used as search queries."""
    return vectors.where(col("vec_id") % QUERY_EVERY == 0)


def domain(text: Column) -> Column:
    """Derive the top-level mixture domain from text length, since documents have no domain column."""
    num_bytes = octet_length(text)
    return (
        when(num_bytes >= LONGFORM_BYTES, "longform")
        .when(num_bytes >= ARTICLE_BYTES, "article")
        .otherwise("snippet")
    )


def vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the tokenizer vocabulary from `path`, which defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    return bpe.Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
