"""Predict commodity exposure from product names, for products with no category.

Naive Bayes trains without iterating. Feature hashing maps words to a fixed number of buckets, so no word is dropped
and model size is bounded regardless of catalogue size. Buckets unseen in training are ignored, so a name with no
known words falls back to the majority class.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    regexp_extract_all,
    right,
    transform,
    when,
)

from shelfgap import defaults
from shelfgap.functions.rules import first_matching_label
from shelfgap.functions.text import fold_case
from shelfgap.plans.marts.dimensions import EXPOSURE_COLUMN, current_products
from shelfgap.sources.schemas import ARRIVAL_ORDER

# Ties resolve to the first class, so a model with no training data predicts no exposure.
CLASSES = [defaults.NO_EXPOSURE, *defaults.BENCHMARKS]
TEST_DIGITS = ("0", "1")
HASH_BUCKETS = 2**20
SMOOTHING = 0.5


def build_examples(products: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Return each current product's hashed `words`, `split` and category-derived exposure label, if any."""
    unlabelled = coalesce("category", lit("")) == ""
    split = first_matching_label(
        {
            "unlabelled": unlabelled,
            "test": right("product_id", lit(1)).isin(*TEST_DIGITS),
        },
        "train",
    )
    words = regexp_extract_all(fold_case(col("product_name")), lit(r"[\p{L}\p{M}]+"), 0)
    return current_products(
        products.select("product_id", "product_name", "category", *ARRIVAL_ORDER)
    ).select(
        "product_id",
        split.alias("split"),
        when(~unlabelled, col(EXPOSURE_COLUMN)).alias("rule_exposure"),
        array_distinct(
            transform(words, lambda word: pmod(F.hash(word), buckets).cast("string"))
        ).alias("words"),
    )


def train(cases: DataFrame, buckets: int = HASH_BUCKETS) -> PipelineModel:
    """Fit on the `train` split. One placeholder example per class ensures that the model includes every class."""
    label = (array_position(lit(CLASSES), col("rule_exposure")) - 1).alias("label")
    training_set = cases.where(col("split") == "train").select(label, "words")
    placeholders = cases.sparkSession.range(len(CLASSES), numPartitions=1).select(
        "id", lit([""])
    )
    # The vocabulary fits every bucket plus the placeholder token, so this only indexes the buckets in use.
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=buckets + 1
    )
    return Pipeline(stages=[vectorizer, NaiveBayes(smoothing=SMOOTHING)]).fit(
        training_set.union(placeholders)
    )


def predict(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Return each product's most likely exposure and its probability."""
    return model.transform(cases).select(
        "product_id",
        "split",
        "rule_exposure",
        lit(CLASSES)[col("prediction").cast("int")].alias("predicted_exposure"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute model accuracy and majority-class baseline accuracy on the `test` split."""
    is_correct = col("predicted_exposure") == col("rule_exposure")
    by_class = predictions.where(col("split") == "test").groupBy("rule_exposure")
    metrics = by_class.agg(
        count("*").alias("cases"), count_if(is_correct).alias("hits")
    ).agg(
        coalesce(F.sum("cases"), lit(0)).alias("cases"),
        (F.sum("hits") / F.sum("cases")).alias("accuracy"),
        (F.max("cases") / F.sum("cases")).alias("baseline_accuracy"),
    )
    return metrics.first().asDict()
