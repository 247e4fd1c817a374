"""Logistic regression for the probability of a cost squeeze three months ahead, per category-commodity pair."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, coalesce, col, count, count_if

from shelfgap.functions.rules import squeeze_score
from shelfgap.models import outlook
from shelfgap.operators.series import value_at_month_offset
from shelfgap.plans.marts.pressure import PAIR_KEY, join_bridge

FEATURES = ("cost_squeeze_score", "locked_in_score", "cost_3m")
RIDGE = 1e-3
# Scale of the asinh transform: features grow only logarithmically beyond about this many percentage points.
FEATURE_SCALE = 10.0


def examples(
    commodities: DataFrame, inflation: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Build an example for each pair and month with both YoY changes. `label` marks a squeeze at the horizon."""
    shelf = outlook.shelf_features(inflation).where(
        col("yoy_inflation_pct").isNotNull()
    )
    costs = outlook.cost_features(commodities).where(col("cost_12m").isNotNull())
    scores = {
        "cost_squeeze_score": squeeze_score(col("cost_12m"), col("yoy_inflation_pct")),
        "locked_in_score": coalesce("cost_9m", "cost_12m")
        - coalesce("shelf_9m", "yoy_inflation_pct"),
    }
    future_score = value_at_month_offset(
        col("cost_squeeze_score"), PAIR_KEY, outlook.HORIZON_MONTHS
    )
    features = [
        asinh(outlook.clip_feature(col(name)) / FEATURE_SCALE) for name in FEATURES
    ]
    return (
        join_bridge(
            shelf.withColumnRenamed("category", "inflation_category"),
            bridge,
            "inflation_category",
        )
        .join(costs, ["commodity", "date"])
        .withColumns(scores)
        .withColumn("squeezed_later", future_score > 0)
        .withColumn("label", col("squeezed_later").cast("double"))
        .select(
            "date",
            *PAIR_KEY,
            "cost_squeeze_score",
            "squeezed_later",
            "label",
            outlook.assemble_features(features)
        )
    )


def train(cases: DataFrame, holdout_start: date) -> LogisticRegressionModel:
    """Fit on outcomes known before the holdout. With no training data, the model predicts a probability of 0.5."""
    training_set = outlook.build_training_set(
        cases, holdout_start, len(FEATURES), neutral_labels=[0.0, 1.0]
    )
    return LogisticRegression(regParam=RIDGE).fit(training_set)


def predict(model: LogisticRegressionModel, cases: DataFrame) -> DataFrame:
    """Return each example's squeeze probability, current score and actual outcome, if known."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(cases).select(
        "date", *PAIR_KEY, "cost_squeeze_score", "squeezed_later", probability
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute model and current-score baseline ROC AUC on labelled rows. AUC is None unless both classes occur."""
    labelled = predictions.withColumn(
        "label", col("squeezed_later").cast("double")
    ).dropna(subset=["label"])
    example_count, positive_count = labelled.agg(
        count("*"), count_if("squeezed_later")
    ).first()

    def compute_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        return (
            evaluator.evaluate(labelled) if 0 < positive_count < example_count else None
        )

    return {
        "cases": example_count,
        "area_under_roc": compute_auc("probability"),
        "baseline_area_under_roc": compute_auc("cost_squeeze_score"),
    }
