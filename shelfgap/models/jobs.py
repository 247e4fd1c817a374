"""Entry points for the model jobs.

Each training job saves its model to a subfolder of `out_dir` named after the job, reloads it for scoring,
and writes the holdout metrics alongside it.
"""

from collections.abc import Mapping
from datetime import date
from types import ModuleType

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgap.defaults import HOLDOUT_START, OTHER_SHOCK, PROFILE_END, SHOCKS
from shelfgap.models import (
    classifier,
    clusters,
    early_warning,
    forecast,
    proxies,
    regimes,
    robust,
    scenarios,
    shares,
)
from shelfgap.models.profiles import build_movement_profiles
from shelfgap.models.training import load_model, report_metrics, save_model
from shelfgap.plans.marts.star import load
from shelfgap.session import materialize, resolve_output_folder
from shelfgap.sources import files
from shelfgap.sources.store import Table


def robust_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each commodity's pass-through rate, limiting the influence of erroneous index values."""
    return robust.robust_pass_through(load(spark, data_dir, "mart_category_pressure"))


def cost_share_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each category's inflation attributable to each of its commodities."""
    return shares.cost_share_fit(load(spark, data_dir, "mart_category_pressure"))


def cost_shock_scenario(
    spark: SparkSession,
    data_dir: str,
    shocks: Mapping[str, float] = SHOCKS,
    other_shock: float = OTHER_SHOCK,
) -> DataFrame:
    """Propagate assumed price shocks (percent per commodity) through the cost shares to each category's inflation."""
    return scenarios.cost_shock_scenario(
        load(spark, data_dir, "mart_category_pressure"), shocks, other_shock
    )


def price_regime_breaks(
    spark: SparkSession, data_dir: str, penalty: float = regimes.PENALTY_PER_LOG
) -> DataFrame:
    """Segment each commodity's price history into trend and volatility regimes. A lower penalty yields more regimes."""
    return regimes.price_regimes(load(spark, data_dir, "fact_commodities"), penalty)


def approx_proxy_commodity(
    spark: SparkSession, data_dir: str, last_week: date = PROFILE_END
) -> DataFrame:
    """Find a highly correlated proxy for each commodity, for hedging or replacing an unavailable ticker."""
    return proxies.find_closest_proxies(
        build_movement_profiles(load(spark, data_dir, "fact_commodities"), last_week)
    )


def commodity_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_week: date = PROFILE_END,
) -> DataFrame:
    """Cluster commodities by price movement and write the `cluster_centres` table."""
    profiles = materialize(
        build_movement_profiles(load(spark, data_dir, "fact_commodities"), last_week)
    )
    assignments = clusters.assign_clusters(profiles)
    table = Table(spark, resolve_output_folder(spark, out_dir), "cluster_centres")
    return clusters.with_distances(
        assignments, table.publish(clusters.cluster_centres(assignments))
    )


def exposure_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hash_buckets: int = classifier.HASH_BUCKETS,
) -> DataFrame:
    """Train a classifier on product names to predict commodity exposure for products with no category."""
    examples = materialize(
        classifier.build_examples(load(spark, data_dir, "food_products"), hash_buckets)
    )
    model_dir = files.join(resolve_output_folder(spark, out_dir), "exposure_classifier")
    return _score_with_saved_model(
        classifier, classifier.train(examples, hash_buckets), examples, model_dir
    )


def squeeze_early_warning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict which category-commodity pairs will face a cost squeeze three months ahead."""
    inputs = [
        load(spark, data_dir, name)
        for name in ("fact_commodities", "fact_inflation", "category_bridge")
    ]
    examples = materialize(early_warning.examples(*inputs))
    model = early_warning.train(examples, holdout_start)
    holdout_set = examples.where(col("date") >= holdout_start)
    model_dir = files.join(
        resolve_output_folder(spark, out_dir), "squeeze_early_warning"
    )
    return _score_with_saved_model(early_warning, model, holdout_set, model_dir)


def inflation_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Forecast each category's YoY inflation three months ahead from its history and input costs."""
    inputs = [
        load(spark, data_dir, name)
        for name in ("fact_inflation", "fact_commodities", "category_bridge")
    ]
    examples = materialize(forecast.examples(*inputs))
    model = forecast.train(examples, holdout_start)
    holdout_set = examples.where(col("date") >= holdout_start)
    model_dir = files.join(resolve_output_folder(spark, out_dir), "inflation_forecast")
    return _score_with_saved_model(forecast, model, holdout_set, model_dir)


def _score_with_saved_model(
    model_module: ModuleType, model: Model, examples: DataFrame, model_dir: str
) -> DataFrame:
    spark = examples.sparkSession
    save_model(spark, model, model_dir)
    predictions = model_module.predict(
        load_model(spark, type(model), model_dir), examples
    )
    report_metrics(spark, model_dir, model_module.evaluate(predictions))
    return predictions
