"""Shared helpers for saving and loading models and reporting their metrics."""

import json
import logging
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import when

from shelfgap.sources import files

log = logging.getLogger(__name__)

METRICS_FILE = "metrics.json"
ZERO_LOSS_TOLERANCE = 1e-9

M = TypeVar("M", bound=Model)


def snap_loss_to_zero(loss: Column) -> Column:
    """Return the loss, or exactly 0 if it is small enough to be floating-point noise."""
    return when(loss < ZERO_LOSS_TOLERANCE, 0.0).otherwise(loss)


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save `model` as the latest version in `model_dir`, keeping earlier versions."""
    with files.new_edition(spark, model_dir) as version_dir:
        model.save(files.join(version_dir, "model"))


def load_model(spark: SparkSession, model_class: type[M], model_dir: str) -> M:
    """Load the latest model version from `model_dir`."""
    return model_class.load(
        files.join(files.find_latest_version(spark, model_dir), "model")
    )


def report_metrics(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log the holdout metrics of the latest model in `model_dir` and save them alongside it."""
    path = files.join(files.find_latest_version(spark, model_dir), METRICS_FILE)
    files.write_text(spark, path, json.dumps(metrics))
    log.info("%s: %s", path, metrics)
