"""Job registry. A job takes `(spark, data_dir)` plus any job-specific options and returns a DataFrame."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "shelfgap.plans.weekly",
    "shelfgap.plans.extracts.jobs",
    "shelfgap.plans.marts.jobs",
    "shelfgap.plans.reports.jobs",
    "shelfgap.plans.quality.jobs",
    "shelfgap.plans.history.jobs",
    "shelfgap.plans.analytics.jobs",
    "shelfgap.models.jobs",
    "shelfgap.streaming.jobs",
)


def discover_jobs(
    modules: Sequence[str] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
