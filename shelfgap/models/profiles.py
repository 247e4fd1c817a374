"""One-year price movement profiles per commodity, independent of price level and unit."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
)

from shelfgap.functions.evaluation import evaluate_once
from shelfgap.functions.numbers import finite_or_null, null_to_zero
from shelfgap.functions.vectors import dot
from shelfgap.plans.marts.facts import WEEKS_PER_YEAR

PROFILE_WEEKS = WEEKS_PER_YEAR
MIN_CHANGES = 40


def build_movement_profiles(commodities: DataFrame, last_week: date) -> DataFrame:
    """Build a zero-mean, unit-norm `profile` from the weekly changes up to `last_week`, filling missing ones with 0.

    The dot product of two profiles is their correlation. Commodities with too few changes or zero
    variance are excluded.
    """
    dates = [
        last_week - timedelta(weeks=offset) for offset in reversed(range(PROFILE_WEEKS))
    ]
    change = finite_or_null(col("wow_change_pct"))
    changes = col("changes")
    return (
        commodities.where(col("date").isin(dates) & change.isNotNull())
        .groupBy("commodity")
        .agg(
            count("*").alias("change_count"),
            (F.sum(change) / PROFILE_WEEKS).alias("mean"),
            collect_list(struct("date", change)).alias("weeks"),
        )
        .where(col("change_count") >= MIN_CHANGES)
        .withColumn("weeks", evaluate_once(map_from_entries("weeks")))
        .withColumn(
            "changes",
            evaluate_once(
                transform(lit(dates), lambda day: null_to_zero(col("weeks")[day]))
            ),
        )
        .where(array_min(changes) < array_max(changes))
        .withColumn("changes", transform(changes, lambda value: value - col("mean")))
        .withColumn(
            "length", evaluate_once(finite_or_null(sqrt(dot(changes, changes))))
        )
        .where(col("length") > 0)
        .select(
            "commodity",
            "change_count",
            transform(changes, lambda value: value / col("length")).alias("profile"),
        )
    )
