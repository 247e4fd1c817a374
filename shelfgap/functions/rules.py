"""Business rules that derive scores and labels from prices and categories."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, when

from shelfgap import defaults
from shelfgap.functions.numbers import nan_to_null, null_to_zero


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    label = lit(default).cast("string")
    for name, condition in reversed(cases.items()):
        label = when(condition, name).otherwise(label)
    return label


def exposure(
    category: Column, keywords: Mapping[str, Sequence[str]] = defaults.EXPOSURE_KEYWORDS
) -> Column:
    """Return the first commodity with a keyword contained in `category` (case-insensitive, accent-sensitive)."""
    text = lower(category)
    conditions = {
        name: reduce(operator.or_, map(text.contains, words))
        for name, words in keywords.items()
    }
    return first_matching_label(conditions, defaults.NO_EXPOSURE)


def squeeze_score(cost_yoy: Column, shelf_yoy: Column) -> Column:
    """Compute input cost growth minus shelf price growth, in percentage points. Nulls are treated as 0."""
    return null_to_zero(cost_yoy) - null_to_zero(shelf_yoy)


def risk_level(
    yoy: Column, thresholds: Mapping[str, float] = defaults.RISK_THRESHOLDS
) -> Column:
    """Return the first risk level whose threshold the year-over-year change exceeds."""
    return first_matching_label(
        {level: yoy > limit for level, limit in thresholds.items()},
        defaults.LOWEST_RISK,
    )


def direction(change: Column) -> Column:
    """Return `up` for a positive change, `down` for a negative or zero change, and null for null."""
    return first_matching_label({"up": change > 0, "down": change <= 0})


def to_dollars(price: Column, in_cents: Column) -> Column:
    """Convert a price to dollars if it is quoted in cents."""
    return when(in_cents, price / 100).otherwise(price)


def classify_range(value: Column, low: Column, high: Column) -> Column:
    """Classify a value as `below`, `above` or `within` an inclusive range. Null or NaN bounds are ignored."""
    return first_matching_label(
        {"below": value < nan_to_null(low), "above": value > nan_to_null(high)},
        "within",
    )
