"""Numeric expressions that handle null, non-finite and malformed values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    format_string,
    isnan,
    lit,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return when(~isnan(value), value)


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept `NaN`, `1d` and `0x1p3`."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def pct_change(value: Column, base: Column) -> Column:
    """Compute the percentage change from `base` to `value`; null if either is null or `base` is zero."""
    return try_divide(value - base, base) * 100


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number with `decimals` decimal places, rounding half to even.

    Rounding to nine places first prevents floating-point error from affecting ties.
    """
    return when(
        value.isNotNull(),
        format_string(f"%.{decimals}f", bround(bround(value, 9), decimals)),
    )


def clip(value: Column, limit: float) -> Column:
    """Clip a value to the range `[-limit, limit]`, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
