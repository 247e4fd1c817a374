"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` only once per row. Use as a top-level expression in `select` or `withColumn`.

    Predicate pushdown inlines a column's expression into every filter on that column, which would re-parse a
    document for each filter. Filters are not pushed through a generator, and this one yields exactly one row.
    """
    return explode(array(expr))


def evaluate_columns_once(*cols: str | Column) -> Column:
    """Like `evaluate_once`, for multiple named columns in a single `select`."""
    return inline(array(struct(*cols)))
