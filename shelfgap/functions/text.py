"""Expressions for cleaning and normalizing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, upper


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` leaves tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def first_item(text: Column) -> Column:
    """Return the first item of a comma-separated list, stripped of surrounding whitespace."""
    return strip_whitespace(substring_index(text, ",", 1))


def fold_case(text: Column) -> Column:
    """Case-fold text so that variants such as `Straße` and `STRASSE` compare equal."""
    return lower(upper(lower(text)))
