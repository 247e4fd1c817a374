"""Vector arithmetic on arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with


def vector_sum(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    return vector_sum(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return vector_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))
