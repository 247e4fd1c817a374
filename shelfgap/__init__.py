"""Spark jobs that show where input costs rise faster than shelf prices."""

__version__ = "0.2.0"
