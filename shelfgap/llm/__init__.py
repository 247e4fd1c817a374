"""Operators that prepare training data for language models: filtering, deduplication, search, mixing and encoding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed, only NumPy, PyArrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
