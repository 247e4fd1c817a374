"""Correlation and least-squares regression as aggregate or window expressions.

On a constant series, Spark's `corr` fails in ANSI mode and returns NaN otherwise. These return null instead.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from shelfgap.functions.numbers import finite_or_null


class LinearFit:
    """Linear regression of `y` on `x`, per group or in the window `over`, using rows where both are non-null.

    The statistics are null with fewer than `min_points` points or when x is constant.
    """

    def __init__(
        self, x: Column, y: Column, min_points: int, over: WindowSpec | None = None
    ):
        self._x = when(y.isNotNull(), x)
        self._y = when(x.isNotNull(), y)
        self._over = over
        self.point_count = self._total(count(self._x))
        self._fits = (self.point_count >= min_points) & self._varies(self._x)

    @property
    def correlation(self) -> Column:
        """The Pearson correlation coefficient; null when y is constant."""
        stddev_product = self._total(stddev_pop(self._x)) * self._total(
            stddev_pop(self._y)
        )
        return when(
            self._fits & self._varies(self._y), self._covariance_per(stddev_product)
        )

    @property
    def slope(self) -> Column:
        """The regression slope; exactly 0 when y is constant."""
        slope = self._covariance_per(self._total(var_pop(self._x)))
        return when(self._fits, when(self._varies(self._y), slope).otherwise(0.0))

    @property
    def intercept(self) -> Column:
        """The regression intercept; exactly y when y is constant."""
        intercept = finite_or_null(
            self._total(avg(self._y)) - self.slope * self._total(avg(self._x))
        )
        constant_y = self._total(F.min(self._y))
        return when(
            self._fits, when(self._varies(self._y), intercept).otherwise(constant_y)
        )

    def _total(self, aggregate: Column) -> Column:
        return aggregate if self._over is None else aggregate.over(self._over)

    def _varies(self, value: Column) -> Column:
        return self._total(F.min(value)) < self._total(F.max(value))

    def _covariance_per(self, denominator: Column) -> Column:
        return finite_or_null(
            try_divide(self._total(covar_pop(self._x, self._y)), denominator)
        )
