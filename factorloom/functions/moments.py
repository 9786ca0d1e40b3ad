"""Least-squares regression and correlation from mergeable moments.

Every regression in the library has an intercept and one regressor, so it is a function of a few
aggregates. :func:`pair_moments` computes them over a group or a window frame as one struct, and
:class:`Moments` derives statistics from that struct. Spark prunes unused fields.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    covar_pop,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from factorloom.functions import ColumnOrName, as_column
from factorloom.functions.numeric import winsorize


def pair_moments(
    x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Compute count, means, population variances, covariance, min and max over non-null pairs."""
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    fields = {
        "n": count(x),
        "mean_x": avg(x),
        "mean_y": avg(y),
        "var_x": var_pop(x),
        "var_y": var_pop(y),
        "cov": covar_pop(x, y),
        "min_x": F.min(x),
        "max_x": F.max(x),
        "min_y": F.min(y),
        "max_y": F.max(y),
    }
    if window is not None:
        fields = {name: value.over(window) for name, value in fields.items()}
    return _named_struct(fields)


def merge_moments(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Merge the moments of two disjoint sets of rows, either of which may be empty.

    Uses the pairwise update of Chan, Golub and LeVeque (1979), which avoids subtracting sums of
    squares and so stays numerically stable in the presence of outliers.
    """
    a, b = as_column(left), as_column(right)
    n = a["n"] + b["n"]
    weight_a = try_divide(a["n"], n)
    weight_b = try_divide(b["n"], n)
    dx = b["mean_x"] - a["mean_x"]
    dy = b["mean_y"] - a["mean_y"]
    cross_terms = {
        "mean_x": 0.0,
        "mean_y": 0.0,
        "var_x": dx * dx,
        "var_y": dy * dy,
        "cov": dx * dy,
    }

    fields = {"n": n}
    for name, cross_term in cross_terms.items():
        merged = (
            weight_a * a[name] + weight_b * b[name] + weight_a * weight_b * cross_term
        )
        fields[name] = coalesce(merged, a[name], b[name])
    for axis in "xy":
        fields[f"min_{axis}"] = least(a[f"min_{axis}"], b[f"min_{axis}"])
        fields[f"max_{axis}"] = greatest(a[f"max_{axis}"], b[f"max_{axis}"])
    return _named_struct(fields)


class Moments:
    """Regression statistics of ``y`` on ``x``, derived from a :func:`pair_moments` column.

    Constant variables are detected by comparing min and max. Floating-point error can give a
    constant a slightly positive variance, which would turn an undefined slope into a huge one.
    """

    def __init__(self, column: ColumnOrName) -> None:
        self._fields = as_column(column)

    @cached_property
    def n(self) -> Column:
        """The number of rows where both values are non-null."""
        return self._fields["n"]

    @cached_property
    def mean_y(self) -> Column:
        """The mean of ``y``; exact when ``y`` is constant."""
        return when(self._varies("y"), self._fields["mean_y"]).otherwise(
            self._fields["min_y"]
        )

    @cached_property
    def slope(self) -> Column:
        """The least-squares slope; null with fewer than two distinct ``x`` values."""
        covariance = when(self._varies("y"), self._fields["cov"]).otherwise(0.0)
        return when(self._varies("x"), try_divide(covariance, self._fields["var_x"]))

    @cached_property
    def intercept(self) -> Column:
        """The least-squares intercept; null when the slope is null."""
        return self.mean_y - self.slope * self._fields["mean_x"]

    @cached_property
    def correlation(self) -> Column:
        """The Pearson correlation; null unless both variables vary."""
        stddev_product = sqrt(self._fields["var_x"]) * sqrt(self._fields["var_y"])
        corr = winsorize(try_divide(self._fields["cov"], stddev_product), -1.0, 1.0)
        return when(self._varies("x") & self._varies("y"), corr)

    def predict(self, x: ColumnOrName) -> Column:
        """Return the fitted value at ``x``."""
        return self.mean_y + self.slope * (as_column(x) - self._fields["mean_x"])

    def mean_squared_error(
        self, intercept: Column, slope: Column | float = 0.0
    ) -> Column:
        """Return the mean squared error on these rows for the given intercept and slope."""
        fields = self._fields
        bias = self.mean_y - intercept - slope * fields["mean_x"]
        residual_var = (
            fields["var_y"]
            - 2 * slope * fields["cov"]
            + slope * slope * fields["var_x"]
        )
        return residual_var + bias * bias

    def _varies(self, axis: str) -> Column:
        return self._fields[f"min_{axis}"] < self._fields[f"max_{axis}"]


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
