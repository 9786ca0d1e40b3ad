"""Numeric column expressions that follow the library's null-handling conventions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, log1p, try_divide, when

from factorloom.functions import ColumnOrName, as_column, quoted


def log_return(ret: ColumnOrName) -> Column:
    """Return ``ln(1 + ret)``, or null if ``ret <= -1``."""
    return log1p(ret)


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if positive, otherwise null. Used to guard divisors and weights."""
    value = as_column(value)
    return when(value > 0, value)


def winsorize(
    value: ColumnOrName, lower: Column | float, upper: Column | float
) -> Column:
    """Clip to explicit bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def any_null(columns: Sequence[str]) -> Column:
    """Return true for rows where any of ``columns`` is null."""
    return expr(
        " or ".join(["false", *(f"{quoted(name)} is null" for name in columns)])
    )


def row_null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    null_checks = ", ".join(f"{quoted(name)} is null" for name in columns)
    return expr(f"size(filter(array({null_checks}), missing -> missing))")


def squared_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the squared forecast error."""
    error = as_column(actual) - as_column(forecast)
    return error * error


def skill_score(error: ColumnOrName, benchmark_error: ColumnOrName) -> Column:
    """Return out-of-sample R squared, ``1 - error / benchmark_error``; null if the divisor is 0."""
    return 1 - try_divide(error, benchmark_error)
