"""Grouped aggregations: first and last values, linear regressions and correlations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, signum, struct, when

from factorloom.functions.aggregates import earliest_value, latest_value
from factorloom.functions.moments import Moments, pair_moments
from factorloom.operators.selection import filter_dates


def get_last_non_null(
    df: DataFrame, by: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order`` and each column's last non-null value per group."""
    agg_exprs = (latest_value(name, order).alias(name) for name in columns)
    return df.groupBy(*by).agg(F.max(order).alias(order), *agg_exprs)


def get_first_non_null(
    df: DataFrame, by: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return the minimum ``order`` and each column's first non-null value per group."""
    agg_exprs = (earliest_value(name, order).alias(name) for name in columns)
    return df.groupBy(*by).agg(F.min(order).alias(order), *agg_exprs)


def get_distinct_dates(df: DataFrame, after: dt.date | None = None) -> DataFrame:
    """Return the distinct ``month_end`` values, strictly later than ``after`` if given."""
    return (
        filter_dates(df, start=after, closed="neither").select("month_end").distinct()
    )


def fit_linear_regressions(
    df: DataFrame, by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``x`` and compute their Pearson correlation per group.

    Only rows where both values are non-null are used; ``n_obs`` is their count. ``intercept`` and
    ``slope`` are null unless ``x`` varies, and ``correlation`` is null unless both vary.
    """
    fit = Moments("_moments")
    return (
        df.groupBy(*by)
        .agg(pair_moments(x, y).alias("_moments"))
        .select(
            *by,
            fit.n.alias("n_obs"),
            fit.intercept.alias("intercept"),
            fit.slope.alias("slope"),
            fit.correlation.alias("correlation"),
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute pairwise-complete correlations, with one row per group and ordered column pair."""
    pairs = {
        f"_pair{i}": pair
        for i, pair in enumerate(combinations_with_replacement(columns, 2))
    }
    cell_aliases = {
        cell: name for name, pair in pairs.items() for cell in (pair, pair[::-1])
    }
    entries = (
        struct(lit(a), lit(b), col(alias).alias("_m"))
        for (a, b), alias in cell_aliases.items()
    )

    fit = Moments("_m")
    # Use the sign on the diagonal: it is exact, whereas the division may have rounding error.
    diagonal = when(col("variable_a") == col("variable_b"), signum(fit.correlation))
    return (
        df.groupBy(*by)
        .agg(*(pair_moments(*pair).alias(name) for name, pair in pairs.items()))
        .select(*by, inline(array(*entries)).alias("variable_a", "variable_b", "_m"))
        .withColumns(
            {"n_obs": fit.n, "correlation": diagonal.otherwise(fit.correlation)}
        )
        .drop("_m")
    )
