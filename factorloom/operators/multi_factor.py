"""Multi-factor three-pass regression filter with automatic proxies.

The first proxy is the next market return. Each subsequent proxy is the in-sample residual of
the previous model, so the new factor captures what the earlier ones missed. With ``k`` proxies,
each pass is a regression on ``k`` variables. See Kelly and Pruitt (2015).

Spark builds the predictors and selects the universe from the full panel. The regressions within
a window depend on each other, so each year of targets is fitted in a single task, on a matrix
bounded by the universe size and the window length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    date_add,
    explode,
    lit,
    sequence,
    year,
)

from factorloom.functions.dates import window_bounds
from factorloom.operators.joins import join_monthly_series
from factorloom.operators.skew import fan_out
from factorloom.operators.three_pass import (
    STANDARD_FILTER,
    EstimationSample,
    FilterRules,
)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Regressors are treated as collinear if their correlation matrix determinant is below this value.
_COLLINEARITY_TOLERANCE = 1e-10

_RESULT_SCHEMA = "month_end date, n_factors int, n_months bigint, in_sample_r2 double, forecast double"


def multi_factor_forecasts(
    panel: DataFrame,
    index: DataFrame,
    factors: int = 3,
    rules: FilterRules = STANDARD_FILTER,
) -> DataFrame:
    """Forecast the next market return per target month and ``n_factors`` from 1 to ``factors``.

    ``n_months`` and ``in_sample_r2`` describe the third pass. With one factor, the forecast matches
    the standard filter. It is null if there are too few companies or months to identify the model.
    """
    sample = EstimationSample(panel, rules)
    next_returns = index.select("month_end", "next_ret")

    start, end = window_bounds("target_month", rules.years, rules.gap)
    membership = sample.universe.select(
        year("target_month").alias("year"),
        col("target_month").alias("target"),
        start.alias("start"),
        end.alias("end"),
        col("company_id").alias("member"),
    )
    member_years = membership.groupBy("member").agg(collect_set("year").alias("years"))
    candidate_years = sequence(
        year("month_end"), year(date_add("month_end", rules.days))
    )
    observations = (
        join_monthly_series(sample.histories, next_returns)
        .join(member_years.withColumnRenamed("member", "company_id"), "company_id")
        .withColumn("year", explode(array_intersect(candidate_years, "years")))
        .drop("years")
    )
    fitted = (
        fan_out(membership, ["year"])
        .groupBy("year")
        .cogroup(fan_out(observations, ["year"]).groupBy("year"))
        .applyInPandas(partial(_fit_year, factors), _RESULT_SCHEMA)
    )

    factor_counts = explode(sequence(lit(1), lit(factors)))
    model_grid = sample.targets.toDF("month_end").withColumn("n_factors", factor_counts)
    forecasts = model_grid.join(fitted, ["month_end", "n_factors"], "left").fillna(
        {"n_months": 0}
    )
    return join_monthly_series(forecasts, next_returns)


def _fit_year(factors, choices, rows):
    """Fit each target month in a year. ``rows`` holds the predictors for all training windows."""
    predictors = rows.pivot(index="month_end", columns="company_id", values="predictor")
    next_ret = rows.groupby("month_end")["next_ret"].first()
    results = []
    for (target, start, end), members in choices.groupby(["target", "start", "end"]):
        universe = predictors[np.sort(members["member"])]
        models = _fit_successive_factors(
            training=universe.loc[start:end].to_numpy(),
            current=universe.reindex([target]).to_numpy(),
            outcome=next_ret.loc[start:end].to_numpy()[:, None],
        )
        results += [
            (target, k, *model) for k, model in zip(range(1, factors + 1), models)
        ]
    return pd.DataFrame(results)


def _fit_successive_factors(
    training: np.ndarray, current: np.ndarray, outcome: np.ndarray
) -> Iterator[tuple[int, float, float]]:
    """Yield the month count, in-sample R-squared and forecast, adding one factor per iteration."""
    proxies = outcome
    while True:
        _, loadings = _regress(training, proxies)
        _, factors = _regress(np.vstack([training, current]).T, loadings)
        intercept, slopes = _regress(outcome, factors[:-1])
        forecasts = intercept + factors @ slopes.T
        residuals = outcome - forecasts[:-1]

        valid = ~np.isnan(residuals)
        r2 = (
            1 - residuals[valid].var() / outcome[valid].var() if valid.any() else np.nan
        )
        yield np.isfinite(outcome + factors[:-1]).all(axis=1).sum(), r2, forecasts[
            -1, 0
        ]
        proxies = np.hstack([proxies, residuals])


def _regress(ys: np.ndarray, xs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regress each column of ``ys`` on ``xs`` by OLS, using that column's complete cases.

    Return the intercepts and slopes, which are NaN if a regressor is constant or collinear on
    those rows.
    """
    mask = (~np.isnan(ys.T) & ~np.isnan(xs).any(axis=1))[:, :, None]
    n_obs = np.maximum(mask.sum(axis=1, keepdims=True), 1)
    x = np.where(mask, xs, 0)
    y = np.where(mask, ys.T[:, :, None], 0)
    mean_x = x.sum(axis=1, keepdims=True) / n_obs
    mean_y = y.sum(axis=1, keepdims=True) / n_obs
    centered = np.where(mask, x - mean_x, 0)
    gram = centered.mT @ centered

    varies = x.max(axis=1, where=mask, initial=-np.inf) > x.min(
        axis=1, where=mask, initial=np.inf
    )
    diag_product = np.diagonal(gram, axis1=1, axis2=2).prod(axis=1)
    solvable = varies.all(axis=1) & (
        np.linalg.det(gram) > _COLLINEARITY_TOLERANCE * diag_product
    )

    slopes = np.full((*gram.shape[:2], 1), np.nan)
    slopes[solvable] = np.linalg.solve(
        gram[solvable], (centered.mT @ (y - mean_y))[solvable]
    )
    return (mean_y - mean_x @ slopes)[:, 0, 0], slopes[:, :, 0]
