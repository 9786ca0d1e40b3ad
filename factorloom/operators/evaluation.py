"""Out-of-sample forecasting, forecast evaluation and market timing for factor series.

A series has one row per month with ``factor``, known at ``month_end``, and ``next_ret``, the return
to forecast. The ``with_*`` operators expect the output of :func:`filter_complete_pairs` and share
one shuffle when chained, so a single job can evaluate any number of series. Forecasts never use
the current month's ``next_ret``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, try_divide, when

from factorloom.buckets import buckets_needed, repartition_by_keys
from factorloom.functions.dates import window_days
from factorloom.functions.moments import Moments, pair_moments
from factorloom.functions.numeric import (
    positive_or_null,
    skill_score,
    squared_error,
    winsorize,
)
from factorloom.functions.series import SERIES, Timeline
from factorloom.operators.skew import SkewAwareGrouping
from factorloom.operators.summaries import correlation_matrix, fit_linear_regressions
from factorloom.operators.windows import with_trailing_moments
from factorloom.session import materialize

MIN_OBS = 120
ROLLING_MONTHS = 480
TIMING_ANCHOR = dt.date(1970, 1, 31)

# Number of values a task sorts per row: two copies of the row, each with two sets of moments.
_SORTED_WIDTH = 48

# Maps the suffix used in score column names to the forecast column.
_FORECASTS = {
    "rolling": "rolling_forecast",
    "expanding": "expanding_forecast",
    "mean": "prior_mean",
}


def filter_complete_pairs(series: DataFrame, timeline: Timeline = SERIES) -> DataFrame:
    """Drop rows missing ``factor`` or ``next_ret``, and repartition by series.

    Counts the rows first, so that more series increase the bucket count rather than bucket size.
    """
    pairs = series.dropna(subset=["factor", "next_ret"])
    return repartition_by_keys(
        pairs, timeline.by, buckets_needed(series, _SORTED_WIDTH)
    )


def predictive_regression(series: DataFrame, timeline: Timeline = SERIES) -> DataFrame:
    """Fit an in-sample regression of ``next_ret`` on ``factor`` per series, with its R squared."""
    regressions = fit_linear_regressions(series, timeline.by, "factor", "next_ret")
    return regressions.withColumn("r2", col("correlation") ** 2).drop("correlation")


def with_expanding_forecast(
    pairs: DataFrame, min_obs: int = MIN_OBS, timeline: Timeline = SERIES
) -> DataFrame:
    """Add ``expanding_forecast`` and its benchmark ``prior_mean``, from ``n_train`` earlier rows.

    The current row counts toward ``min_obs`` for the forecast but not for the mean, so the mean
    starts one row later.
    """
    train = Moments("_past")
    return (
        pairs.withColumn("_past", pair_moments("factor", "next_ret", timeline.earlier))
        .withColumns(
            {
                "n_train": train.n,
                "expanding_forecast": when(
                    train.n + 1 >= min_obs, train.predict("factor")
                ),
                "prior_mean": when(train.n >= min_obs, train.mean_y),
            }
        )
        .drop("_past")
    )


def with_rolling_forecast(
    pairs: DataFrame,
    months: int = ROLLING_MONTHS,
    min_obs: int = MIN_OBS,
    timeline: Timeline = SERIES,
) -> DataFrame:
    """Add ``rolling_forecast``, fitted on the ``n_rolling`` rows in a trailing window.

    The window spans ``months`` months of average length. The current row counts toward ``min_obs``.
    """
    train = Moments("_past")
    forecast = when(train.n + 1 >= min_obs, train.predict("factor"))
    return (
        with_trailing_moments(
            pairs, "factor", "next_ret", "_past", timeline, window_days(months)
        )
        .withColumns({"n_rolling": train.n, "rolling_forecast": forecast})
        .drop("_past")
    )


def with_forecasts(
    pairs: DataFrame,
    months: int = ROLLING_MONTHS,
    min_obs: int = MIN_OBS,
    timeline: Timeline = SERIES,
) -> DataFrame:
    """Add the rolling forecast, the expanding forecast and the prior mean."""
    rolling = with_rolling_forecast(pairs, months, min_obs, timeline)
    return with_expanding_forecast(rolling, min_obs, timeline)


def with_split_r2(
    pairs: DataFrame,
    sample_end_dates: Mapping[str, dt.date | None],
    min_obs: int = MIN_OBS,
    timeline: Timeline = SERIES,
) -> DataFrame:
    """Add the out-of-sample R squared for a train/test split at each row.

    Each split trains on the earlier rows and tests on the current and later ones.
    ``sample_end_dates`` maps each score column to the last date of its sample, or to None for no
    cutoff. A score is null unless both sets have at least ``min_obs`` rows. The test error is
    derived from the test set's moments, so all splits take one pass in each direction.
    """
    train = Moments("_train")
    model_params = {
        "_mean": when(train.n >= min_obs, train.mean_y),
        "_intercept": train.intercept,
        "_slope": train.slope,
    }
    test_moments, scores = {}, []
    for name, end in sample_end_dates.items():
        factor = (
            "factor" if end is None else when(col(timeline.order) <= end, col("factor"))
        )
        test_moments[f"_test_{name}"] = pair_moments(
            factor, "next_ret", timeline.from_now
        )
        test = Moments(f"_test_{name}")
        score = skill_score(
            test.mean_squared_error(col("_intercept"), col("_slope")),
            positive_or_null(test.mean_squared_error(col("_mean"))),
        )
        scores.append(when(test.n >= min_obs, score).alias(name))
    return (
        pairs.withColumn("_train", pair_moments("factor", "next_ret", timeline.earlier))
        .withColumns(model_params)
        .withColumns(test_moments)
        .select(*pairs.columns, *scores)
    )


def with_rolling_r2(
    forecasts: DataFrame, window_size: int = MIN_OBS, timeline: Timeline = SERIES
) -> DataFrame:
    """Add each forecast's mean squared error and skill score over the last ``window_size`` rows."""
    errors = {
        f"mse_{kind}": squared_error("next_ret", name)
        for kind, name in _FORECASTS.items()
    }
    scores = {
        f"r2_{k}": skill_score(f"mse_{k}", "mse_mean") for k in ("rolling", "expanding")
    }
    return (
        forecasts.withColumns(errors)
        .withColumns(
            {name: timeline.rolling_mean(name, window_size) for name in errors}
        )
        .withColumns(scores)
    )


def forecast_correlations(
    forecasts: DataFrame, timeline: Timeline = SERIES
) -> DataFrame:
    """Compute the correlation matrix of the three forecasts and ``next_ret`` for each series."""
    return correlation_matrix(
        forecasts, [*_FORECASTS.values(), "next_ret"], timeline.by
    )


def skill_by_decade(forecasts: DataFrame, timeline: Timeline = SERIES) -> DataFrame:
    """Compute each series' out-of-sample R squared per decade and its rank within that decade."""
    errors = (
        F.sum(squared_error("next_ret", f))
        for f in ("expanding_forecast", "prior_mean")
    )
    year = F.year(timeline.order)
    scores = materialize(
        forecasts.dropna(subset=["expanding_forecast", "prior_mean"])
        .groupBy(*timeline.by, (year - year % 10).alias("decade"))
        .agg(count("*").alias("n_months"), skill_score(*errors).alias("oos_r2"))
    )
    rank_order = [desc_nulls_last("oos_r2"), *timeline.by]
    ranked = SkewAwareGrouping.measure(scores, ["decade"]).with_row_number(
        scores, rank_order, "skill_rank"
    )
    return ranked.withColumn("skill_rank", col("skill_rank").cast("int"))


def with_timing_position(
    forecasts: DataFrame,
    variance: float = 0.04,
    bounds: tuple[float, float] = (0.0, 2.0),
) -> DataFrame:
    """Add the market-timing ``position``, scaled to 1 when the forecast equals the prior mean.

    The implied ``risk_aversion`` is the prior mean divided by the variance. The variance cancels
    out, so the position is the forecast divided by the prior mean, clipped to ``bounds``.
    """
    return forecasts.withColumns(
        {
            "risk_aversion": col("prior_mean") / variance,
            "position": winsorize(
                try_divide("expanding_forecast", "prior_mean"), *bounds
            ),
        }
    )


def with_timing_performance(
    positions: DataFrame, anchor: dt.date = TIMING_ANCHOR, timeline: Timeline = SERIES
) -> DataFrame:
    """Add cumulative log returns since ``anchor`` for the timing and buy-and-hold strategies.

    Assumes no transaction costs and a zero return on cash.
    """
    returns = {
        "strategy_cum": col("position") * col("next_ret"),
        "hold_cum": "next_ret",
    }
    return (
        positions.withColumns(
            {n: timeline.cumulative_log_return(r) for n, r in returns.items()}
        )
        .withColumns({name: timeline.rebase(name, anchor) for name in returns})
        .withColumn("excess_cum", col("strategy_cum") - col("hold_cum"))
    )
