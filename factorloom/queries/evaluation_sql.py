"""DuckDB SQL for the forecast evaluation queries."""

from __future__ import annotations

from factorloom.queries.inputs_sql import FACTORS, cumulative_log_return, format_each

_SERIES_WINDOW = "PARTITION BY series_id ORDER BY month_end"
_EXPANDING_WINDOW = (
    f"({_SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_ROLLING_40Y_WINDOW = f"""({_SERIES_WINDOW}
    RANGE BETWEEN INTERVAL 14609 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
_PREDICTION = """CASE WHEN count(*) OVER {0} >= 119 AND min(factor) OVER {0} < max(factor) OVER {0}
    THEN regr_intercept(next_ret, factor) OVER {0} + regr_slope(next_ret, factor) OVER {0} * factor
    END"""


def _complete_pairs(series_sql: str) -> str:
    return f"SELECT * FROM ({series_sql}) WHERE factor IS NOT NULL AND next_ret IS NOT NULL"


def regression_aggregates(y: str, x: str) -> str:
    """Return SQL for ``n_obs``, ``intercept``, ``slope`` and ``correlation`` of non-null pairs."""
    x_varies = f"count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1"
    y_varies = f"count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1"
    return f"""count({x} + {y}) AS n_obs,
        CASE WHEN {x_varies} THEN regr_intercept({y}, {x}) END AS intercept,
        CASE WHEN {x_varies} THEN regr_slope({y}, {x}) END AS slope,
        CASE WHEN {x_varies} AND {y_varies} THEN corr({y}, {x}) END AS correlation"""


def forecasts(series_sql: str) -> str:
    """Return SQL adding rolling and expanding forecasts and the prior mean to complete rows."""
    return f"""
    SELECT *, count(*) OVER recent AS n_rolling, count(*) OVER earlier AS n_train,
        {_PREDICTION.format("recent")} AS rolling_forecast,
        {_PREDICTION.format("earlier")} AS expanding_forecast,
        CASE WHEN count(*) OVER earlier >= 120 THEN avg(next_ret) OVER earlier END AS prior_mean
    FROM ({_complete_pairs(series_sql)}) WINDOW earlier AS {_EXPANDING_WINDOW}, recent AS {_ROLLING_40Y_WINDOW}"""


def rolling_scores(series_sql: str) -> str:
    """Return SQL adding 120-row rolling MSE and out-of-sample R-squared to :func:`forecasts`."""
    mse_template = "CASE WHEN count({0}) OVER ten = 120 THEN avg((next_ret - {0}) ^ 2) OVER ten END"
    return f"""
    SELECT *, {format_each("1 - mse_{0} / nullif(mse_mean, 0) AS r2_{0}", ["rolling", "expanding"])}
    FROM (
        SELECT *, {mse_template.format("rolling_forecast")} AS mse_rolling,
            {mse_template.format("expanding_forecast")} AS mse_expanding,
            {mse_template.format("prior_mean")} AS mse_mean
        FROM ({forecasts(series_sql)}) WINDOW ten AS ({_SERIES_WINDOW} ROWS 119 PRECEDING))"""


def split_scores(series_sql: str) -> str:
    """Return SQL for out-of-sample R-squared per eligible split date, from per-row test errors."""
    return f"""
    WITH pairs AS ({_complete_pairs(series_sql)}), fits AS (
        SELECT series_id, month_end, avg(next_ret) OVER earlier AS mean,
            regr_intercept(next_ret, factor) OVER earlier AS intercept,
            regr_slope(next_ret, factor) OVER earlier AS slope
        FROM pairs WINDOW earlier AS {_EXPANDING_WINDOW}
        QUALIFY count(*) OVER earlier >= 120 AND min(factor) OVER earlier < max(factor) OVER earlier
    )
    SELECT f.series_id, f.month_end,
        1 - sum((next_ret - intercept - slope * factor) ^ 2)
            / nullif(sum((next_ret - mean) ^ 2), 0) AS score
    FROM fits f JOIN pairs p ON p.series_id = f.series_id AND p.month_end >= f.month_end
    GROUP BY f.series_id, f.month_end HAVING count(*) >= 120"""


def _positions(series_sql: str) -> str:
    return f"""
    SELECT series_id, month_end, next_ret, prior_mean / 0.04 AS risk_aversion,
        CASE WHEN expanding_forecast IS NOT NULL AND prior_mean <> 0
            THEN least(greatest(expanding_forecast / prior_mean, 0), 2) END AS position
    FROM ({forecasts(series_sql)})"""


def timing(series_sql: str) -> str:
    """Return SQL for timing positions and cumulative log returns rebased to January 1970."""
    baseline = (
        "max({0}) FILTER (month_end = DATE '1970-01-31') OVER (PARTITION BY series_id)"
    )
    rebased_exprs = format_each(
        "{0} - " + baseline + " AS {0}_cum", ["strategy", "hold"]
    )
    return f"""
    WITH grown AS (
        SELECT *, {cumulative_log_return("(position * next_ret)", "history")} AS strategy,
            {cumulative_log_return("next_ret", "history")} AS hold
        FROM ({_positions(series_sql)}) WINDOW history AS ({_SERIES_WINDOW})
    )
    SELECT *, strategy_cum - hold_cum AS excess_cum
    FROM (SELECT series_id, month_end, position, {rebased_exprs} FROM grown)"""


PREDICTIVE_REGRESSION = f"""
SELECT * EXCLUDE (correlation), correlation ^ 2 AS r2
FROM (SELECT series_id, {regression_aggregates("next_ret", "factor")} FROM ({FACTORS}) GROUP BY series_id)"""

_THROUGH_2010 = f"SELECT * FROM ({FACTORS}) WHERE month_end <= DATE '2010-12-31'"

SPLIT_DATE_R2 = f"""
SELECT series_id, month_end, whole.score AS r2_full, early.score AS r2_through_2010
FROM ({_complete_pairs(FACTORS)})
LEFT JOIN ({split_scores(FACTORS)}) whole USING (series_id, month_end)
LEFT JOIN ({split_scores(_THROUGH_2010)}) early USING (series_id, month_end)"""

ROLLING_FORECAST = f"""
SELECT series_id, month_end, n_rolling AS n_train, rolling_forecast FROM ({forecasts(FACTORS)})"""

EXPANDING_FORECAST = f"""
SELECT series_id, month_end, n_train, expanding_forecast, prior_mean FROM ({forecasts(FACTORS)})"""

_VARIABLES = ["rolling_forecast", "expanding_forecast", "prior_mean", "next_ret"]

FORECAST_CORRELATIONS = f"""
WITH stacked AS (
    SELECT series_id, month_end, unnest({_VARIABLES}) AS name,
        unnest([{format_each("{0}", _VARIABLES)}]) AS value
    FROM ({forecasts(FACTORS)})
)
SELECT * EXCLUDE (intercept, slope) FROM (
    SELECT series_id, a.name AS variable_a, b.name AS variable_b, {regression_aggregates("a.value", "b.value")}
    FROM stacked a JOIN stacked b USING (series_id, month_end)
    GROUP BY series_id, a.name, b.name)"""

ROLLING_OOS_R2 = f"""
SELECT series_id, month_end, mse_rolling, mse_expanding, mse_mean, r2_rolling, r2_expanding
FROM ({rolling_scores(FACTORS)})"""

FORECAST_DECAY_BY_DECADE = f"""
WITH scores AS (
    SELECT series_id, (year(month_end) // 10 * 10)::INTEGER AS decade, count(*) AS n_months,
        1 - sum((next_ret - expanding_forecast) ^ 2)
            / nullif(sum((next_ret - prior_mean) ^ 2), 0) AS oos_r2
    FROM ({forecasts(FACTORS)}) WHERE expanding_forecast IS NOT NULL AND prior_mean IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY decade ORDER BY oos_r2 DESC NULLS LAST, series_id))
    ::INTEGER AS skill_rank
FROM scores"""

TIMING_POSITIONS = _positions(FACTORS)

TIMING_STUDY = timing(FACTORS)
