"""DuckDB SQL for the three-pass filter queries.

Each estimation window is explicitly expanded into its individual rows.
"""

from __future__ import annotations

from factorloom.queries.build_sql import BUILD_MERGED_PANEL, MARKET_FEATURES
from factorloom.queries.evaluation_sql import (
    forecasts,
    regression_aggregates,
    rolling_scores,
    split_scores,
    timing,
)
from factorloom.queries.inputs_sql import INDEX_SERIES

PREPARE_INDEX_SERIES = INDEX_SERIES

INDEX_GAPS = f"""
WITH series AS ({INDEX_SERIES})
SELECT last_day(unnest(generate_series(min(month_end) + 1, max(month_end), INTERVAL 1 MONTH)))
    AS month_end
FROM series
EXCEPT SELECT month_end FROM series"""


def _predictors(panel_sql: str) -> str:
    return f"""
    SELECT company_id, month_end, company_name, market_cap,
        CASE WHEN count(cum_log_ret) OVER recent = 36 THEN avg(cum_log_ret) OVER recent END
            AS moving_average,
        lag(cum_log_ret) OVER history - moving_average AS predictor
    FROM ({panel_sql}) WHERE month_end < DATE '2018-06-30'
    WINDOW history AS (PARTITION BY company_id ORDER BY month_end),
        recent AS (PARTITION BY company_id ORDER BY month_end ROWS 35 PRECEDING)"""


def _inputs(panel_sql: str) -> str:
    return f"""
    SELECT * FROM ({_predictors(panel_sql)}) LEFT JOIN ({INDEX_SERIES}) USING (month_end)
    WHERE predictor IS NOT NULL"""


def _three_pass_ctes(universe_size: int, panel_sql: str = MARKET_FEATURES) -> str:
    """Return the three-pass filter's CTEs for the given universe size."""
    return f"""
    WITH inputs AS ({_inputs(panel_sql)}), targets AS (
        SELECT DISTINCT month_end AS target_month, next_ret FROM inputs
        WHERE month_end > DATE '1930-01-31'
    ), windows AS (
        SELECT target_month, company_id, month_end, market_cap, predictor, inputs.next_ret,
            date_diff('month', month_end, target_month) >= 2 AS trains
        FROM targets JOIN inputs ON month_end BETWEEN target_month - 1826 AND target_month
    ), universe AS (
        SELECT target_month, company_id,
            (row_number() OVER (PARTITION BY target_month
                ORDER BY arg_max(market_cap, month_end) DESC, company_id))::INTEGER AS size_rank,
            arg_max(market_cap, month_end) AS last_cap, max(month_end) AS cap_month
        FROM windows WHERE market_cap IS NOT NULL GROUP BY target_month, company_id
        QUALIFY size_rank <= {universe_size}
    ), loadings AS (
        SELECT target_month, company_id, n_obs, slope AS loading FROM (
            SELECT target_month, company_id, {regression_aggregates("predictor", "if(trains, next_ret, NULL)")}
            FROM universe JOIN windows USING (target_month, company_id)
            GROUP BY target_month, company_id)
    ), factors AS (
        SELECT target_month, month_end, trains, next_ret, {regression_aggregates("predictor", "loading")}
        FROM (SELECT * EXCLUDE (n_obs) FROM loadings WHERE loading IS NOT NULL)
        JOIN windows USING (target_month, company_id)
        GROUP BY target_month, month_end, trains, next_ret
    ), history AS (
        SELECT t.target_month AS month_end, coalesce(n_obs, 0) AS n_companies, slope AS factor,
            t.next_ret, correlation AS loading_corr
        FROM targets t
        LEFT JOIN factors f ON f.target_month = t.target_month AND f.month_end = t.target_month
    ), training AS (
        SELECT target_month, month_end, n_obs AS n_companies, slope AS factor, next_ret
        FROM factors WHERE trains
    )"""


PREDICTORS = _predictors(MARKET_FEATURES)

FORECAST_INPUTS = _inputs(MARKET_FEATURES)

FORECAST_CALENDAR = f"""{_three_pass_ctes(100)}
SELECT target_month, last_day(target_month - 1826) AS window_start,
    last_day(target_month - INTERVAL 2 MONTH) AS train_end,
    count(*) AS n_window_rows, count(*) FILTER (trains) AS n_train_rows
FROM windows GROUP BY target_month"""

LARGEST_UNIVERSE = f"{_three_pass_ctes(100)} SELECT * FROM universe"

TIME_SERIES_LOADINGS = f"{_three_pass_ctes(1000)} SELECT * FROM loadings"

CROSS_SECTION_FACTORS = f"{_three_pass_ctes(1000)} SELECT * FROM training"

FACTOR_HISTORY = f"{_three_pass_ctes(1000)} SELECT * FROM history"

EXTRACT_TO_FACTOR = (
    f"{_three_pass_ctes(1000, BUILD_MERGED_PANEL)} SELECT * FROM history"
)

THREE_PASS_FORECAST = f"""{_three_pass_ctes(1000)}, lines AS (
    SELECT target_month AS month_end, {regression_aggregates("next_ret", "factor")} FROM training
    GROUP BY target_month
)
SELECT month_end, coalesce(n_obs, 0) AS n_months, intercept, slope, factor,
    intercept + slope * factor AS forecast, next_ret
FROM history LEFT JOIN lines USING (month_end)"""

FACTOR_ON_DATE = f"""{_three_pass_ctes(100)}
SELECT company_id, month_end, company_name, loading, predictor, factor, loading_corr,
    inputs.next_ret
FROM inputs
JOIN (SELECT * RENAME (target_month AS month_end) FROM loadings) USING (company_id, month_end)
JOIN history USING (month_end)
WHERE month_end = DATE '2010-01-31' AND loading IS NOT NULL"""

_HISTORY_BY_SIZE = " UNION ALL ".join(
    f"({_three_pass_ctes(size)} SELECT {size} AS series_id, * FROM history)"
    for size in (100, 500, 1000)
)

FACTOR_UNIVERSE_SWEEP = f"""
WITH sweep AS ({_HISTORY_BY_SIZE})
SELECT series_id AS universe_size, sweep.* EXCLUDE (series_id), expanding_forecast
FROM sweep LEFT JOIN ({forecasts("FROM sweep")}) USING (series_id, month_end)"""

_PANEL_FACTOR_SERIES = (
    f"SELECT 1 AS series_id, month_end, factor, next_ret FROM ({FACTOR_HISTORY})"
)

PANEL_TIMING_STUDY = (
    f"SELECT * EXCLUDE (series_id) FROM ({timing(_PANEL_FACTOR_SERIES)})"
)

FORECAST_STUDY = f"""
WITH series AS ({_PANEL_FACTOR_SERIES})
SELECT month_end, factor, next_ret, score AS split_r2,
    rolling_forecast, expanding_forecast, prior_mean, r2_rolling, r2_expanding
FROM ({rolling_scores("FROM series")})
LEFT JOIN ({split_scores("FROM series")}) USING (series_id, month_end)"""
