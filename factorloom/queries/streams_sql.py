"""DuckDB SQL for the final output tables of the streaming jobs."""

from __future__ import annotations

from factorloom.queries.build_sql import (
    CLEAN_FUNDAMENTALS,
    CLEAN_SECURITIES,
    MARKET_FEATURES,
)
from factorloom.queries.deliveries_sql import LATEST_UPDATES
from factorloom.queries.evaluation_sql import regression_aggregates
from factorloom.queries.explore_sql import TICKER_DIRECTORY
from factorloom.queries.inputs_sql import FACTORS, SECURITY_VALUES, month, number
from factorloom.queries.portfolios_sql import MOMENTUM_SIGNAL

STREAM_CLEAN_SECURITIES = CLEAN_SECURITIES

STREAM_CLEAN_FUNDAMENTALS = CLEAN_FUNDAMENTALS

STREAM_TICKER_HOLDERS = TICKER_DIRECTORY

STREAM_SECURITY_UPDATES = f"""
SELECT security_id, month_end, update_id, received_at, company_id, share_code, raw_price, ret,
    raw_shares, raw_volume, price_factor, share_factor
FROM (SELECT update_id, received_at, {SECURITY_VALUES} FROM ({LATEST_UPDATES}))"""

STREAM_DELIVERY_MONITOR = f"""
WITH messages AS (
    SELECT DISTINCT update_id, make_timestamp(epoch_us(received_at))::DATE AS received_day,
        {month("trade_date")} AS month_end, {number("ret")} AS ret
    FROM security_updates
)
SELECT received_day, count(*) AS n_messages, count(*) - count(month_end) AS n_bad_dates,
    count(*) - count(ret) AS n_no_return,
    count(*) FILTER (date_diff('month', month_end, received_day) >= 2) AS n_old_months
FROM messages GROUP BY received_day"""

STREAM_COMPANY_SIGNALS = f"""
SELECT company_id, month_end, count(*) OVER company AS n_months, cum_log_ret, turnover, momentum
FROM ({MARKET_FEATURES}) JOIN ({MOMENTUM_SIGNAL}) USING (company_id, month_end)
WINDOW company AS (PARTITION BY company_id) QUALIFY month_end = max(month_end) OVER company"""

STREAM_LATEST_FORECAST = f"""
WITH known AS (
    SELECT *, max(month_end) OVER (PARTITION BY series_id) AS latest
    FROM ({FACTORS}) WHERE factor IS NOT NULL
), fitted AS (
    SELECT series_id, latest, arg_max(factor, month_end) AS latest_factor,
        {regression_aggregates("if(month_end < latest, next_ret, NULL)", "factor")}
    FROM known GROUP BY series_id, latest
)
SELECT series_id, latest AS month_end, latest_factor AS factor, n_obs AS n_train,
    if(n_obs >= 119, intercept, NULL) AS intercept, if(n_obs >= 119, slope, NULL) AS slope,
    if(n_obs >= 119, intercept + slope * latest_factor, NULL) AS forecast
FROM fitted"""
