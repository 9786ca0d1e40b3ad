"""DuckDB SQL for the exploration queries."""

from __future__ import annotations

from factorloom.queries.build_sql import BUILD_MERGED_PANEL, MARKET_FEATURES
from factorloom.queries.inputs_sql import PANEL, PANEL_VALUES, format_each

_PERCENTILES = ["05", "10", "25", "50", "75", "90", "95", "99", "100"]

LARGEST_COMPANIES = f"""
SELECT (row_number() OVER (ORDER BY market_cap DESC NULLS LAST, company_id))::INTEGER AS size_rank,
    company_id, company_name, market_cap
FROM ({PANEL}) WHERE month_end = DATE '2018-01-31' QUALIFY size_rank <= 5"""

STORE_AND_SLICE_PANEL = f"""
SELECT 'month' AS slice_name, * FROM company_months WHERE month_end = DATE '2018-01-31'
UNION ALL
SELECT 'company', * FROM company_months
WHERE company_id IN (SELECT company_id FROM ({LARGEST_COMPANIES}) WHERE size_rank = 1)"""

PANEL_HEAD_TAIL = f"""
WITH panel AS ({PANEL}), ends AS (
    (SELECT 'head' AS side, * FROM panel ORDER BY month_end, company_id LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM panel ORDER BY month_end DESC, company_id DESC LIMIT 5)
)
SELECT side,
    (row_number() OVER (PARTITION BY side ORDER BY month_end, company_id))::INTEGER AS row_no,
    * EXCLUDE (side)
FROM ends"""

BEST_MONTH_PER_COMPANY = f"""
SELECT * FROM ({PANEL})
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY ret DESC NULLS LAST, month_end) = 1"""

_RANKED_TICKER_HOLDERS = f"""
SELECT ticker, company_id, max(month_end) AS last_month,
    (row_number() OVER (PARTITION BY ticker ORDER BY max(month_end) DESC, company_id))::INTEGER
        AS recency_rank,
    {format_each("last({0} ORDER BY month_end) FILTER ({0} IS NOT NULL) AS {0}",
          [name for name in PANEL_VALUES if name != "ticker"])}
FROM ({PANEL}) WHERE ticker IS NOT NULL GROUP BY ticker, company_id"""

TICKER_DIRECTORY = f"""
SELECT ticker, company_id, company_name, last_month FROM ({_RANKED_TICKER_HOLDERS}) WHERE recency_rank = 1"""

TICKER_CANDIDATES = f"""
SELECT * FROM ({_RANKED_TICKER_HOLDERS}) WHERE ticker IN (SELECT ticker FROM ticker_requests)"""

RESOLVE_TICKERS = f"""
SELECT request_id, ticker, company_id, company_name, last_month
FROM ticker_requests LEFT JOIN ({TICKER_DIRECTORY}) USING (ticker)"""

TICKER_FIRST_VALUES = f"""
SELECT ticker, company_id, min(month_end) AS first_month,
    {format_each("first({0} ORDER BY month_end) FILTER ({0} IS NOT NULL) AS {0}",
          ["company_name", "price", "bid", "ask", "market_cap", "ret", "volume"])}
FROM ({PANEL}) WHERE ticker IS NOT NULL GROUP BY ticker, company_id"""

TICKER_HISTORY = f"""
SELECT holder.ticker, company_id, month_end, holder.company_name,
    price, volume, market_cap, cum_log_ret, turnover
FROM ({TICKER_DIRECTORY}) holder JOIN ({MARKET_FEATURES}) USING (company_id)
WHERE holder.ticker IN (SELECT ticker FROM ticker_requests)"""

_JANUARY_CAPS = f"""
SELECT month_end, exchange_code, market_cap FROM ({PANEL})
WHERE month(month_end) = 1 AND market_cap IS NOT NULL"""

SIZE_QUANTILES = f"""
SELECT month_end, count(*) AS n_companies,
    {format_each("quantile_cont(market_cap, {0} / 100) AS p{0}", _PERCENTILES)}
FROM ({_JANUARY_CAPS}) WHERE exchange_code = 1 GROUP BY month_end"""

SIZE_QUANTILES_WEIGHTED = f"""
WITH running AS (
    SELECT month_end, market_cap,
        sum(market_cap::DECIMAL(30, 12)) OVER (PARTITION BY month_end ORDER BY market_cap) AS held,
        sum(market_cap::DECIMAL(30, 12)) OVER (PARTITION BY month_end) AS total
    FROM ({_JANUARY_CAPS}) WHERE exchange_code = 1 AND market_cap > 0
)
SELECT month_end, count(*) AS n_companies,
    {format_each("min(market_cap) FILTER (100 * held >= {0} * total) AS p{0}", _PERCENTILES)}
FROM running GROUP BY month_end"""

SMALL_FIRM_CAP_SHARE = f"""
WITH cuts AS (
    SELECT month_end, unnest([{format_each("{0}", _PERCENTILES)}]) AS percent,
        unnest([{format_each("p{0}", _PERCENTILES)}]) AS breakpoint
    FROM ({SIZE_QUANTILES})
), compared AS (
    SELECT *, market_cap::DECIMAL(30, 10) <= breakpoint::DECIMAL(30, 10) AS small
    FROM cuts JOIN ({_JANUARY_CAPS}) USING (month_end)
)
SELECT month_end, percent, breakpoint, count(*) FILTER (small) AS n_small,
    count(*) FILTER (small) / count(*) AS count_share,
    sum(market_cap) FILTER (small) / nullif(sum(market_cap), 0) AS cap_share
FROM compared GROUP BY month_end, percent, breakpoint"""

POOLED_WEIGHTED_QUANTILES = f"""
WITH running AS (
    SELECT ret, count(*) OVER (ORDER BY ret) AS place, count(*) OVER () AS n,
        sum(market_cap::DECIMAL(30, 12)) OVER (ORDER BY ret) AS held,
        sum(market_cap::DECIMAL(30, 12)) OVER () AS total
    FROM ({PANEL}) WHERE ret IS NOT NULL AND market_cap > 0
)
SELECT percent,
    (SELECT min(ret) FROM running WHERE 100 * held >= percent * total) AS by_cap,
    (SELECT min(ret) FROM running WHERE 100 * place >= percent * n) AS by_count
FROM (SELECT unnest([0, {format_each("{0}", _PERCENTILES)}]) AS percent)"""

EXPLORE_BUILT_PANEL = f"""
WITH built AS MATERIALIZED ({BUILD_MERGED_PANEL}), holders AS (
    SELECT ticker, company_id, arg_max(company_name, month_end) AS company_name
    FROM built WHERE ticker IS NOT NULL GROUP BY ticker, company_id
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY max(month_end) DESC, company_id) = 1
)
SELECT holders.ticker, company_id, built.month_end, holders.company_name, cum_log_ret, turnover,
    market_cap, fund_market_cap,
    CASE WHEN market_cap > 0 AND fund_market_cap > 0
        THEN ln(market_cap / fund_market_cap) END AS log_ratio,
    plain.p50 AS median_cap, weighted.p50 AS weighted_median_cap
FROM holders JOIN built USING (company_id)
LEFT JOIN ({SIZE_QUANTILES.replace("company_months", "built")}) plain
    ON year(plain.month_end) = year(built.month_end)
LEFT JOIN ({SIZE_QUANTILES_WEIGHTED.replace("company_months", "built")}) weighted
    ON year(weighted.month_end) = year(built.month_end)"""
