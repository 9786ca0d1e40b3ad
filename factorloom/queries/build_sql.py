"""DuckDB SQL for the cleaning and merging queries."""

from __future__ import annotations

from factorloom.queries.inputs_sql import (
    FILING_LABELS,
    MEASURES,
    PANEL,
    PANEL_VALUES,
    TYPED_FILINGS,
    TYPED_SECURITIES,
    cumulative_log_return,
    day,
    format_each,
)

_FILING_VALUES = FILING_LABELS + MEASURES
_YTD_COLUMNS = (
    """operating_cash_flow financing_cash_flow debt_issued debt_retired dividends capex
    acquisitions""".split()
)
_FLOWS = format_each(
    """CASE WHEN fiscal_year IS NOT NULL AND count({0}) OVER fiscal > 0
        THEN coalesce({0}, 0) - coalesce(lag({0}) OVER in_order, 0) END AS {0}""",
    _YTD_COLUMNS,
)


def _with_market_features(panel_sql: str) -> str:
    rolling_means = format_each(
        "CASE WHEN count({0}) OVER recent = 3 THEN avg({0}) OVER recent END AS {0}_3m",
        ["dollar_volume", "market_cap"],
    )
    return f"""
    SELECT *, dollar_volume_3m / nullif(market_cap_3m, 0) AS turnover FROM (
        SELECT *, CASE WHEN ret > -1 THEN ln(1 + ret) END AS log_ret,
            {cumulative_log_return("ret", "history")} AS cum_log_ret, {rolling_means}
        FROM (SELECT *, price * volume / 1e9 AS dollar_volume FROM ({panel_sql}))
        WINDOW history AS (PARTITION BY company_id ORDER BY month_end),
            recent AS (PARTITION BY company_id ORDER BY month_end ROWS 2 PRECEDING))"""


def _merged(panel_sql: str, quarters_sql: str) -> str:
    renames = format_each(
        "{0} AS {0}_fund", ["security_id", "company_name", "exchange_code"]
    )
    return f"""
    WITH joined AS (
        SELECT * FROM ({panel_sql})
        LEFT JOIN (SELECT * RENAME ({renames}) FROM ({quarters_sql})) USING (company_id, month_end)
    )
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY company_id ORDER BY month_end)
    FROM joined"""


_ADJUSTED = f"""
SELECT *, shares * price / 1e6 AS market_cap FROM (
    SELECT *, coalesce(raw_price < 0, false) AS imputed_price,
        abs(raw_price) / nullif(price_factor, 0) AS price,
        raw_shares * share_factor AS shares, raw_volume * share_factor AS volume
    FROM ({TYPED_SECURITIES}))"""

COMMON_SHARE_MONTHS = f"""
SELECT * FROM ({_ADJUSTED})
WHERE share_code IN (10, 11) AND company_id IS NOT NULL AND month_end IS NOT NULL"""

ADJUST_FOR_SPLITS = f"""
SELECT company_id, month_end, security_id, company_name, ticker, share_class, ret, bid, ask,
    imputed_price, price, shares, volume, market_cap
FROM ({_ADJUSTED})"""

SPLIT_REPEATED_KEYS = f"""
SELECT company_id, month_end, security_id, ret,
    count(ret) OVER same AS n_returns, count(ret) OVER same >= 2 AS needs_collapse
FROM ({COMMON_SHARE_MONTHS}) WINDOW same AS (PARTITION BY company_id, month_end)"""

CLEAN_SECURITIES = f"""
WITH classes AS (
    SELECT company_id, month_end, {format_each("{0}", PANEL_VALUES)},
        count(ret) OVER same AS n_returns,
        coalesce(sum(market_cap) OVER same, 0) AS total_cap,
        sum(CASE WHEN ret IS NOT NULL THEN market_cap END) OVER same AS return_cap,
        sum(ret * market_cap) OVER same AS gain,
        coalesce(sum(volume * price) OVER same, 0) AS traded
    FROM ({COMMON_SHARE_MONTHS}) WINDOW same AS (PARTITION BY company_id, month_end)
), leads AS (
    SELECT * FROM classes WHERE n_returns > 1
    QUALIFY row_number() OVER (PARTITION BY company_id, month_end
        ORDER BY market_cap DESC NULLS LAST, security_id, {format_each("{0}", PANEL_VALUES)}) = 1
), collapsed AS (
    SELECT * FROM classes WHERE n_returns = 1
    UNION ALL
    SELECT * REPLACE (
        total_cap AS market_cap,
        CASE WHEN return_cap > 0 THEN gain / return_cap ELSE ret END AS ret,
        CASE WHEN price > 0 THEN traded / price ELSE volume END AS volume)
    FROM leads
)
SELECT company_id, month_end, {format_each("{0}", PANEL_VALUES)} FROM collapsed WHERE ret IS NOT NULL"""

_CAP_WEIGHTED_MEANS = format_each(
    """CASE WHEN count(*) > 1 AND sum(market_cap) FILTER ({0} IS NOT NULL) > 0
        THEN sum({0} * market_cap) / sum(market_cap) FILTER ({0} IS NOT NULL)
        ELSE first({0} ORDER BY place) END AS {0}""",
    ["volume", "ret"],
)

COLLAPSE_CAP_WEIGHTED = f"""
WITH classes AS (
    SELECT *, CASE WHEN market_cap > 0 THEN market_cap ELSE 0 END AS size,
        row_number() OVER (PARTITION BY company_id, month_end ORDER BY security_id,
            company_name, ticker, price, bid, ask, market_cap, volume, ret) AS place
    FROM ({_ADJUSTED}) WHERE company_id IS NOT NULL AND month_end IS NOT NULL
)
SELECT company_id, month_end,
    {format_each("first({0} ORDER BY size DESC, place) AS {0}",
          ["company_name", "ticker", "price", "bid", "ask"])},
    CASE WHEN count(*) = 1 THEN max(market_cap) ELSE coalesce(sum(market_cap), 0) END AS market_cap,
    {_CAP_WEIGHTED_MEANS}
FROM classes GROUP BY company_id, month_end"""

MARKET_FEATURES = _with_market_features(PANEL)

CLEAN_FUNDAMENTALS = f"""
WITH counted AS (
    SELECT *, {format_each("({0} IS NULL)::INTEGER", _FILING_VALUES, " + ")} AS missing_count
    FROM ({TYPED_FILINGS}) WHERE company_id IS NOT NULL AND month_end IS NOT NULL
), kept AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY company_id, month_end
        ORDER BY missing_count, {format_each("{0}", _FILING_VALUES)}) = 1
)
SELECT * REPLACE ({_FLOWS}) FROM kept
WINDOW fiscal AS (PARTITION BY company_id, fiscal_year),
    in_order AS (PARTITION BY company_id, fiscal_year ORDER BY month_end)"""

FILER_QUARTERLY_FLOWS = f"""
SELECT * REPLACE ({_FLOWS}), fund_price * fund_shares / 1000 AS fund_market_cap
FROM ({TYPED_FILINGS}) WHERE month_end IS NOT NULL
WINDOW fiscal AS (PARTITION BY filer_id, fiscal_year),
    in_order AS (PARTITION BY filer_id, fiscal_year
        ORDER BY month_end, company_id, {format_each("{0}", _FILING_VALUES)})"""

FUNDAMENTAL_FEATURES = f"""
SELECT *, fund_price * fund_shares / 1000 AS fund_market_cap,
    shareholder_equity + deferred_tax - preferred_equity AS book_equity
FROM (
    SELECT * REPLACE (
        coalesce(shareholder_equity, common_equity + preferred_equity, assets - liabilities)
            AS shareholder_equity)
    FROM ({CLEAN_FUNDAMENTALS}))"""

MERGE_MARKET_FUNDAMENTALS = _merged(PANEL, FUNDAMENTAL_FEATURES)

BUILD_MERGED_PANEL = _merged(
    _with_market_features(CLEAN_SECURITIES), FUNDAMENTAL_FEATURES
)

_OVERLAPPING_COLUMNS = ["security_id", "company_name"]

PROTOTYPE_MERGE = f"""
SELECT * FROM (SELECT * RENAME ({format_each("{0} AS {0}_market", _OVERLAPPING_COLUMNS)}) FROM ({ADJUST_FOR_SPLITS}))
LEFT JOIN (SELECT * RENAME ({format_each("{0} AS {0}_fund", _OVERLAPPING_COLUMNS)}) FROM ({FILER_QUARTERLY_FLOWS}))
    USING (company_id, month_end)"""

POINT_IN_TIME_PANEL = f"""
WITH quarters AS (SELECT *, {day("report_date")} AS published_on FROM ({FUNDAMENTAL_FEATURES}))
SELECT p.company_id, p.month_end, q.month_end AS quarter_end, published_on,
    date_diff('month', q.month_end, p.month_end)::INTEGER AS age_months,
    book_equity, sales, net_income, operating_cash_flow
FROM company_months p LEFT JOIN quarters q
    ON q.company_id = p.company_id AND q.month_end <= p.month_end AND published_on <= p.month_end
QUALIFY row_number() OVER (PARTITION BY p.company_id, p.month_end ORDER BY q.month_end DESC) = 1"""
