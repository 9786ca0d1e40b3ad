"""DuckDB SQL for the portfolio queries."""

from __future__ import annotations

from factorloom.queries.build_sql import (
    BUILD_MERGED_PANEL,
    MARKET_FEATURES,
    MERGE_MARKET_FUNDAMENTALS,
)
from factorloom.queries.inputs_sql import cumulative_log_return, format_each

_SCHEMES = ["count_sort", "cap_sort", "linear"]
_HISTORY_WINDOW = "WINDOW history AS (PARTITION BY company_id ORDER BY month_end)"
_MOMENTUM = "lag(cum_log_ret, 3) OVER history - lag(cum_log_ret, 13) OVER history"

# Discrete quantile templates: weighted by lagged market cap, or equally over main-exchange stocks.
_CAP_WEIGHTED_QUANTILE = (
    "min(signal) FILTER (cap IS NOT NULL AND cap_held >= {0} * cap_total)"
)
_EQUAL_WEIGHTED_QUANTILE = (
    "min(signal) FILTER (listed IS NOT NULL AND count_held >= {0} * count_total)"
)
_BREAKPOINT_QUANTILES = ["0", "0.33", "0.67", "1"]


def _stocks(panel_sql: str, signal_expr: str) -> str:
    return f"""
    SELECT company_id, month_end, company_name, exchange_code, ret,
        lag(market_cap) OVER history AS lagged_cap, {signal_expr} AS signal
    FROM ({panel_sql}) {_HISTORY_WINDOW}"""


def _eligible(stocks_sql: str) -> str:
    """Select eligible stocks in months that have at least 100, with exact cumulative weights."""
    return f"""
    SELECT *, sum(cap) OVER up_to AS cap_held, sum(cap) OVER same_month AS cap_total,
        sum(listed) OVER up_to AS count_held, sum(listed) OVER same_month AS count_total
    FROM (
        SELECT *, CASE WHEN lagged_cap > 0 THEN lagged_cap::DECIMAL(30, 14) END AS cap,
            CASE WHEN exchange_code = 1 THEN 1 END AS listed
        FROM ({stocks_sql}) WHERE signal IS NOT NULL AND lagged_cap IS NOT NULL)
    WINDOW same_month AS (PARTITION BY month_end), up_to AS (PARTITION BY month_end ORDER BY signal)
    QUALIFY count(*) OVER same_month >= 100"""


_MONTHLY_BREAKPOINTS = f"""
SELECT month_end, count(*) AS n_stocks, {_CAP_WEIGHTED_QUANTILE.format(0.5)} AS center,
    {_CAP_WEIGHTED_QUANTILE.format(0.05)} - center AS clip_low, {_CAP_WEIGHTED_QUANTILE.format(0.95)} - center AS clip_high,
    {", ".join(f"{_CAP_WEIGHTED_QUANTILE.format(p)} - center AS cap_b{i}" for i, p in enumerate(_BREAKPOINT_QUANTILES))},
    {", ".join(f"{_EQUAL_WEIGHTED_QUANTILE.format(p)} - center AS count_b{i}" for i, p in enumerate(_BREAKPOINT_QUANTILES))}
FROM eligible GROUP BY month_end"""


def _holdings(stocks_sql: str) -> str:
    raw_weights = format_each(
        """lagged_cap * CASE
            WHEN signal_centered > {0}_b0 AND signal_centered <= {0}_b1 THEN -1
            WHEN signal_centered > {0}_b1 AND signal_centered <= {0}_b2 THEN 0
            WHEN signal_centered > {0}_b2 AND signal_centered <= {0}_b3 THEN 1 END AS {0}_sort""",
        ["count", "cap"],
    )
    normalized_weights = format_each(
        """CASE WHEN {0} = 0 THEN 0
            ELSE {0} / abs(sum({0}) OVER (PARTITION BY month_end, sign({0}))) END AS {0}_weight""",
        _SCHEMES,
    )
    return f"""
    WITH eligible AS ({_eligible(stocks_sql)}), cuts AS ({_MONTHLY_BREAKPOINTS}), staked AS (
        SELECT *, signal - center AS signal_centered,
            least(greatest(signal_centered, clip_low), clip_high) AS signal_clipped,
            {raw_weights}, lagged_cap * signal_clipped AS linear
        FROM eligible JOIN cuts USING (month_end)
    ), weighted AS (
        SELECT company_id, month_end, company_name, lagged_cap, ret,
            signal_centered, signal_clipped, {normalized_weights}
        FROM staked
    )
    SELECT *, {format_each("{0}_weight * ret AS {0}_contribution", _SCHEMES)} FROM weighted"""


def _positions(holdings_sql: str) -> str:
    return f"""
    SELECT company_id, month_end, ret, lagged_cap, unnest({_SCHEMES}) AS scheme,
        unnest([{format_each("{0}_weight", _SCHEMES)}]) AS weight
    FROM ({holdings_sql})"""


def _returns(stocks_sql: str) -> str:
    return f"""
    WITH stocks AS ({stocks_sql}), calendar AS (
        SELECT month_end, unnest({_SCHEMES}) AS scheme FROM (SELECT DISTINCT month_end FROM stocks)
    )
    SELECT month_end, scheme, count(*) FILTER (weight > 0) AS n_long,
        count(*) FILTER (weight < 0) AS n_short, coalesce(sum(weight * ret), 0) AS ret
    FROM calendar LEFT JOIN ({_positions(_holdings("FROM stocks"))}) USING (month_end, scheme)
    GROUP BY month_end, scheme"""


_MOMENTUM_STOCKS = _stocks(MARKET_FEATURES, _MOMENTUM)

MOMENTUM_SIGNAL = f"SELECT * RENAME (signal AS momentum) FROM ({_MOMENTUM_STOCKS})"

MOMENTUM_BREAKPOINTS = (
    f"WITH eligible AS ({_eligible(_MOMENTUM_STOCKS)}) {_MONTHLY_BREAKPOINTS}"
)

MOMENTUM_HOLDINGS = _holdings(_MOMENTUM_STOCKS)

MOMENTUM_RETURNS = _returns(_MOMENTUM_STOCKS)

MOMENTUM_STUDY = f"""
WITH grown AS (
    SELECT month_end, scheme, {cumulative_log_return("ret", "history")} AS growth
    FROM ({MOMENTUM_RETURNS}) WINDOW history AS (PARTITION BY scheme ORDER BY month_end)
)
SELECT month_end, {format_each("max(growth) FILTER (scheme = '{0}') AS {0}", _SCHEMES)}
FROM grown GROUP BY month_end"""

_DECILE_QUANTILES = [f"0.{i}" for i in range(1, 10)]

MOMENTUM_DECILES = f"""
WITH eligible AS ({_eligible(_MOMENTUM_STOCKS)}), cuts AS (
    SELECT month_end, 'cap_sort' AS scheme, unnest([{format_each(_CAP_WEIGHTED_QUANTILE, _DECILE_QUANTILES)}]) AS cut
    FROM eligible GROUP BY month_end
    UNION ALL
    SELECT month_end, 'count_sort', unnest([{format_each(_EQUAL_WEIGHTED_QUANTILE, _DECILE_QUANTILES)}])
    FROM eligible GROUP BY month_end
), assigned AS (
    SELECT month_end, scheme, lagged_cap, ret,
        (1 + count(*) FILTER (cut < signal))::INTEGER AS decile
    FROM eligible JOIN cuts USING (month_end) WHERE cut IS NOT NULL
    GROUP BY month_end, scheme, company_id, lagged_cap, ret
)
SELECT month_end, scheme, decile, count(*) AS n_stocks,
    sum(lagged_cap) / nullif(sum(sum(lagged_cap)) OVER (PARTITION BY month_end, scheme), 0)
        AS cap_share,
    sum(lagged_cap * coalesce(ret, 0)) / nullif(sum(lagged_cap), 0) AS ret
FROM assigned GROUP BY month_end, scheme, decile"""

PORTFOLIO_TRADING = f"""
WITH positions AS ({_positions(MOMENTUM_HOLDINGS)}), carried AS (
    SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM positions
), moves AS (
    SELECT month_end, scheme, coalesce(c.weight, 0) AS was, coalesce(p.weight, 0) AS becomes
    FROM positions p FULL JOIN carried c USING (company_id, month_end, scheme)
)
SELECT month_end, scheme, sum(abs(becomes - was)) AS traded,
    count(*) FILTER (was = 0 AND becomes <> 0) AS n_opened,
    count(*) FILTER (was <> 0 AND becomes = 0) AS n_closed, max(abs(becomes)) AS max_weight
FROM moves WHERE month_end IN (SELECT month_end FROM positions) GROUP BY month_end, scheme"""

EXTRACT_TO_MOMENTUM = _returns(_stocks(BUILD_MERGED_PANEL, _MOMENTUM))

_BOOK_TO_MARKET = """CASE WHEN lag(market_cap) OVER history > 0
    THEN lag(book_equity) OVER history / (1000 * lag(market_cap) OVER history) END"""

VALUE_PORTFOLIO_RETURNS = _returns(_stocks(MERGE_MARKET_FUNDAMENTALS, _BOOK_TO_MARKET))

_ANOMALIES = {
    "momentum": _MOMENTUM,
    "size": "-lag(market_cap) OVER history",
    "reversal": "-lag(ret) OVER history",
    "turnover": "lag(turnover) OVER history",
}

MULTI_SIGNAL_RETURNS = f"WITH features AS ({MARKET_FEATURES})" + " UNION ALL ".join(
    f" SELECT '{name}' AS signal_name, * FROM ({_returns(_stocks('FROM features', signal_expr))})"
    for name, signal_expr in _ANOMALIES.items()
)

MOMENTUM_ATTRIBUTION = f"""
WITH sides AS (
    SELECT month_end, scheme, if(weight > 0, 'long', 'short') AS side, count(*) AS n_stocks,
        coalesce(sum(weight * ret), 0) AS contribution,
        sum(abs(weight) * lagged_cap) / sum(abs(weight)) AS mean_cap,
        first(company_id ORDER BY abs(weight) DESC, company_id) AS top_company_id,
        first(weight ORDER BY abs(weight) DESC, company_id) AS top_weight
    FROM ({_positions(_holdings(_MOMENTUM_STOCKS))}) WHERE weight <> 0 GROUP BY ALL
), growth AS (
    SELECT month_end, scheme, ret, {cumulative_log_return("ret", "so_far")} AS cum_log_ret
    FROM ({MOMENTUM_RETURNS}) WINDOW so_far AS (PARTITION BY scheme ORDER BY month_end)
)
SELECT * FROM sides JOIN growth USING (month_end, scheme)"""
