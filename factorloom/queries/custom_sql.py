"""DuckDB SQL for the custom pandas function examples."""

from __future__ import annotations

from factorloom.queries.inputs_sql import PANEL, format_each

TRADING_SPELLS = f"""
WITH steps AS (
    SELECT *,
        coalesce(date_diff('month', lag(month_end) OVER history, month_end) > 1, true) AS opens
    FROM ({PANEL}) WINDOW history AS (PARTITION BY company_id ORDER BY month_end)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY company_id ORDER BY month_end) AS spell
    FROM steps
)
SELECT company_id, spell::INTEGER AS spell_no, min(month_end) AS first_month,
    max(month_end) AS last_month, count(*) AS n_months, max(ret) AS best_ret
FROM numbered GROUP BY company_id, spell"""

_DRAWDOWN_TEMPLATE = (
    "CASE WHEN max({0}) OVER history > 0 THEN {0} / max({0}) OVER history - 1 END"
)

DRAWDOWNS = f"""
SELECT company_id, month_end, {format_each(_DRAWDOWN_TEMPLATE + " AS {0}_drawdown", ["price", "market_cap"])}
FROM ({PANEL}) WINDOW history AS (PARTITION BY company_id ORDER BY month_end)"""

LONGEST_LOSING_RUNS = f"""
WITH numbered AS (
    SELECT company_id, ret, count(*) FILTER (ret IS NULL OR ret >= 0)
        OVER (PARTITION BY company_id ORDER BY month_end) AS run
    FROM ({PANEL})
), runs AS (
    SELECT company_id, count(*) FILTER (ret < 0) AS losses FROM numbered GROUP BY company_id, run
)
SELECT company_id, max(losses) AS longest_losing_run FROM runs GROUP BY company_id"""
