"""DuckDB SQL for the audit queries."""

from __future__ import annotations

from factorloom.queries.build_sql import (
    BUILD_MERGED_PANEL,
    CLEAN_FUNDAMENTALS,
    CLEAN_SECURITIES,
    COMMON_SHARE_MONTHS,
    MERGE_MARKET_FUNDAMENTALS,
)
from factorloom.queries.explore_sql import TICKER_DIRECTORY
from factorloom.queries.forecasting_sql import PREDICTORS
from factorloom.queries.inputs_sql import (
    INDEX_SERIES,
    PANEL,
    VENDOR_MEASURES,
    day,
    finite_or_null,
    month,
    number,
    whole,
)

COERCION_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (coalesce({column}, '') = '') AS n_missing,
        count({parser(column)}) AS n_read, n_rows - n_missing - n_read AS n_failed
    FROM {table}"""
    for table, column, parser in [
        ("security_months", "trade_date", day),
        ("security_months", "ret", number),
        ("security_months", "retx", number),
        ("security_months", "dlret", number),
        ("security_months", "hsiccd", whole),
        ("security_months", "cusip", whole),
        ("fund_quarters", "datadate", day),
        ("fund_quarters", "cusip", whole),
    ]
)

DUPLICATE_COMPANY_MONTHS = f"""
SELECT company_id, month_end, count(*) AS n_rows, count(DISTINCT security_id) AS n_securities,
    count(ret) AS n_returns
FROM ({COMMON_SHARE_MONTHS}) GROUP BY company_id, month_end HAVING count(*) > 1"""

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{id_column}' AS id_column, count(*) AS n_rows,
        count(*) FILTER (id IS NULL OR dated IS NULL) AS n_keyless,
        count(DISTINCT (id, dated)) FILTER (id IS NOT NULL AND dated IS NOT NULL) AS n_keys,
        n_keys = n_rows AS is_unique
    FROM (SELECT {id_column} AS id, {month_end} AS dated FROM {table})"""
    for table, id_column, month_end in [
        ("security_months", "permno", month("trade_date")),
        ("security_months", "permco", month("trade_date")),
        ("fund_quarters", "gvkey", month("datadate")),
        ("fund_quarters", "lpermco", month("datadate")),
        ("company_months", "company_id", "month_end"),
    ]
)

_FILING_FIELDS = {
    **{name: name for name in ("gvkey", "lpermno", "fyearq", "fqtr", "naics", "exchg")},
    **{name: f"nullif({name}, '')" for name in ("conm", "curcdq", "rdq")},
    **{name: finite_or_null(name) for name in VENDOR_MEASURES},
}

FILING_CONFLICTS = f"""
SELECT * FROM (
    SELECT lpermco AS company_id, {month("datadate")} AS month_end,
        unnest({list(_FILING_FIELDS)}) AS column_name,
        unnest([{", ".join(f"count(DISTINCT {v})" for v in _FILING_FIELDS.values())}]) AS n_values,
        count(*) AS n_rows
    FROM fund_quarters GROUP BY company_id, month_end)
WHERE company_id IS NOT NULL AND month_end IS NOT NULL AND n_values > 1"""

CONTINUITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{history}' AS history, company_id, count(*) AS n_rows, min(month_end) AS first_month,
        max(month_end) AS last_month, max(step)::INTEGER AS max_step,
        count(*) FILTER (step > {max_step}) AS n_gaps, n_gaps = 0 AS is_continuous
    FROM (
        SELECT company_id, month_end, date_diff('month',
            lag(month_end) OVER (PARTITION BY company_id ORDER BY month_end), month_end) AS step
        FROM ({source_sql}))
    GROUP BY company_id"""
    for history, max_step, source_sql in [
        ("securities", 1, CLEAN_SECURITIES),
        ("fundamentals", 3, CLEAN_FUNDAMENTALS),
    ]
)

STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, {n_columns} AS n_columns,
        count(*) * {n_columns} AS n_cells
    FROM ({source_sql})"""
    for stage, n_columns, source_sql in [
        ("security_extract", 22, "FROM security_months"),
        ("common_shares", 22, "FROM security_months WHERE shrcd IN (10, 11)"),
        ("securities", 12, CLEAN_SECURITIES),
        ("fund_extract", 45, "FROM fund_quarters"),
        ("fundamentals", 44, CLEAN_FUNDAMENTALS),
        ("merged", 62, BUILD_MERGED_PANEL),
    ]
)

LOST_QUARTERS = f"""
WITH panel AS ({CLEAN_SECURITIES}), spans AS (
    SELECT company_id, min(month_end) AS first_month, max(month_end) AS last_month
    FROM panel GROUP BY company_id
)
SELECT company_id, month_end,
    CASE WHEN month_end < first_month THEN 'before' WHEN month_end > last_month THEN 'after'
        ELSE 'gap' END AS reason
FROM ({CLEAN_FUNDAMENTALS}) JOIN spans USING (company_id)
ANTI JOIN panel USING (company_id, month_end)"""

RECONCILE_MARKET_CAP = f"""
SELECT company_id, month_end, company_name, ticker, market_cap, fund_market_cap,
    CASE WHEN market_cap > 0 AND fund_market_cap > 0 THEN ln(market_cap / fund_market_cap) END
        AS log_ratio
FROM ({MERGE_MARKET_FUNDAMENTALS})"""

TICKER_CAP_RECONCILIATION = f"""
SELECT company_id, month_end, holder.company_name, holder.ticker,
    market_cap, fund_market_cap, log_ratio
FROM ({TICKER_DIRECTORY}) holder JOIN ({RECONCILE_MARKET_CAP}) USING (company_id)
WHERE holder.ticker IN (SELECT ticker FROM ticker_requests)"""

MISSING_SHARE_SCREEN = f"""
SELECT company_id, count(*) AS n_rows, count(*) - count(predictor) AS n_missing,
    n_missing / n_rows AS missing_share, 10 * n_missing <= 7 * n_rows AS passes
FROM ({PREDICTORS}) GROUP BY company_id"""

AUDIT_INDEX_COVERAGE = f"""
SELECT company_id, month_end, company_name, market_ret,
    if(market_ret IS NULL, 'missing', 'above_one') AS problem
FROM company_months LEFT JOIN ({INDEX_SERIES}) USING (month_end)
WHERE month_end < DATE '2018-06-30' AND (market_ret IS NULL OR market_ret > 1)"""

PANEL_VERSUS_INDEX = f"""
WITH weighted AS (
    SELECT month_end, ret,
        lag(market_cap) OVER (PARTITION BY company_id ORDER BY month_end) AS weight
    FROM ({PANEL})
), rebuilt AS (
    SELECT month_end, count(ret) FILTER (weight > 0) AS n_companies,
        sum(ret * weight) FILTER (weight > 0)
            / sum(weight) FILTER (weight > 0 AND ret IS NOT NULL) AS panel_ret
    FROM weighted GROUP BY month_end
)
SELECT month_end, n_companies, panel_ret, market_ret, panel_ret - market_ret AS difference
FROM rebuilt LEFT JOIN ({INDEX_SERIES}) USING (month_end)"""

LINKED_COMPANY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT lpermco AS company_id, gvkey FROM fund_quarters WHERE lpermco IS NOT NULL
), reach AS (
    SELECT company_id, company_id AS other FROM links
    UNION
    SELECT reach.company_id, far.company_id
    FROM reach JOIN links near ON near.company_id = reach.other JOIN links far USING (gvkey)
), members AS (
    SELECT company_id, min(other) AS group_id FROM reach GROUP BY company_id
), sizes AS (
    SELECT group_id, count(DISTINCT company_id) AS n_companies, count(DISTINCT gvkey) AS n_filers
    FROM members JOIN links USING (company_id) GROUP BY group_id
)
SELECT company_id, group_id, n_companies, n_filers FROM members JOIN sizes USING (group_id)"""
