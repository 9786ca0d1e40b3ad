"""DuckDB SQL that parses the input tables. The other ``*_sql`` modules build on it.

These statements favour readability over speed, and share no code with the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Iterable


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def day(text: str) -> str:
    """Return SQL that parses a string as a date, or NULL if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *\d\d\d\d(/\d\d?/\d\d?|-\d\d?-\d\d?) *')
        AND TRY_CAST(left(trim({text}), 4) AS INTEGER) BETWEEN 1678 AND 2261
        THEN TRY_CAST(replace(trim({text}), '/', '-') AS DATE) END"""


def month(text: str) -> str:
    """Return SQL that parses a date string and converts it to the last day of its month."""
    return f"last_day({day(text)})"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with NULL."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or NULL if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN {finite_or_null(f"TRY_CAST(trim({text}) AS DOUBLE)")} END"""


def whole(text: str) -> str:
    """Return SQL that parses a string as an integer, or NULL if invalid or fractional."""
    return f"CASE WHEN ({number(text)}) % 1 = 0 THEN TRY_CAST({number(text)} AS BIGINT) END"


def cumulative_log_return(ret: str, window: str) -> str:
    """Return SQL for the cumulative sum of log returns over a named window."""
    return f"""CASE WHEN {ret} > -1 AND NOT bool_or({ret} = -1) OVER {window}
        THEN sum(CASE WHEN {ret} > -1 THEN ln(1 + {ret}) END) OVER {window} END"""


VENDOR_SECURITY_COLUMNS = (
    """permno trade_date shrcd exchcd ticker comnam shrcls permco hsiccd
    cusip dlret bidlo askhi prc vol ret bid ask shrout cfacpr cfacshr retx""".split()
)
VENDOR_MEASURES = (
    """atq ceqq seqq pstkrq ltq txditcq dlttq dlcq cheq saleq cogsq xsgaq dpq oibdpq
    oiadpq xintq txpq niq epsfiq epsfxq oancfy fincfy dltisy dltry dvy capxy aqcy cshopq prcraq
    cshoq prccq cshfdq""".split()
)
MEASURES = (
    """assets common_equity shareholder_equity preferred_equity liabilities deferred_tax
    long_term_debt short_term_debt cash sales cogs sga depreciation ebitda ebit interest_expense
    taxes_payable net_income eps_raw eps_adjusted operating_cash_flow financing_cash_flow
    debt_issued debt_retired dividends capex acquisitions shares_repurchased repurchase_price
    fund_shares fund_price diluted_shares""".split()
)
FILING_LABELS = (
    """filer_id security_id fiscal_year fiscal_quarter company_name currency report_date
    naics exchange_code""".split()
)
PANEL_VALUES = (
    """company_name security_id ticker price bid ask exchange_code market_cap ret
    volume""".split()
)

SECURITY_VALUES = f"""
    permno AS security_id, permco AS company_id, {month("trade_date")} AS month_end,
    shrcd AS share_code, exchcd AS exchange_code, nullif(comnam, '') AS company_name,
    nullif(ticker, '') AS ticker, nullif(shrcls, '') AS share_class,
    {finite_or_null("prc")} AS raw_price, {number("ret")} AS ret,
    {finite_or_null("bid")} AS bid, {finite_or_null("ask")} AS ask, shrout AS raw_shares, vol AS raw_volume,
    {finite_or_null("cfacpr")} AS price_factor, {finite_or_null("cfacshr")} AS share_factor"""

TYPED_SECURITIES = f"SELECT {SECURITY_VALUES} FROM security_months"

TYPED_FILINGS = f"""
SELECT lpermco AS company_id, {month("datadate")} AS month_end, gvkey AS filer_id,
    lpermno AS security_id, fyearq AS fiscal_year, fqtr AS fiscal_quarter,
    nullif(conm, '') AS company_name, nullif(curcdq, '') AS currency,
    nullif(rdq, '') AS report_date, naics, exchg AS exchange_code,
    {", ".join(f"{finite_or_null(vendor_col)} AS {alias}" for vendor_col, alias in zip(VENDOR_MEASURES, MEASURES))}
FROM fund_quarters"""

PANEL = f"""
SELECT * REPLACE (
    {format_each(finite_or_null("{0}") + " AS {0}", ["price", "bid", "ask", "market_cap", "ret", "volume"])})
FROM company_months"""

FACTORS = f"""
SELECT series_id, month_end, {finite_or_null("factor")} AS factor, {finite_or_null("next_ret")} AS next_ret
FROM factor_months"""

INDEX_SERIES = rf"""
WITH split AS (
    SELECT line_no, regexp_extract_all(line_text, '[^ \t]+') AS field FROM index_lines
), data AS (
    SELECT line_no, {month("field[1]")} AS month_end, {number("field[2]")} AS market_ret
    FROM split WHERE field[1] <> 'caldt'
), paired AS (
    SELECT *, lead(market_ret) OVER (ORDER BY line_no) AS next_ret FROM data
)
SELECT month_end, market_ret, next_ret FROM paired
WHERE month_end IS NOT NULL AND next_ret IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month_end ORDER BY line_no DESC) = 1"""
