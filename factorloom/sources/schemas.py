"""Input table schemas and mappings from vendor column names to canonical names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()

# Monthly security extract fields in file order: vendor name, type, canonical name (None if unused).
_SECURITY_FIELDS = (
    ("permno", _LONG, "security_id"),
    ("trade_date", _TEXT, "month_end"),
    ("shrcd", _LONG, "share_code"),
    ("exchcd", _LONG, "exchange_code"),
    ("ticker", _TEXT, "ticker"),
    ("comnam", _TEXT, "company_name"),
    ("shrcls", _TEXT, "share_class"),
    ("permco", _LONG, "company_id"),
    ("hsiccd", _TEXT, None),
    ("cusip", _TEXT, None),
    ("dlret", _TEXT, None),
    ("bidlo", _DOUBLE, None),
    ("askhi", _DOUBLE, None),
    ("prc", _DOUBLE, "raw_price"),
    ("vol", _LONG, "raw_volume"),
    ("ret", _TEXT, "ret"),
    ("bid", _DOUBLE, "bid"),
    ("ask", _DOUBLE, "ask"),
    ("shrout", _LONG, "raw_shares"),
    ("cfacpr", _DOUBLE, "price_factor"),
    ("cfacshr", _DOUBLE, "share_factor"),
    ("retx", _TEXT, None),
)

# Quarterly fundamentals extract fields: vendor name, type, canonical name (None if unused).
_FILING_FIELDS = (
    ("lpermco", _LONG, "company_id"),
    ("datadate", _TEXT, "month_end"),
    ("gvkey", _LONG, "filer_id"),
    ("lpermno", _LONG, "security_id"),
    ("fyearq", _LONG, "fiscal_year"),
    ("fqtr", _LONG, "fiscal_quarter"),
    ("conm", _TEXT, "company_name"),
    ("curcdq", _TEXT, "currency"),
    ("rdq", _TEXT, "report_date"),
    ("naics", _LONG, "naics"),
    ("exchg", _LONG, "exchange_code"),
    ("atq", _DOUBLE, "assets"),
    ("ceqq", _DOUBLE, "common_equity"),
    ("seqq", _DOUBLE, "shareholder_equity"),
    ("pstkrq", _DOUBLE, "preferred_equity"),
    ("ltq", _DOUBLE, "liabilities"),
    ("txditcq", _DOUBLE, "deferred_tax"),
    ("dlttq", _DOUBLE, "long_term_debt"),
    ("dlcq", _DOUBLE, "short_term_debt"),
    ("cheq", _DOUBLE, "cash"),
    ("saleq", _DOUBLE, "sales"),
    ("cogsq", _DOUBLE, "cogs"),
    ("xsgaq", _DOUBLE, "sga"),
    ("dpq", _DOUBLE, "depreciation"),
    ("oibdpq", _DOUBLE, "ebitda"),
    ("oiadpq", _DOUBLE, "ebit"),
    ("xintq", _DOUBLE, "interest_expense"),
    ("txpq", _DOUBLE, "taxes_payable"),
    ("niq", _DOUBLE, "net_income"),
    ("epsfiq", _DOUBLE, "eps_raw"),
    ("epsfxq", _DOUBLE, "eps_adjusted"),
    ("oancfy", _DOUBLE, "operating_cash_flow"),
    ("fincfy", _DOUBLE, "financing_cash_flow"),
    ("dltisy", _DOUBLE, "debt_issued"),
    ("dltry", _DOUBLE, "debt_retired"),
    ("dvy", _DOUBLE, "dividends"),
    ("capxy", _DOUBLE, "capex"),
    ("aqcy", _DOUBLE, "acquisitions"),
    ("cshopq", _DOUBLE, "shares_repurchased"),
    ("prcraq", _DOUBLE, "repurchase_price"),
    ("cshoq", _DOUBLE, "fund_shares"),
    ("prccq", _DOUBLE, "fund_price"),
    ("cshfdq", _DOUBLE, "diluted_shares"),
    ("cusip", _TEXT, None),
    ("cik", _LONG, None),
)


def _build_schema(fields: Iterable[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


SECURITY_COLUMN_MAPPING = {vendor: name for vendor, _, name in _SECURITY_FIELDS if name}
FILING_COLUMN_MAPPING = {vendor: name for vendor, _, name in _FILING_FIELDS if name}

# File headers use the vendor column names in uppercase, except for the trade date.
HEADER_ALIASES = {"date": "trade_date"}
SECURITY_HEADER = tuple(
    "date" if vendor == "trade_date" else vendor.upper()
    for vendor, _, _ in _SECURITY_FIELDS
)

SECURITY_MONTHS = _build_schema(field[:2] for field in _SECURITY_FIELDS)
FUND_QUARTERS = _build_schema(field[:2] for field in _FILING_FIELDS)
SECURITY_UPDATES = StructType(
    [
        *_build_schema([("update_id", _LONG), ("received_at", TimestampType())]),
        *SECURITY_MONTHS,
    ]
)
SECURITY_LINES = _build_schema(
    [("line_id", _LONG), ("file_name", _TEXT), ("line_text", _TEXT)]
)
COMPANY_MONTHS = _build_schema(
    [
        ("company_id", _LONG),
        ("month_end", _DATE),
        ("company_name", _TEXT),
        ("security_id", _LONG),
        ("ticker", _TEXT),
        ("price", _DOUBLE),
        ("bid", _DOUBLE),
        ("ask", _DOUBLE),
        ("exchange_code", _LONG),
        ("market_cap", _DOUBLE),
        ("ret", _DOUBLE),
        ("volume", _DOUBLE),
    ]
)
INDEX_LINES = _build_schema([("line_no", _LONG), ("line_text", _TEXT)])
INDEX_FILE = _build_schema([("caldt", _TEXT), ("vwretd", _DOUBLE)])
FACTOR_MONTHS = _build_schema(
    [
        ("series_id", _LONG),
        ("month_end", _DATE),
        ("factor", _DOUBLE),
        ("next_ret", _DOUBLE),
    ]
)
TICKER_REQUESTS = _build_schema([("request_id", _LONG), ("ticker", _TEXT)])

TABLES = {
    "security_months": SECURITY_MONTHS,
    "security_updates": SECURITY_UPDATES,
    "security_lines": SECURITY_LINES,
    "fund_quarters": FUND_QUARTERS,
    "company_months": COMPANY_MONTHS,
    "index_lines": INDEX_LINES,
    "factor_months": FACTOR_MONTHS,
    "ticker_requests": TICKER_REQUESTS,
}

PANEL_KEY = ("company_id", "month_end")

# Vendor codes for common stock and for the exchange used to compute breakpoints.
COMMON_SHARE_CODES = (10, 11)
MAIN_EXCHANGE = 1


def get_columns_of_type(schema: StructType, dtype: type[DataType]) -> list[str]:
    """Return the names of the columns in ``schema`` with the given data type."""
    return [field.name for field in schema if isinstance(field.dataType, dtype)]
