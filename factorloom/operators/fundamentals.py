"""Clean raw quarterly filings into one row per company and quarter, and add derived measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    log,
    when,
)
from pyspark.sql.types import DoubleType

from factorloom.buckets import copartition_tables
from factorloom.functions.dates import month_number
from factorloom.functions.parsing import to_day
from factorloom.functions.series import COMPANY
from factorloom.operators.joins import as_of_join
from factorloom.operators.ranking import dedupe_least_missing
from factorloom.operators.reshape import union_labelled
from factorloom.operators.selection import coerce_types, rename_select
from factorloom.operators.skew import SkewAwareGrouping, combine_by_key
from factorloom.operators.windows import ytd_to_periodic
from factorloom.sources.schemas import (
    FILING_COLUMN_MAPPING,
    FUND_QUARTERS,
    PANEL_KEY,
    get_columns_of_type,
)

# Cash flow columns that filings report as fiscal year-to-date totals.
YEAR_TO_DATE = (
    "operating_cash_flow",
    "financing_cash_flow",
    "debt_issued",
    "debt_retired",
    "dividends",
    "capex",
    "acquisitions",
)

# Filings report share counts and amounts in millions, while market caps are in billions.
MILLIONS_PER_BILLION = 1000


def parse_filings(extract: DataFrame) -> DataFrame:
    """Cast vendor columns and rename them to the library's names; ``report_date`` stays text."""
    typed = coerce_types(
        extract,
        dates=["datadate"],
        floats=get_columns_of_type(FUND_QUARTERS, DoubleType),
        texts=["conm", "curcdq", "rdq"],
    )
    return rename_select(typed, FILING_COLUMN_MAPPING)


def parse_linked_filings(extract: DataFrame) -> DataFrame:
    """Parse filings and drop those with a null company or month."""
    return parse_filings(extract).dropna(subset=PANEL_KEY)


def best_filings(filings: DataFrame, **extras: Column) -> DataFrame:
    """Keep the most complete filing per company and quarter; cash flows remain year-to-date."""
    return dedupe_least_missing(filings, PANEL_KEY, **extras)


def company_quarterly_flows(filings: DataFrame) -> DataFrame:
    """Convert :func:`best_filings` cash flows to quarterly values, per company and fiscal year."""
    year_groups = SkewAwareGrouping(("company_id", "fiscal_year"))
    return ytd_to_periodic(filings, YEAR_TO_DATE, year_groups, ["month_end"])


def clean_fundamentals(extract: DataFrame) -> DataFrame:
    """Deduplicate by company and quarter, and convert year-to-date cash flows to quarterly."""
    deduplicated = combine_by_key(
        parse_linked_filings(extract), ["company_id"], best_filings
    )
    return company_quarterly_flows(deduplicated)


def filer_quarterly_flows(extract: DataFrame) -> DataFrame:
    """Return every dated filing with its market cap and quarterly cash flows computed per filer.

    Filings in the same month are ordered by their values, so an exact duplicate gets flows of 0.
    The number of filings per filer is unbounded, so fiscal-year groups are checked for skew first.
    """
    filings = parse_filings(extract).dropna(subset="month_end")
    year_groups = SkewAwareGrouping.measure(filings, ["filer_id", "fiscal_year"])
    value_cols = [
        name for name in filings.columns if name not in (*year_groups.keys, "month_end")
    ]
    order = [asc_nulls_last(name) for name in ("month_end", *value_cols)]
    return with_fund_market_cap(
        ytd_to_periodic(filings, YEAR_TO_DATE, year_groups, order)
    )


def with_fund_market_cap(
    filings: DataFrame, divisor: float = MILLIONS_PER_BILLION
) -> DataFrame:
    """Add the market cap implied by the filing's price and share count."""
    return filings.withColumn(
        "fund_market_cap", col("fund_price") * col("fund_shares") / divisor
    )


def with_book_equity(filings: DataFrame) -> DataFrame:
    """Impute ``shareholder_equity`` and add ``book_equity``; nulls are never treated as zero.

    Missing equity falls back to common plus preferred stock, then to assets minus liabilities.
    """
    equity = coalesce(
        "shareholder_equity",
        col("common_equity") + col("preferred_equity"),
        col("assets") - col("liabilities"),
    )
    book_equity = equity + col("deferred_tax") - col("preferred_equity")
    return filings.withColumns(
        {"shareholder_equity": equity, "book_equity": book_equity}
    )


def fundamental_features(fundamentals: DataFrame) -> DataFrame:
    """Add market cap and book equity. This operation is idempotent."""
    return with_book_equity(with_fund_market_cap(fundamentals))


def point_in_time_join(
    panel: DataFrame, fundamentals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each panel row to the latest quarter that had ended and been published as of its date.

    Unlike the standard merge, this has no look-ahead bias. Quarters with a missing or unparseable
    publication date are excluded.
    """
    published = fundamentals.select(
        "company_id",
        col("month_end").alias("quarter_end"),
        to_day("report_date").alias("published_on"),
        *columns,
    ).dropna(subset="published_on")
    available = published.withColumn(
        "known_on", greatest("quarter_end", "published_on")
    )
    age_months = month_number("month_end") - month_number("quarter_end")
    return as_of_join(panel, available, "known_on", version="quarter_end").select(
        *panel.columns,
        "quarter_end",
        "published_on",
        age_months.alias("age_months"),
        *columns,
    )


def find_unmatched_quarters(panel: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Return the quarters that a merge drops because the company has no panel row in that month.

    ``reason`` indicates whether the month falls before, after or in a gap of the company's history.
    Companies that never appear in the panel are excluded.
    """
    key_dfs = (table.select(*PANEL_KEY) for table in (panel, fundamentals))
    keys_by_label = dict(zip((True, False), copartition_tables("company_id", *key_dfs)))
    month = col("month_end")
    traded = when(col("traded"), month)
    # The default frame of an ordered window includes all rows tied on the current month.
    with_bounds = union_labelled("traded", keys_by_label).withColumns(
        {
            "latest": F.max(traded).over(COMPANY.window),
            "last": F.max(traded).over(COMPANY.whole),
        }
    )
    reason = (
        when(isnull("latest"), "before")
        .when(month > col("last"), "after")
        .otherwise("gap")
    )
    unmatched = with_bounds.filter(isnotnull("last") & ~col("latest").eqNullSafe(month))
    return unmatched.select(*PANEL_KEY, reason.alias("reason"))


def reconcile_market_cap(merged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the market caps from both sources and their log ratio."""
    market_cap = col("market_cap")
    fund_cap = col("fund_market_cap")
    log_ratio = when((market_cap > 0) & (fund_cap > 0), log(market_cap / fund_cap))
    return merged.select(
        *PANEL_KEY,
        "company_name",
        "ticker",
        *keep,
        market_cap,
        fund_cap,
        log_ratio.alias("log_ratio"),
    )
