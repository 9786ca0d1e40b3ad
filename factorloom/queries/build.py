"""Queries that clean the security and filing extracts and merge them into the monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import fundamentals, securities
from factorloom.plans import build
from factorloom.queries.inputs import load_company_quarters, read_extracts
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.store import TableStore
from factorloom.sources.tables import read_company_months, read_table


def adjust_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all share-class rows and adjust price, shares, volume and market cap for splits."""
    return securities.adjusted_share_classes(
        read_table(spark, data_dir, "security_months")
    )


def split_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write common-share rows, partitioned by whether their company-month needs aggregation."""
    share_classes = securities.parse_common_shares(
        read_table(spark, data_dir, "security_months")
    )
    flagged = securities.flag_repeated_keys(
        share_classes.select(*PANEL_KEY, "security_id", "ret")
    )
    return TableStore.scratch(spark).write("share_classes", flagged, ["needs_collapse"])


def clean_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a panel with one split-adjusted row per company and month."""
    extract = read_table(spark, data_dir, "security_months")
    return build.run_clean_securities(extract, TableStore.scratch(spark))


def collapse_cap_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per company-month across all share codes, with cap-weighted volume."""
    return securities.collapse_cap_weighted(adjust_for_splits(spark, data_dir))


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add log returns, dollar volume and turnover to the panel and write the result."""
    panel = read_company_months(spark, data_dir)
    return build.run_market_features(panel, TableStore.scratch(spark))


def clean_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filings by company-quarter, derive quarterly cash flows and write the result."""
    extract = read_table(spark, data_dir, "fund_quarters")
    return build.run_clean_fundamentals(extract, TableStore.scratch(spark))


def filer_quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each filer's year-to-date cash flows to quarterly values for all dated filings."""
    return fundamentals.filer_quarterly_flows(
        read_table(spark, data_dir, "fund_quarters")
    )


def fundamental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add market cap and book equity to the cleaned fundamentals and write the result."""
    store = TableStore.scratch(spark)
    quarters = fundamentals.clean_fundamentals(
        read_table(spark, data_dir, "fund_quarters")
    )
    return build.run_fundamental_features(
        store.write(build.FUNDAMENTALS, quarters), store
    )


def merge_market_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fundamentals to the monthly panel, forward-fill by company and write the result."""
    store = TableStore.scratch(spark)
    quarters = store.write(build.FUNDAMENTALS, load_company_quarters(spark, data_dir))
    return build.run_merge(read_company_months(spark, data_dir), quarters, store)


def build_merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged panel with all features directly from the two raw extracts."""
    return build.build_merged_panel(*read_extracts(spark, data_dir))


def prototype_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join share-class rows to filings on company and month (many-to-many)."""
    return build.run_prototype_merge(
        *read_extracts(spark, data_dir), TableStore.scratch(spark)
    )


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company-month to its latest published quarter to avoid look-ahead bias."""
    return fundamentals.point_in_time_join(
        read_company_months(spark, data_dir).select(*PANEL_KEY),
        load_company_quarters(spark, data_dir),
        ["book_equity", "sales", "net_income", "operating_cash_flow"],
    )
