"""Data quality checks for the raw extracts and the build outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, year

from factorloom.functions.parsing import to_day, to_number, to_whole_number
from factorloom.operators import fundamentals, market, quality, securities
from factorloom.operators.components import group_by_shared_keys
from factorloom.operators.joins import merge_mixed_frequency, restrict_to_universe
from factorloom.operators.reshape import union_labelled
from factorloom.operators.selection import coerce_types
from factorloom.operators.three_pass import with_predictor
from factorloom.operators.tickers import get_holder_histories
from factorloom.plans import build
from factorloom.queries.inputs import (
    STUDY_SAMPLE,
    read_extracts,
    load_index_series,
    load_merged_panel,
)
from factorloom.sources.schemas import FILING_COLUMN_MAPPING, PANEL_KEY
from factorloom.sources.tables import read_company_months, read_table

# Each table's date column and the ID columns that may each form a unique key with the month.
_CANDIDATE_KEYS = {
    "security_months": ("trade_date", ("permno", "permco")),
    "fund_quarters": ("datadate", ("gvkey", "lpermco")),
    "company_months": ("month_end", ("company_id",)),
}

# Each table's string columns that need type conversion, mapped to their parsers.
_TEXT_READERS = {
    "security_months": {
        "trade_date": to_day,
        "ret": to_number,
        "retx": to_number,
        "dlret": to_number,
        "hsiccd": to_whole_number,
        "cusip": to_whole_number,
    },
    "fund_quarters": {"datadate": to_day, "cusip": to_whole_number},
}


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parsed and unparseable values in each converted string column."""
    reports = {
        table: quality.coercion_report(read_table(spark, data_dir, table), parsers)
        for table, parsers in _TEXT_READERS.items()
    }
    return union_labelled("table_name", reports)


def duplicate_company_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-months with multiple common-share rows.

    The distinct security count distinguishes multiple share classes from duplicate records.
    """
    return quality.find_duplicate_keys(
        securities.parse_common_shares(read_table(spark, data_dir, "security_months")),
        PANEL_KEY,
        n_securities=count_distinct("security_id"),
        n_returns=count("ret"),
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which (ID, month) candidate keys are unique in each input table."""
    checks = {}
    for table, (date_column, id_columns) in _CANDIDATE_KEYS.items():
        df = coerce_types(read_table(spark, data_dir, table), dates=[date_column])
        id_checks = {
            name: quality.check_key_unique(df, [name, date_column])
            for name in id_columns
        }
        checks[table] = union_labelled("id_column", id_checks)
    return union_labelled("table_name", checks)


def filing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that conflict across a company-quarter's filings, by vendor column name."""
    filings = fundamentals.parse_linked_filings(
        read_table(spark, data_dir, "fund_quarters")
    )
    vendor_names = {
        name: vendor
        for vendor, name in FILING_COLUMN_MAPPING.items()
        if name not in PANEL_KEY
    }
    renamed_filings = filings.withColumnsRenamed(vendor_names)
    profile = quality.distinct_profile(
        renamed_filings, PANEL_KEY, list(vendor_names.values())
    )
    return profile.filter(col("n_values") > 1)


def continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and gaps in each company's cleaned return and filing histories."""
    security_extract, filing_extract = read_extracts(spark, data_dir)
    histories = {
        build.SECURITIES: securities.clean_securities(security_extract),
        build.FUNDAMENTALS: fundamentals.clean_fundamentals(filing_extract),
    }
    reports = {
        n: quality.continuity_report(df, build.MAX_STEP[n])
        for n, df in histories.items()
    }
    return union_labelled("history", reports)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns and cells at each stage of the build."""
    return build.compute_stage_sizes(*read_extracts(spark, data_dir))


def lost_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings that the merge drops because the company did not trade in that month."""
    security_extract, filing_extract = read_extracts(spark, data_dir)
    return fundamentals.find_unmatched_quarters(
        securities.clean_securities(security_extract),
        fundamentals.clean_fundamentals(filing_extract),
    )


def reconcile_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each company-month's market cap between market data and filings."""
    return fundamentals.reconcile_market_cap(
        load_merged_panel(spark, data_dir, "fund_market_cap")
    )


def ticker_cap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile market cap history for the latest company to use each requested ticker."""

    def join_fund_market_cap(panel: DataFrame) -> DataFrame:
        company_ids = panel.select(col("company_id").alias("lpermco"))
        filings = restrict_to_universe(
            read_table(spark, data_dir, "fund_quarters"), company_ids
        )
        quarters = fundamentals.with_fund_market_cap(
            fundamentals.clean_fundamentals(filings)
        )
        return merge_mixed_frequency(
            panel, quarters.select(*PANEL_KEY, "fund_market_cap")
        )

    requests = read_table(spark, data_dir, "ticker_requests")
    histories = get_holder_histories(
        read_company_months(spark, data_dir), requests, join_fund_market_cap
    )
    return fundamentals.reconcile_market_cap(histories)


def missing_share_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's null rate for the predictor and check it against the threshold."""
    predictors = with_predictor(read_company_months(spark, data_dir), STUDY_SAMPLE)
    return quality.missing_share(predictors, ["company_id"], "predictor")


def audit_index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the forecasting sample with a missing or implausible market return."""
    panel = read_company_months(spark, data_dir)
    return market.audit_index_coverage(
        panel, load_index_series(spark, data_dir), STUDY_SAMPLE.before
    )


def panel_versus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the panel's value-weighted market return with the index return."""
    panel = read_company_months(spark, data_dir)
    return market.compare_panel_to_index(panel, load_index_series(spark, data_dir))


def approx_extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of companies, share classes and tickers per year."""
    typed_extract = securities.typed_securities(
        read_table(spark, data_dir, "security_months")
    )
    return quality.approx_distinct_counts(
        typed_extract.withColumn("trade_year", year("month_end")),
        ["trade_year"],
        {
            "n_companies": "company_id",
            "n_securities": "security_id",
            "n_tickers": "ticker",
        },
    )


def linked_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components by shared filer ID.

    These links show where per-filer and per-company histories diverge.
    """
    filings = read_table(spark, data_dir, "fund_quarters")
    groups = group_by_shared_keys(filings, member="lpermco", key="gvkey")
    return groups.toDF("company_id", "group_id", "n_companies", "n_filers")
