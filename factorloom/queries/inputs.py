"""Loaders for the input tables shared by multiple queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.fundamentals import clean_fundamentals, fundamental_features
from factorloom.operators.joins import merge_mixed_frequency
from factorloom.operators.market import prepare_index_series
from factorloom.operators.three_pass import FilterRules
from factorloom.sources.schemas import INDEX_FILE, PANEL_KEY
from factorloom.sources.tables import read_company_months, read_table
from factorloom.sources.text import parse_whitespace

# The built-in forecast queries stop where the index file has no next return to use as a target.
STUDY_SAMPLE = FilterRules(before=dt.date(2018, 6, 30))


def read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw security and filing extracts."""
    securities = read_table(spark, data_dir, "security_months")
    return securities, read_table(spark, data_dir, "fund_quarters")


def load_company_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the quarterly fundamentals, then add derived features."""
    return fundamental_features(
        clean_fundamentals(read_table(spark, data_dir, "fund_quarters"))
    )


def load_merged_panel(
    spark: SparkSession, data_dir: str, *fundamental_cols: str
) -> DataFrame:
    """Load the stored panel with the given fundamentals columns forward-filled to each month."""
    fundamentals = load_company_quarters(spark, data_dir).select(
        *PANEL_KEY, *fundamental_cols
    )
    return merge_mixed_frequency(read_company_months(spark, data_dir), fundamentals)


def load_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index series with the current and next market return for each month."""
    lines = read_table(spark, data_dir, "index_lines")
    return prepare_index_series(parse_whitespace(lines, INDEX_FILE))
