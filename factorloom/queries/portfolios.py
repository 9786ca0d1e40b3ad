"""Momentum and other factor portfolios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from factorloom.operators import portfolios, signals
from factorloom.operators.portfolios import STANDARD_SORT, SortRules
from factorloom.operators.quantiles import (
    percentile_levels,
    unpivot_percentiles,
    weighted_quantiles,
)
from factorloom.plans import studies
from factorloom.queries.inputs import load_merged_panel
from factorloom.session import materialize
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.store import TableStore
from factorloom.sources.tables import read_company_months, read_table


def momentum_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company-month's momentum and the lagged market cap used for weighting."""
    return _load_momentum_stocks(spark, data_dir).select(
        *PANEL_KEY, "company_name", "exchange_code", "ret", "lagged_cap", "momentum"
    )


def momentum_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum medians, clipping bounds, and cap- and count-based breakpoints."""
    return portfolios.breakpoints(_load_momentum_stocks(spark, data_dir), "momentum")


def approx_momentum_breakpoints(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute approximate cap-weighted momentum quantiles for each month.

    ``tolerance`` is the allowed error as a fraction of the month's total market cap.
    """
    percentiles = (5, 33, 50, 67, 95)
    stocks = _load_momentum_stocks(spark, data_dir).select(
        "month_end", "momentum", "lagged_cap"
    )
    stocks = materialize(stocks.filter(isnotnull("momentum") & (col("lagged_cap") > 0)))
    breakpoints = weighted_quantiles(
        stocks,
        ["month_end"],
        "momentum",
        percentile_levels(percentiles),
        "lagged_cap",
        tolerance,
    )
    return unpivot_percentiles(
        breakpoints, ["month_end"], percentiles, "n_stocks", "breakpoint"
    )


def momentum_holdings(
    spark: SparkSession,
    data_dir: str,
    signal: str = "momentum",
    min_count: int = STANDARD_SORT.min_count,
) -> DataFrame:
    """Compute monthly stock weights and return contributions for the three weighting schemes."""
    stocks = signals.with_sorting_signal(read_company_months(spark, data_dir), signal)
    return portfolios.build_portfolios(
        stocks, "signal", SortRules(min_count), ["company_name"]
    )


def momentum_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly return and position count of each momentum portfolio."""
    return portfolios.portfolio_returns(
        _load_momentum_stocks(spark, data_dir), "momentum"
    )


def momentum_study(
    spark: SparkSession,
    data_dir: str,
    signal: str = "momentum",
    min_count: int = STANDARD_SORT.min_count,
) -> DataFrame:
    """Compute cumulative log returns of the three momentum portfolios in wide format."""
    panel = read_company_months(spark, data_dir)
    return studies.momentum_study(panel, signal, SortRules(min_count=min_count))


def momentum_attribution(
    spark: SparkSession,
    data_dir: str,
    signal: str = "momentum",
    min_count: int = STANDARD_SORT.min_count,
) -> DataFrame:
    """Attribute monthly momentum returns to long and short legs using the study's stored tables."""
    panel = read_company_months(spark, data_dir)
    store = TableStore.scratch(spark)
    studies.run_portfolio_study(panel, store, signal, SortRules(min_count))
    return studies.compute_stored_attribution(store, signal)


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and return of equal-count and equal-market-cap momentum deciles."""
    deciles = portfolios.quantile_portfolios(
        _load_momentum_stocks(spark, data_dir), "momentum", buckets=10
    )
    return deciles.withColumnRenamed("bucket", "decile")


def portfolio_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly turnover of each momentum portfolio."""
    holdings = portfolios.build_portfolios(
        _load_momentum_stocks(spark, data_dir), "momentum"
    )
    return portfolios.portfolio_trading(holdings)


def extract_to_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum portfolio returns end to end from the raw security extract."""
    return studies.extract_to_momentum(read_table(spark, data_dir, "security_months"))


def value_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns of high-minus-low book-to-market portfolios."""
    stocks = signals.with_book_to_market(
        load_merged_panel(spark, data_dir, "book_equity")
    )
    return portfolios.portfolio_returns(stocks, "book_to_market")


def multi_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly portfolio returns for momentum, size, reversal and turnover in one job."""
    stocks = signals.with_anomaly_signals(read_company_months(spark, data_dir))
    return portfolios.multi_signal_returns(stocks, signals.ANOMALIES)


def learned_return_signal(
    spark: SparkSession, data_dir: str, train_through: dt.date = dt.date(2015, 12, 31)
) -> DataFrame:
    """Train a model on data up to ``train_through`` and predict returns for later months."""
    panel = read_company_months(spark, data_dir)
    return studies.run_learned_signal(panel, TableStore.scratch(spark), train_through)


def _load_momentum_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.with_momentum(read_company_months(spark, data_dir))
