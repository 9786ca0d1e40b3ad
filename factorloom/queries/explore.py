"""Exploratory queries on the stored panel: slices, ticker lookups, rankings and quantiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from factorloom.operators import market, ranking, tickers
from factorloom.operators.quantiles import (
    Quantile,
    approx_quantiles,
    percentile_levels,
    unpivot_percentiles,
    step_quantiles,
)
from factorloom.operators.reshape import to_long
from factorloom.operators.signals import market_features
from factorloom.plans.build import run_build
from factorloom.plans.panels import (
    SNAPSHOT_DATE,
    read_month_and_largest_company,
    run_exploration,
    write_panel,
)
from factorloom.queries.inputs import read_extracts
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.store import TableStore
from factorloom.sources.tables import read_company_months, read_table


def store_and_slice_panel(
    spark: SparkSession, data_dir: str, date: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Write a copy of the panel, then read back one month and its largest company's history."""
    store = TableStore.scratch(spark)
    write_panel(read_table(spark, data_dir, "company_months"), store, "panel")
    return read_month_and_largest_company(store, "panel", date)


def panel_head_tail(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last rows of the panel, ordered by month and company."""
    panel = read_company_months(spark, data_dir)
    return ranking.head_and_tail(panel, rows, ["month_end", "company_id"])


def largest_companies(
    spark: SparkSession, data_dir: str, date: dt.date = SNAPSHOT_DATE, k: int = 5
) -> DataFrame:
    """Return the top ``k`` companies by market cap on ``date``."""
    return ranking.top_by_size(read_company_months(spark, data_dir), date, k)


def best_month_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's highest-return row, breaking ties by earliest month."""
    panel = read_company_months(spark, data_dir)
    return ranking.top_row_per_group(panel, ["company_id"], [-col("ret"), "month_end"])


def resolve_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to the company that used its ticker most recently."""
    return tickers.resolve_tickers(*_read_panel_and_requests(spark, data_dir))


def ticker_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every holder of a requested ticker, with its last non-null values for that ticker."""
    return tickers.ticker_candidates(*_read_panel_and_requests(spark, data_dir))


def ticker_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month and first non-null values for each ticker and company pair."""
    value_cols = ["company_name", "price", "bid", "ask", "market_cap", "ret", "volume"]
    return tickers.get_first_ticker_records(
        read_company_months(spark, data_dir), value_cols
    )


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the full return, size and liquidity history of each requested ticker's latest holder."""
    return tickers.get_holder_histories(
        *_read_panel_and_requests(spark, data_dir), market_features
    ).select(
        *("ticker", *PANEL_KEY, "company_name"),
        *("price", "volume", "market_cap", "cum_log_ret", "turnover"),
    )


def explore_built_panel(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Build the panel and return the history of each ticker's latest holder.

    Includes market cap from both security and filing data, and the median market caps.
    """
    store = TableStore.scratch(spark)
    run_build(*read_extracts(spark, data_dir), store)
    return run_exploration(store, tickers)


def size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap quantiles on the main exchange for each January."""
    return market.size_quantiles(read_company_months(spark, data_dir))


def size_quantiles_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value-weighted market cap quantiles on the main exchange for each January."""
    return market.size_quantiles(read_company_months(spark, data_dir), by_value=True)


def small_firm_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each January's share of companies and market cap at or below each size breakpoint."""
    return market.small_firm_cap_share(read_company_months(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market cap quantiles by month and exchange in a single pass."""
    panel = read_company_months(spark, data_dir)
    group_cols = ["month_end", "exchange_code"]
    quantiles = approx_quantiles(
        panel, group_cols, "market_cap", percentile_levels(market.SIZE_PERCENTS)
    )
    return unpivot_percentiles(
        quantiles, group_cols, market.SIZE_PERCENTS, "n_companies", "market_cap"
    )


def pooled_weighted_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = (0, *market.SIZE_PERCENTS),
) -> DataFrame:
    """Compute exact cap-weighted and equal-weighted return quantiles over the pooled panel."""
    positive_cap_df = read_company_months(spark, data_dir).filter(col("market_cap") > 0)
    weight_cols = {"by_cap": "market_cap", "by_count": None}
    quantile_specs = {
        f"{name}{percent}": Quantile(percent / 100, weight_col)
        for percent in percents
        for name, weight_col in weight_cols.items()
    }
    quantiles = step_quantiles(positive_cap_df, [], "ret", quantile_specs)
    struct_cols = {
        p: struct(*(col(f"{name}{p}").alias(name) for name in weight_cols))
        for p in percents
    }
    return to_long(quantiles, [], struct_cols, "percent", "pair").select(
        "percent", "pair.*"
    )


def _read_panel_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_company_months(spark, data_dir), read_table(
        spark, data_dir, "ticker_requests"
    )
