"""Streaming jobs run over all available input. Each returns its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorloom.sources.store import TableStore
from factorloom.sources.tables import stream_table
from factorloom.streaming import cleaning, feed, research


def stream_security_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction for each share class and month."""
    messages = stream_table(spark, data_dir, "security_updates")
    return _run_stream_and_read(
        messages, feed.maintain_latest_corrections, feed.LATEST_CORRECTIONS
    )


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of vendor messages, unparseable values and late corrections."""
    messages = stream_table(spark, data_dir, "security_updates")
    return _run_stream_and_read(messages, feed.maintain_feed_counts, feed.FEED_COUNTS)


def stream_clean_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned company-month panel incrementally from share-class rows."""
    extract = stream_table(spark, data_dir, "security_months")
    return _run_stream_and_read(
        extract, cleaning.maintain_securities, cleaning.LIVE_SECURITIES
    )


def stream_clean_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned company-quarter table incrementally from filings."""
    extract = stream_table(spark, data_dir, "fund_quarters")
    return _run_stream_and_read(
        extract, cleaning.maintain_fundamentals, cleaning.LIVE_FUNDAMENTALS
    )


def stream_company_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cumulative return, turnover and momentum for each company."""
    panel = stream_table(spark, data_dir, "company_months")
    signals = _run_stream_and_read(
        panel, research.maintain_company_signals, research.COMPANY_SIGNALS
    )
    return signals.drop("state")


def stream_ticker_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company that most recently used each ticker."""
    panel = stream_table(spark, data_dir, "company_months")
    return _run_stream_and_read(
        panel, research.maintain_ticker_holders, research.TICKER_HOLDERS
    )


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest regression coefficients and market forecast for each factor series."""
    series = stream_table(spark, data_dir, "factor_months")
    forecasts = _run_stream_and_read(
        series, research.maintain_latest_forecasts, research.LATEST_FORECASTS
    )
    return forecasts.drop("state")


def _run_stream_and_read(
    source: DataFrame,
    start_query: Callable[[DataFrame, TableStore], StreamingQuery],
    table: str,
) -> DataFrame:
    store = TableStore.scratch(source.sparkSession)
    start_query(source, store).awaitTermination()
    return store.read(table)
