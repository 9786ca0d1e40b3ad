"""Streaming queries that incrementally update signals, ticker holders and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.incremental import update_company_signals, update_forecasts
from factorloom.operators.selection import nullify_non_finite
from factorloom.operators.tickers import get_last_ticker_records, get_latest_holders
from factorloom.session import materialize
from factorloom.sources.store import TableStore, partition_by_hash
from factorloom.streaming.runner import start_stateful_upsert, start_aggregation_stream

COMPANY_SIGNALS = "company_signals"
TICKER_HOLDERS = "ticker_holders"
LATEST_FORECASTS = "latest_forecasts"


def maintain_company_signals(
    panel: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain each company's current cumulative return, turnover and momentum."""
    cleaned_df = nullify_non_finite(panel)
    return start_stateful_upsert(
        cleaned_df, store, COMPANY_SIGNALS, "company_id", update_company_signals, every
    )


def maintain_latest_forecasts(
    series: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the linear regression fit and current market forecast for each factor series."""
    cleaned_df = nullify_non_finite(series)
    return start_stateful_upsert(
        cleaned_df, store, LATEST_FORECASTS, "series_id", update_forecasts, every
    )


def maintain_ticker_holders(
    panel: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the lookup table that maps each ticker to its most recent holder.

    The date on which a company last used a ticker never decreases, so only the stored holder and
    the companies updated in the batch need to be compared.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        candidates_df = updates_df = materialize(batch_df)
        if store.exists(TICKER_HOLDERS):
            unchanged_holders_df = (
                store.read(
                    TICKER_HOLDERS, store.partitions_of(TICKER_HOLDERS, updates_df)
                )
                .join(updates_df.select("ticker").distinct(), "ticker", "left_semi")
                .join(updates_df, ["ticker", "company_id"], "left_anti")
            )
            candidates_df = updates_df.unionByName(unchanged_holders_df)
        holders_df = get_latest_holders(candidates_df)
        store.upsert(
            TICKER_HOLDERS,
            holders_df,
            ["ticker"],
            partition_by_hash(store.spark, "ticker"),
        )

    ticker_records_df = get_last_ticker_records(panel, ["company_name"])
    return start_aggregation_stream(
        ticker_records_df, store, TICKER_HOLDERS, upsert_batch, every
    )
