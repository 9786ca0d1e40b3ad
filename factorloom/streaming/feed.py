"""Streaming queries over the vendor's correction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.parsing import to_month_end
from factorloom.operators.corrections import daily_feed_counts, latest_first_order
from factorloom.operators.ranking import top_row_per_group
from factorloom.operators.securities import typed_securities
from factorloom.session import materialize
from factorloom.sources.store import TableStore, partition_by_hash, partition_by_year
from factorloom.streaming.runner import start_aggregation_stream

LATEST_CORRECTIONS = "latest_corrections"
UNDATED_MESSAGES = "undated_messages"
FEED_COUNTS = "feed_counts"

_CORRECTION_KEY = ("security_id", "month_end")
_CORRECTION_COLUMNS = (
    *("update_id", "received_at", "company_id", "share_code", "raw_price", "ret"),
    *("raw_shares", "raw_volume", "price_factor", "share_factor"),
)


def maintain_latest_corrections(
    messages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest message per share class and month, and quarantine undated messages.

    Undated messages are deduplicated by ``update_id``, so each is quarantined only once.
    """
    keyed_df = messages.withColumn("_month", to_month_end("trade_date")).withColumn(
        "_undated", when(isnull("_month"), col("update_id"))
    )
    latest_df = top_row_per_group(
        keyed_df, ["permno", "_month", "_undated"], latest_first_order()
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        undated_df = updates_df.filter(isnull("_month")).select(*messages.columns)
        store.upsert(
            UNDATED_MESSAGES,
            undated_df,
            ["update_id"],
            partition_by_hash(store.spark, "update_id"),
        )
        dated_df = typed_securities(updates_df.filter(isnotnull("_month")))
        corrections_df = dated_df.select(*_CORRECTION_KEY, *_CORRECTION_COLUMNS)
        store.upsert(
            LATEST_CORRECTIONS,
            corrections_df,
            _CORRECTION_KEY,
            partition_by_year("month_end"),
        )

    return start_aggregation_stream(
        latest_df, store, LATEST_CORRECTIONS, upsert_batch, every
    )


def maintain_feed_counts(
    messages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of messages, unparseable values and corrections to old months."""

    def upsert_batch(batch_df: DataFrame) -> None:
        store.upsert(
            FEED_COUNTS, batch_df, ["received_day"], partition_by_year("received_day")
        )

    return start_aggregation_stream(
        daily_feed_counts(messages), store, FEED_COUNTS, upsert_batch, every
    )
