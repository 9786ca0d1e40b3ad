"""Runners that maintain a stored table with a streaming aggregation or a stateful upsert.

If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running. If it is
``None``, the query processes all available data and then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.joins import restrict_to_universe
from factorloom.session import short_lived_results
from factorloom.sources.store import TableStore, partition_by_hash


def start_aggregation_stream(
    aggregated_df: DataFrame,
    store: TableStore,
    table_name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with the aggregate rows updated by each micro-batch.

    Spark's state store holds the running aggregates. The same rows are replayed after a failure,
    so ``process_batch`` should only perform idempotent upserts.
    """
    return _start(
        aggregated_df,
        store,
        table_name,
        lambda batch_df, _: process_batch(batch_df),
        every,
    )


def start_stateful_upsert(
    stream_df: DataFrame,
    store: TableStore,
    table_name: str,
    key_column: str,
    update_state: Callable[[DataFrame, DataFrame | None], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``update_state`` to each micro-batch and its keys' stored rows, and upsert the result.

    Use this for state that no aggregate function can express. The state is stored in the table
    itself, which commits the batch ID with the changes so that no batch is applied twice.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(table_name, batch_id):
            return
        state_df = None
        if store.exists(table_name):
            partitions_df = store.read(
                table_name, store.partitions_of(table_name, batch_df)
            )
            state_df = restrict_to_universe(partitions_df, batch_df.select(key_column))
        store.upsert(
            table_name,
            update_state(batch_df, state_df),
            [key_column],
            partition_by_hash(store.spark, key_column),
            batch=batch_id,
        )

    return _start(stream_df, store, table_name, upsert_batch, every)


def _start(
    stream_df: DataFrame,
    store: TableStore,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results(store.spark):
            process_batch(batch_df, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.stream_checkpoint(table_name))
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
