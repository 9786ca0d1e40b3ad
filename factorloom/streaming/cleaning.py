"""Streaming versions of the two cleaning jobs, using the same operators as the batch build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.fundamentals import (
    best_filings,
    company_quarterly_flows,
    parse_linked_filings,
)
from factorloom.operators.securities import company_months
from factorloom.session import materialize
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.store import TableStore, partition_by_year
from factorloom.streaming.runner import start_aggregation_stream

LIVE_SECURITIES = "live_securities"
LIVE_FUNDAMENTALS = "live_fundamentals"
DEDUPLICATED_FILINGS = "kept_filings"

# The modulo bounds the partition count even if the vendor sends invalid years.
_FISCAL_YEAR_PARTITION = "coalesce(pmod(fiscal_year, 3000), 0)"


def maintain_securities(
    extract: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the cleaned company-month panel. Late share-class rows update their month."""

    def process_batch(changes: DataFrame) -> None:
        # A late share class can also make the month's return null, which deletes the row.
        store.upsert(
            LIVE_SECURITIES,
            changes,
            PANEL_KEY,
            partition_by_year("month_end"),
            "ret IS NOT NULL",
        )

    return start_aggregation_stream(
        company_months(extract), store, LIVE_SECURITIES, process_batch, every
    )


def maintain_fundamentals(
    extract: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the cleaned company-quarter table.

    Each quarter's preferred filing is stored as reported, partitioned by fiscal year. The streaming
    state also tracks every fiscal year seen in a quarter's filings, so each micro-batch recomputes
    quarterly flows only in the partitions its quarters may have moved into or out of.
    """

    def process_batch(batch_df: DataFrame) -> None:
        changes = materialize(batch_df)
        affected_years = {
            row[0] for row in changes.select(explode("years")).distinct().collect()
        }
        filings = changes.drop("years")
        store.upsert(
            DEDUPLICATED_FILINGS,
            filings,
            PANEL_KEY,
            _FISCAL_YEAR_PARTITION,
            moved_from=affected_years,
        )
        quarters = company_quarterly_flows(
            store.read(DEDUPLICATED_FILINGS, affected_years)
        )
        store.replace(
            LIVE_FUNDAMENTALS, quarters, _FISCAL_YEAR_PARTITION, affected_years
        )

    deduplicated = best_filings(
        parse_linked_filings(extract), years=collect_set(expr(_FISCAL_YEAR_PARTITION))
    )
    return start_aggregation_stream(
        deduplicated, store, LIVE_FUNDAMENTALS, process_batch, every
    )
