"""Test that streams match the batch result regardless of arrival order, restarts and crashes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factorloom import TableStore
from factorloom.queries import streams_sql as sql
from factorloom.queries.inputs_sql import month
from factorloom.sources.schemas import TABLES
from factorloom.sources.tables import stream_table
from factorloom.streaming import cleaning, feed, research
from tests.rows import make_filing, share_class
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_column,
    make_df,
    month_end,
    only_one_partition_used,
    setting,
)

STREAMS = {
    feed.LATEST_CORRECTIONS: (
        "security_updates",
        feed.maintain_latest_corrections,
        sql.STREAM_SECURITY_UPDATES,
    ),
    feed.FEED_COUNTS: (
        "security_updates",
        feed.maintain_feed_counts,
        sql.STREAM_DELIVERY_MONITOR,
    ),
    cleaning.LIVE_SECURITIES: (
        "security_months",
        cleaning.maintain_securities,
        sql.STREAM_CLEAN_SECURITIES,
    ),
    cleaning.LIVE_FUNDAMENTALS: (
        "fund_quarters",
        cleaning.maintain_fundamentals,
        sql.STREAM_CLEAN_FUNDAMENTALS,
    ),
    research.COMPANY_SIGNALS: (
        "company_months",
        research.maintain_company_signals,
        sql.STREAM_COMPANY_SIGNALS,
    ),
    research.TICKER_HOLDERS: (
        "company_months",
        research.maintain_ticker_holders,
        sql.STREAM_TICKER_HOLDERS,
    ),
    research.LATEST_FORECASTS: (
        "factor_months",
        research.maintain_latest_forecasts,
        sql.STREAM_LATEST_FORECAST,
    ),
}


class CrashingStore(TableStore):
    """A store that fails right after its first upsert, before the stream can commit the batch."""

    def upsert(self, *args, **kwargs):
        super().upsert(*args, **kwargs)
        raise RuntimeError("simulated crash")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", 2):
        yield


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that appends a file to a source table and runs a stream to completion."""

    def append_and_process(start_stream, source, *rows):
        source_dir = tmp_path / f"{source}.parquet"
        source_dir.mkdir(exist_ok=True)
        file_name = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(TABLES[source], list(rows)), source_dir / file_name
        )
        start_stream(
            stream_table(spark, str(tmp_path), source), store
        ).awaitTermination()

    return append_and_process


@pytest.mark.parametrize("table", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, damaged_tables, store, tmp_path, table
):
    source, start_stream, reference_sql = STREAMS[table]
    first_file, *remaining_files = sorted(
        Path(damaged_tables, f"{source}.parquet").iterdir()
    )
    source_dir = tmp_path / f"{source}.parquet"
    source_dir.mkdir()

    def run_stream(target_store):
        stream_df = stream_table(spark, str(tmp_path), source, files_per_batch=2)
        start_stream(stream_df, target_store).awaitTermination()

    shutil.copy(first_file, source_dir)
    run_stream(store)
    for path in remaining_files:
        shutil.copy(path, source_dir)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_stream(CrashingStore(spark, store.root))
    run_stream(store)

    assert_matches_sql(store.read(table).drop("state"), reference_sql, damaged_tables)
    if table == feed.LATEST_CORRECTIONS:
        undated_sql = f"SELECT DISTINCT * FROM security_updates WHERE {month('trade_date')} IS NULL"
        assert_matches_sql(
            store.read(feed.UNDATED_MESSAGES), undated_sql, damaged_tables
        )


def test_late_share_class_can_delete_and_restore_month(deliver, store):
    missing_cap = share_class(1, price=10, cap=3, ret=".1", volume=1) | {"prc": None}
    primary = share_class(2, price=5, cap=6, ret="C", volume=1)
    priced = share_class(3, price=5, cap=1, ret=".3", volume=1)
    for rows, expected in [
        ([missing_cap, primary], [0.1]),
        ([missing_cap], []),
        ([priced], [0.3]),
    ]:
        deliver(cleaning.maintain_securities, "security_months", *rows)
        assert collect_column(store.read(cleaning.LIVE_SECURITIES), "ret") == expected


def test_superseding_filing_restates_old_and_new_fiscal_years(deliver, store):
    originals = [
        make_filing(3, capxy=10),
        make_filing(6, capxy=25),
        make_filing(9, capxy=45),
    ]
    originals.append(make_filing(12, fyearq=2001, capxy=100))
    refiled = make_filing(6, fyearq=2001, capxy=30, atq=1)
    for rows, expected in [
        (originals, [10, 15, 20, 100]),
        ([refiled], [10, 30, 35, 70]),
    ]:
        deliver(cleaning.maintain_fundamentals, "fund_quarters", *rows)
        assert (
            collect_column(store.read(cleaning.LIVE_FUNDAMENTALS), "capex") == expected
        )


def test_single_filing_touches_only_its_fiscal_year_partition(deliver, store):
    filings = [make_filing(3 + 12 * i, fyearq=2000 + i, capxy=10) for i in range(3)]
    deliver(cleaning.maintain_fundamentals, "fund_quarters", *filings)
    with only_one_partition_used(store, kept_filings=2000, live_fundamentals=2000):
        deliver(
            cleaning.maintain_fundamentals, "fund_quarters", make_filing(6, capxy=25)
        )
    assert collect_column(store.read(cleaning.LIVE_FUNDAMENTALS), "capex") == [
        10,
        15,
        10,
        10,
    ]


@pytest.mark.parametrize(
    "table",
    [research.COMPANY_SIGNALS, research.TICKER_HOLDERS, research.LATEST_FORECASTS],
)
def test_single_row_touches_only_its_bucket(spark, deliver, store, table):
    def make_row(i, month):
        keys = {"company_id": i, "series_id": i, "ticker": str(i)}
        return keys | {
            "month_end": month_end(2000, month),
            "ret": 0.1,
            "factor": 1,
            "next_ret": 1,
        }

    source, start_stream, _ = STREAMS[table]
    deliver(start_stream, source, *(make_row(i, 1) for i in range(12)))
    (bucket,) = store.partitions_of(
        table, make_df(spark, TABLES[source], [make_row(0, 2)])
    )
    with only_one_partition_used(store, **{table: bucket}):
        deliver(start_stream, source, make_row(0, 2))
    is_updated = [
        month_end(2000, 2) in tuple(row) for row in store.read(table).collect()
    ]
    assert (len(is_updated), sum(is_updated)) == (12, 1)
