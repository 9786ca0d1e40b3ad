"""Ingest vendor deliveries: new files and corrections to the stored extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import every, isnotnull, when

from factorloom.functions.parsing import to_month_end
from factorloom.operators.corrections import (
    affected_companies,
    apply_corrections,
    with_empty_correction_columns,
    filter_undated_messages,
)
from factorloom.operators.reshape import union_panels
from factorloom.operators.securities import typed_securities
from factorloom.plans.reports import report_findings
from factorloom.sources.schemas import SECURITY_HEADER, SECURITY_MONTHS, TABLES
from factorloom.sources.store import TableStore
from factorloom.sources.text import parse_delimited, read_delimited

DELIVERED_SECURITIES = "delivered_securities"
REJECTED_LINES = "rejected_lines"
SECURITY_EXTRACT = "security_extract"
UNDATED_UPDATES = "undated_updates"
STALE_COMPANIES = "stale_companies"

# All supported date formats start with the year.
_TRADE_YEAR_PARTITION = "coalesce(try_cast(left(ltrim(trade_date), 4) AS INT), 0)"

_DELIVERED_COLUMNS = (
    *(
        "line_id",
        "security_id",
        "company_id",
        "month_end",
        "share_code",
        "exchange_code",
    ),
    *("company_name", "ticker", "share_class", "raw_price", "ret", "bid", "ask"),
    *("raw_shares", "raw_volume", "price_factor", "share_factor"),
)


def read_extract(store: TableStore, table: str, path: str) -> DataFrame:
    """Read a vendor extract using the declared schema of ``table``.

    Paths ending in ``.parquet`` are read as Parquet. Other paths are read as TSV with a header,
    and lines with too many fields are quarantined in the store.
    """
    if path.rstrip("/").endswith(".parquet"):
        return store.spark.read.schema(TABLES[table]).parquet(path)
    parsed, rejected = read_delimited(store.spark, path, TABLES[table])
    report_findings(
        store, f"{table}_{REJECTED_LINES}", rejected, "lines have too many fields"
    )
    return parsed


def run_load_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Parse, cast and write raw security lines, quarantining those with too many fields."""
    parsed, rejected = parse_delimited(lines, SECURITY_MONTHS, SECURITY_HEADER)
    report_findings(store, REJECTED_LINES, rejected, "lines have too many fields")
    return store.write(
        DELIVERED_SECURITIES, typed_securities(parsed).select(*_DELIVERED_COLUMNS)
    )


def run_store_extract(extract: DataFrame, store: TableStore) -> None:
    """Write the vendor extract, partitioned by trade year, as the merge target for corrections."""
    store.replace(
        SECURITY_EXTRACT,
        with_empty_correction_columns(extract),
        _TRADE_YEAR_PARTITION,
        gather=False,
    )


def run_corrections(updates: DataFrame, store: TableStore) -> None:
    """Merge updates into the stored extract, quarantining those without a parseable date.

    Only the affected trade-year partitions are read and rewritten. They are replaced atomically,
    so an interrupted run applies either all updates or none. Affected companies are first marked
    stale for the next panel refresh, with ``since`` set to their earliest stale month. A null
    ``since`` means the company's full history is rebuilt.
    """
    undated_updates = filter_undated_messages(updates).dropDuplicates(["update_id"])
    report_findings(
        store,
        UNDATED_UPDATES,
        undated_updates,
        "updates have no readable date",
        key="update_id",
    )
    affected_years = store.partitions_of(
        SECURITY_EXTRACT, updates.filter(to_month_end("trade_date").isNotNull())
    )
    extract = store.read(SECURITY_EXTRACT, affected_years)
    stale_companies = affected_companies(extract, updates)
    if store.exists(STALE_COMPANIES):
        since = when(every(isnotnull("since")), F.min("since")).alias("since")
        stale_companies = (
            union_panels(stale_companies, store.read(STALE_COMPANIES))
            .groupBy("permco")
            .agg(since)
        )
    store.write(STALE_COMPANIES, stale_companies)
    store.replace(
        SECURITY_EXTRACT,
        apply_corrections(extract, updates),
        _TRADE_YEAR_PARTITION,
        affected_years,
        gather=False,
    )


def read_corrected_extract(store: TableStore) -> DataFrame:
    """Read the stored extract, selecting only the columns in the vendor schema."""
    return store.read(SECURITY_EXTRACT).select(*SECURITY_MONTHS.names)
