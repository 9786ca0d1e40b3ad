"""Queries that ingest and archive vendor files and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.reshape import union_labelled
from factorloom.plans import build, deliveries
from factorloom.queries.inputs import read_extracts
from factorloom.sources.schemas import SECURITY_HEADER, SECURITY_MONTHS
from factorloom.sources.store import TableStore
from factorloom.sources.tables import read_table
from factorloom.sources.text import parse_delimited


def read_security_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse data lines from the vendor's tab-separated files and write them as a typed table."""
    lines = read_table(spark, data_dir, "security_lines")
    return deliveries.run_load_lines(lines, TableStore.scratch(spark))


def rejected_security_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines rejected for having too many fields, to be sent back to the vendor."""
    lines = read_table(spark, data_dir, "security_lines")
    return parse_delimited(lines, SECURITY_MONTHS, SECURITY_HEADER).rejected


def upsert_security_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor corrections and new months into the stored extract and return the result."""
    store = TableStore.scratch(spark)
    deliveries.run_store_extract(read_table(spark, data_dir, "security_months"), store)
    deliveries.run_corrections(read_table(spark, data_dir, "security_updates"), store)
    return store.read(deliveries.SECURITY_EXTRACT).drop("received_at")


def refresh_merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, apply corrections and return each company-month's old and new values."""
    store, (securities, filings) = TableStore.scratch(spark), read_extracts(
        spark, data_dir
    )
    deliveries.run_store_extract(securities, store)
    build.run_build(securities, filings, store)
    return build.run_refresh(read_table(spark, data_dir, "security_updates"), store)


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw extract and update rows into an archive, labelled by delivery type."""
    return union_labelled(
        "delivery",
        {
            "update": read_table(spark, data_dir, "security_updates"),
            "extract": read_table(spark, data_dir, "security_months"),
        },
    )
