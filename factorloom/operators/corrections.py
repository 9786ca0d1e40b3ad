"""Deduplicate vendor correction messages and upsert them into the extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    unix_micros,
)

from factorloom.functions.dates import month_number, utc_day
from factorloom.functions.parsing import to_month_end, to_number
from factorloom.operators.joins import restrict_to_universe
from factorloom.operators.ranking import top_row_per_group
from factorloom.operators.skew import drop_duplicates_salted

_SECURITY_MONTH = ("permno", "_month")


def latest_first_order() -> list[Column]:
    """Return sort keys that order by ``received_at``, then ``update_id``, both descending."""
    return [-unix_micros("received_at"), bitwise_not("update_id")]


def filter_undated_messages(messages: DataFrame) -> DataFrame:
    """Return messages with a missing or unparseable date, which cannot be matched to a row."""
    return messages.filter(to_month_end("trade_date").isNull())


def with_empty_correction_columns(extract: DataFrame) -> DataFrame:
    """Add null ``update_id`` and ``received_at`` columns so that corrections can be applied."""
    return extract.withColumns(
        {
            "update_id": lit(None).cast("long"),
            "received_at": lit(None).cast("timestamp"),
        }
    )


def apply_corrections(table: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert the latest message per share class and month, replacing all rows with that key.

    Corrections already in ``table`` are ranked together with the new messages, so the operation
    is idempotent and independent of message order and batching.
    """
    month = to_month_end("trade_date")
    candidates = (
        table.filter(isnotnull("update_id"))
        .unionByName(messages)
        .withColumn("_month", month)
        .dropna(subset="_month")
    )
    latest_corrections = top_row_per_group(
        candidates, _SECURITY_MONTH, latest_first_order()
    )
    originals = table.filter(isnull("update_id")).withColumn("_month", month)
    unchanged = restrict_to_universe(
        originals, candidates.select(*_SECURITY_MONTH), exclude=True
    )
    return unchanged.unionByName(latest_corrections).select(*table.columns)


def affected_companies(table: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each ``permco`` in the dated messages or in the rows of ``table`` that they match.

    ``since`` is the company's earliest affected month.
    """
    month = to_month_end("trade_date")
    dated = messages.withColumn("_month", month).dropna(subset="_month")
    matched = restrict_to_universe(
        table.withColumn("_month", month), dated[[*_SECURITY_MONTH]]
    )
    affected = matched.select("permco", "_month").union(
        dated.select("permco", "_month")
    )
    return affected.dropna().groupBy("permco").agg(F.min("_month").alias("since"))


def daily_feed_counts(messages: DataFrame, old_after_months: int = 2) -> DataFrame:
    """Count distinct messages per UTC arrival day, and how many are unparseable or late-arriving.

    Supports streaming input, where the state consists of the message ids and the daily counts.
    """
    month = to_month_end("trade_date")
    day = utc_day("received_at")
    flags = {
        "n_bad_dates": month.isNull(),
        "n_no_return": to_number("ret").isNull(),
        "n_old_months": month_number(day) - month_number(month) >= old_after_months,
    }
    flagged = messages.withColumns({"received_day": day, **flags})
    return (
        drop_duplicates_salted(
            flagged.select("update_id", "received_day", *flags), ["update_id"]
        )
        .groupBy("received_day")
        .agg(
            count("*").alias("n_messages"),
            *(count_if(name).alias(name) for name in flags),
        )
    )
