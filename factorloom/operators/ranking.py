"""Top-N row selection, per table or per group."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from factorloom.functions import ColumnOrName
from factorloom.functions.aggregates import top_row
from factorloom.functions.numeric import row_null_count
from factorloom.operators.reshape import union_labelled
from factorloom.operators.selection import slice_panel
from factorloom.operators.skew import salt


def top_row_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **extra_aggs: Column,
) -> DataFrame:
    """Return each group's first row in ascending ``order``, with nulls last.

    Ties are broken by the lowest values in the remaining columns. This is an aggregation, so it
    works on streams and on groups of any size. ``extra_aggs`` are additional named aggregates.
    """
    value_columns = [name for name in df.columns if name not in by]
    aggregates = {"_best": top_row(order, value_columns), **extra_aggs}
    top = df.groupBy(*by).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return top.select(
        *(name if name in by else f"_best.{name}" for name in df.columns), *extra_aggs
    )


def dedupe_least_missing(
    df: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the fewest nulls and adding ``missing_count``."""
    null_count = row_null_count([name for name in df.columns if name not in keys])
    counted = df.withColumn("missing_count", null_count)
    return top_row_per_group(counted, keys, ["missing_count"], **extra_aggs)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order``, numbered from 1 in ``rank_column``.

    Rows are first ranked within salted subgroups. Only the top ``n`` of each are ranked again, so
    no task has to sort a whole group. ``order`` must not leave ties.
    """

    def keep_top_n(rows: DataFrame, *partition_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)

    salted = df.withColumn("_heat", salt())
    return keep_top_n(keep_top_n(salted, *by, "_heat").drop("_heat"), *by)


def take_rows(
    df: DataFrame, n: int, order: Sequence[str], from_end: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows in ``order`` without a full sort."""
    return df.orderBy(*order, ascending=not from_end).limit(n)


def head_and_tail(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Preview the first and last ``n`` rows, numbered by ``row_no`` within each ``side``."""
    preview = union_labelled(
        "side",
        {
            "head": take_rows(df, n, order),
            "tail": take_rows(df, n, order, from_end=True),
        },
    )
    row_no = F.row_number().over(Window.partitionBy("side").orderBy(*order))
    return preview.select("side", row_no.alias("row_no"), *df.columns)


def top_by_size(panel: DataFrame, month_end: dt.date, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by market cap on a date, nulls last and ties by lowest id."""
    order = [desc_nulls_last("market_cap"), "company_id"]
    largest = slice_panel(panel, month_end=month_end).orderBy(*order).limit(k)
    size_rank = F.row_number().over(Window.partitionBy("month_end").orderBy(*order))
    return largest.select(
        size_rank.alias("size_rank"), "company_id", "company_name", "market_cap"
    )
