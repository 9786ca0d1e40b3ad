"""Type coercion, renaming and filtering. No shuffles; filters push down to the Parquet scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day

from factorloom.functions.parsing import (
    finite,
    null_if_empty,
    to_month_end,
    to_number,
    to_whole_number,
)


def coerce_types(
    df: DataFrame,
    dates: Sequence[str] = (),
    floats: Sequence[str] = (),
    ints: Sequence[str] = (),
    texts: Sequence[str] = (),
) -> DataFrame:
    """Coerce the listed columns to month-end dates, finite doubles, integers or non-empty strings.

    Invalid values become null. Other columns pass through unchanged.
    """
    dtypes = dict(df.dtypes)
    converted = {name: null_if_empty(name) for name in texts}
    for name in dates:
        converted[name] = (
            to_month_end(name) if dtypes[name] == "string" else last_day(name)
        )
    for name in floats:
        if dtypes[name] == "double":
            converted[name] = finite(name)
        else:
            converted[name] = to_number(col(name).cast("string"))
    for name in ints:
        if dtypes[name] != "bigint":
            converted[name] = to_whole_number(col(name).cast("string"))
    return df.withColumns(converted)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return coerce_types(
        df, floats=[name for name, dtype in df.dtypes if dtype == "double"]
    )


def rename_select(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in the mapping's order."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def filter_codes(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Keep rows where ``column`` is one of ``values``."""
    return df.filter(col(column).isin(*values))


def slice_panel(
    panel: DataFrame, company_id: int | None = None, month_end: dt.date | None = None
) -> DataFrame:
    """Filter to a company's history, a month's cross-section, or a single row if both are given."""
    if company_id is not None:
        panel = panel.filter(col("company_id") == company_id)
    if month_end is not None:
        panel = panel.filter(col("month_end") == month_end)
    return panel


def filter_dates(
    df: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    closed: Literal["both", "left", "right", "neither"] = "both",
    column: str = "month_end",
) -> DataFrame:
    """Filter to a date range with optional bounds. ``closed`` sets which bounds are inclusive."""
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(
            f"closed must be 'both', 'left', 'right' or 'neither', not {closed!r}"
        )
    date = col(column)
    if start is not None:
        df = df.filter(date >= start if closed in ("both", "left") else date > start)
    if end is not None:
        df = df.filter(date <= end if closed in ("both", "right") else date < end)
    return df


def filter_calendar_month(
    df: DataFrame, month: int = 1, column: str = "month_end"
) -> DataFrame:
    """Filter to one calendar month (January by default) to get annual snapshots."""
    return df.filter(F.month(column) == month)
