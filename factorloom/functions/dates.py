"""Calendar arithmetic on month ends."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    date_sub,
    floor,
    last_day,
    lit,
    month,
    unix_seconds,
    year,
)

from factorloom.functions import ColumnOrName, as_column

# Estimation windows are measured in average Gregorian years and months.
DAYS_PER_YEAR = 365.2425
DAYS_PER_MONTH = DAYS_PER_YEAR / 12

_SECONDS_PER_DAY = 86_400
_EPOCH = dt.date(1970, 1, 1)


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so differences count calendar months."""
    return (year(date) - _EPOCH.year) * 12 + month(date) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` to its month-end date."""
    return last_day(add_months(lit(_EPOCH), as_column(month_index)))


def shift_months(date: ColumnOrName, months: int | Column) -> Column:
    """Add ``months`` to the date and return the last day of the resulting month."""
    return last_day(add_months(date, months))


def window_days(months: float) -> int:
    """Convert average-length months to whole days, e.g. 1,826 for five years."""
    return math.floor(months * DAYS_PER_MONTH)


def gap_days(months: int) -> int:
    """Return the threshold in days for testing if two month ends are at least ``months`` apart."""
    return max(0, window_days(months - 0.5))


def window_bounds(
    target_date: ColumnOrName, years: float, gap_months: int
) -> tuple[Column, Column]:
    """Return the first and last month ends of the training window for ``target_date``.

    The window starts within ``years`` of the target and ends ``gap_months`` before the target.
    """
    return last_day(date_sub(target_date, window_days(12 * years))), shift_months(
        target_date, -gap_months
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
