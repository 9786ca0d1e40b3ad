"""Window expressions over each entity's monthly time series."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, last, when

from factorloom.functions import ColumnOrName, as_column
from factorloom.functions.dates import month_number
from factorloom.functions.numeric import log_return

# Spark's built-in sliding frame is fastest up to this many rows.
_SHORT_FRAME_ROWS = 48


@dataclass(frozen=True)
class Timeline:
    """Windows partitioned by ``by`` and sorted by ``order``. Offsets count rows, not months.

    Use it on tables with one row per entity and month. The date range then bounds the size of each
    window partition regardless of table size, and all expressions of a timeline share one shuffle
    and one sort. For unbounded groups, use ``operators.skew.SkewAwareGrouping``.
    """

    by: tuple[str, ...]
    order: str = "month_end"

    @property
    def window(self) -> WindowSpec:
        """The ordered window, without an explicit frame."""
        return Window.partitionBy(*self.by).orderBy(self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The frame of all rows up to and including the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """The frame of all rows strictly before the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def from_now(self) -> WindowSpec:
        """The frame of the current row and all following rows.

        Implemented as an expanding frame in descending order, which Spark evaluates incrementally;
        it would recompute a shrinking frame for every row.
        """
        desc_window = Window.partitionBy(*self.by).orderBy(desc(self.order))
        return desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """The frame covering the entity's entire history."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def lag(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return F.lag(value, offset).over(self.window)

    def lead(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row."""
        return F.lead(value, offset).over(self.window)

    def step(self) -> Column:
        """Return the number of calendar months since the previous row; null for the first row."""
        return month_number(self.order) - self.lag(month_number(self.order))

    def forward_fill(self, value: ColumnOrName) -> Column:
        """Fill nulls with the most recent non-null value, with no lookback limit."""
        return last(value, ignorenulls=True).over(self.so_far)

    def rolling_mean(self, value: ColumnOrName, window_size: int) -> Column:
        """Return the mean of the trailing ``window_size`` values; null if any is missing.

        The window includes the current row. Spark recomputes a sliding frame for every row, so
        large windows are built from lagged sums of small blocks. Unlike a running total, this
        leaves no rounding error from an outlier once it exits the window.
        """
        block_size = (
            window_size if window_size <= _SHORT_FRAME_ROWS else math.isqrt(window_size)
        )
        frame = self.window.rowsBetween(1 - block_size, Window.currentRow)
        block_sum = when(
            count(value).over(frame) == block_size, F.sum(value).over(frame)
        )
        if block_size == window_size:
            return block_sum / window_size
        covered_rows = window_size - window_size % block_size
        terms = [
            self.lag(block_sum, offset) for offset in range(0, covered_rows, block_size)
        ]
        terms += [
            self.lag(value, offset) for offset in range(covered_rows, window_size)
        ]
        return sum(terms[1:], terms[0]) / window_size

    def cumulative_log_return(self, ret: ColumnOrName) -> Column:
        """Return the running sum of ``ln(1 + ret)``.

        A return that is null or below -1 yields null and is excluded from the sum. A return of
        exactly -1 is a total loss, so the result is null from that row onward.
        """
        log_ret = log_return(ret)
        has_total_loss = bool_or(as_column(ret) == -1).over(self.so_far)
        return when(
            log_ret.isNotNull() & ~has_total_loss, F.sum(log_ret).over(self.so_far)
        )

    def rebase(self, value: ColumnOrName, anchor_date: dt.date) -> Column:
        """Subtract the entity's value on ``anchor_date``; null for all its rows if missing."""
        value = as_column(value)
        return value - F.max(when(col(self.order) == anchor_date, value)).over(
            self.whole
        )


COMPANY = Timeline(("company_id",))
SERIES = Timeline(("series_id",))
