"""DataFrame-level window operators. See ``functions.series`` for column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from factorloom.buckets import repartition_by_keys
from factorloom.functions import ColumnOrName
from factorloom.functions.moments import merge_moments, pair_moments
from factorloom.functions.numeric import any_null
from factorloom.functions.series import COMPANY, Timeline
from factorloom.operators.skew import SkewAwareGrouping


def forward_fill(
    df: DataFrame, columns: Sequence[str], timeline: Timeline = COMPANY
) -> DataFrame:
    """Replace nulls with the column's previous non-null value; leading nulls remain."""
    return df.withColumns({name: timeline.forward_fill(name) for name in columns})


def ytd_to_periodic(
    df: DataFrame,
    columns: Sequence[str],
    year_grouping: SkewAwareGrouping,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Convert year-to-date totals to per-period flows within each group of ``year_grouping``.

    A column that is null throughout a year stays null, and rows with a null grouping key get null
    flows. Otherwise nulls are treated as 0, so 10, null, 45 gives 10, -10, 45 and a year's flows
    always sum to its last total.
    """
    windowed = year_grouping.with_previous(
        df, order, {f"_previous_{name}": name for name in columns}
    )
    windowed = year_grouping.with_totals(
        windowed, {f"_reported_{name}": count(name) for name in columns}
    )
    has_year_key = ~any_null(year_grouping.keys)
    zero = lit(0.0)
    flows = {
        name: when(
            has_year_key & (col(f"_reported_{name}") > 0),
            coalesce(name, zero) - coalesce(f"_previous_{name}", zero),
        ).alias(name)
        for name in columns
    }
    return windowed.select(*(flows.get(name, name) for name in df.columns))


def with_trailing_moments(
    df: DataFrame,
    x: str,
    y: str,
    output_column: str,
    timeline: Timeline,
    far: int,
    near: int = 1,
) -> DataFrame:
    """Add the ``pair_moments`` of the entity's rows dated ``near`` to ``far`` days earlier.

    Spark re-aggregates a sliding frame for every row, which is slow for multi-year windows. Instead,
    time is split into frame-length blocks, so every frame is a prefix of one block plus a suffix of
    the previous one. Each row is also replicated into the next block as history, making both parts
    expanding frames that need only one incremental update per row.
    """
    day = unix_date(timeline.order)
    frame_days = far - near + 1
    row_block = floor(day / frame_days)
    frame_end_block = floor((day - near) / frame_days)
    blocks = sequence(frame_end_block, row_block + 1)
    exploded = repartition_by_keys(df, timeline.by).withColumn(
        "_block", explode(blocks)
    )

    block_window = Window.partitionBy(*timeline.by, "_block")
    is_current_block = col("_block") == row_block
    is_previous_block = col("_block") > row_block
    last_day_used = when(is_previous_block, day + far).otherwise(day)
    suffix_window = block_window.orderBy(last_day_used.desc()).rangeBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy(day).rangeBetween(
        Window.unboundedPreceding, -near
    )
    partial_moments = {
        "_older": pair_moments(when(is_previous_block, col(x)), y, suffix_window),
        "_newer": pair_moments(when(is_current_block, col(x)), y, prefix_window),
    }
    return (
        exploded.withColumns(partial_moments)
        .filter(col("_block") == frame_end_block)
        .select(*df.columns, merge_moments("_older", "_newer").alias(output_column))
    )
