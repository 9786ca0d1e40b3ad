"""Aggregate expressions that select or combine rows.

All support map-side partial aggregation, so even a large group shuffles only one row per input
partition. They can also be used in stateful streaming aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from factorloom.functions import ColumnOrName, as_column, quoted
from factorloom.functions.numeric import positive_or_null


def top_row(
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    where: Column | None = None,
) -> Column:
    """Return the group's first row by ``order_by`` as a struct containing ``columns``.

    Rows sort ascending with nulls last; negate a value to sort descending. Ties are broken by
    ``columns`` in order, so the result is independent of input order. Two results computed
    with the same arguments can be merged with ``least``.
    """
    fields = []
    for i, sort_key in enumerate(order_by):
        fields += [isnull(sort_key), as_column(sort_key).alias(f"_rank{i}")]
    for name in map(quoted, columns):
        fields += [expr(f"{name} is null"), expr(name)]
    row = struct(*fields)
    return F.min(row if where is None else when(where, row))


def latest_value(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the last non-null value by ``order_by``."""
    return max_by(value, when(isnotnull(value), as_column(order_by)))


def earliest_value(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null value by ``order_by``."""
    return min_by(value, when(isnotnull(value), as_column(order_by)))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of non-null pairs; null unless their total weight is positive."""
    value = as_column(value)
    weight = as_column(weight)
    return F.sum(value * weight) / positive_or_null(
        F.sum(when(value.isNotNull(), weight))
    )
