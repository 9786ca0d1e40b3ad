"""Union, pivot and unpivot operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from factorloom.functions import ColumnOrName, as_column


def union_panels(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_labelled(label: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Apply :func:`union_panels`, prepending a ``label`` column identifying each row's source."""
    return union_panels(
        *(df.select(lit(key).alias(label), "*") for key, df in tables.items())
    )


def to_long(
    df: DataFrame,
    ids: Sequence[ColumnOrName],
    values: Mapping[object, ColumnOrName],
    label: str,
    value: str,
) -> DataFrame:
    """Unpivot ``values`` to long form, storing its keys in column ``label`` and keeping nulls."""
    stack_args = [
        arg for key, column in values.items() for arg in (lit(key), as_column(column))
    ]
    return df.select(*ids, stack(lit(len(values)), *stack_args).alias(label, value))


def to_wide(
    df: DataFrame, ids: Sequence[str], label: str, value: str, labels: Sequence[object]
) -> DataFrame:
    """Pivot to one column per entry of ``labels``. Rows must be unique on ``ids`` and ``label``."""
    return df.groupBy(*ids).agg(
        *(F.max(when(col(label) == key, col(value))).alias(str(key)) for key in labels)
    )
