"""Apply a user-defined pandas function to each group.

These are the extension points for logic that cannot be written as Spark expressions. Each group
is loaded into a single task, so choose keys with bounded group sizes, such as a company's monthly
history.

Groups are converted to pandas independently, so they cannot affect each other. Integer columns
with nulls use a pandas nullable dtype to avoid losing precision. NaN in the results is converted
to null.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from factorloom.operators.skew import fan_out

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Columns = pd.DataFrame | Mapping[str, Sequence[Any]]


def grouped_apply(
    df: DataFrame,
    by: Sequence[str],
    function: Callable[..., _Columns],
    schema: StructType | str,
    order: str | None = None,
    **kwargs: Any,
) -> DataFrame:
    """Call ``function(group, **kwargs)`` per group to produce any number of rows in ``schema``.

    The function may return a pandas DataFrame or a dict of columns, which is several times cheaper.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def apply_to_group(group: pa.Table) -> _Columns:
        pdf = pd.DataFrame({name: _values(group[name]) for name in group.column_names})
        return function(pdf, **kwargs)

    return _map_groups(df, by, order, apply_to_group, schema)


def grouped_transform(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    function: Callable[[pd.Series], Sequence[Any]],
    suffix: str = "",
    dtype: str = "double",
) -> DataFrame:
    """Apply a length-preserving function to each of ``columns`` within each group.

    Results overwrite the input columns, or are added as new columns if ``suffix`` is set. NaN
    becomes null. Other columns stay in Arrow and pass through unchanged. A length mismatch fails
    the job.
    """
    fields = {field.name: field for field in df.schema}
    fields |= {
        c + suffix: StructField(c + suffix, DataType.fromDDL(dtype)) for c in columns
    }

    def transform_group(group: pa.Table) -> _Columns:
        output = dict(zip(group.column_names, group.columns))
        for name in columns:
            values = output[name + suffix] = function(_to_series(group, name))
            if len(values) != len(group):
                raise ValueError(
                    f"got {len(values)} values of {name} for {len(group)} rows"
                )
        return output

    return _map_groups(
        df, by, order, transform_group, StructType(list(fields.values()))
    )


def grouped_reduce(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    function: Callable[..., Any],
    name: str,
    dtype: str,
) -> DataFrame:
    """Reduce each group to one value of ``dtype``; ``function`` receives one series per column."""
    schema = StructType(
        [*(df.schema[k] for k in by), StructField(name, DataType.fromDDL(dtype))]
    )

    def reduce_group(group: pa.Table) -> _Columns:
        value = function(*(_to_series(group, column) for column in columns))
        return {key: group[key][:1] for key in by} | {name: [value]}

    projected = df.select(*dict.fromkeys([*by, order, *columns]))
    return _map_groups(projected, by, order, reduce_group, schema)


def _map_groups(
    df: DataFrame,
    by: Sequence[str],
    order: str | None,
    group_fn: Callable[[pa.Table], _Columns],
    schema: StructType,
) -> DataFrame:
    """Apply ``group_fn``, which returns columns by name, to each optionally sorted group."""
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        output = group_fn(
            group.sort_by(order, null_placement="at_start") if order else group
        )
        if not any(len(output[name]) for name in output):
            return arrow_schema.empty_table()
        arrays = [_to_arrow(output[field.name], field.type) for field in arrow_schema]
        return pa.table(arrays, schema=arrow_schema)

    return fan_out(df, by).groupBy(*by).applyInArrow(process_group, schema)


def _to_series(group: pa.Table, name: str) -> pd.Series:
    return pd.Series(_values(group[name]), name=name, copy=True)


def _values(column: pa.ChunkedArray) -> Any:
    if pa.types.is_integer(column.type) and column.null_count:
        return pd.arrays.IntegerArray(
            column.fill_null(0).to_numpy(), column.is_null().to_numpy()
        )
    return (
        column.to_pandas() if pa.types.is_temporal(column.type) else column.to_numpy()
    )


def _to_arrow(values: Any, dtype: pa.DataType) -> pa.Array | pa.ChunkedArray:
    if isinstance(values, pa.ChunkedArray):
        return values.cast(dtype)
    return pa.array(values, dtype, from_pandas=True)
