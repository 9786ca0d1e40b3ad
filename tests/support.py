"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import calendar
import datetime as dt
import importlib
import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom import TableStore
from factorloom.queries.catalog import Query


def month_end(year: int, month: int) -> dt.date:
    """Return the last day of the month; months above 12 roll over into later years."""
    year = year + (month - 1) // 12
    month = (month - 1) % 12 + 1
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_column(
    df: DataFrame, column: str, order_by: str | list[str] = "month_end"
) -> list:
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def only_one_partition_used(store: TableStore, **partitions: int) -> Iterator[None]:
    """Assert that the block reads or overwrites only the given partition of each table.

    Files in the other partitions are temporarily corrupted so that reading them fails.
    """
    other_files = {
        name: set(store.read(name).inputFiles())
        - set(store.read(name, [partition]).inputFiles())
        for name, partition in partitions.items()
    }
    paths = [
        Path(unquote(urlparse(uri).path))
        for uris in other_files.values()
        for uri in uris
    ]
    original_contents = [path.read_bytes() for path in paths]
    for path in paths:
        path.write_bytes(b"not Parquet")
    yield
    for path, content in zip(paths, original_contents):
        path.write_bytes(content)
    assert all(
        uris and uris < set(store.read(name).inputFiles())
        for name, uris in other_files.items()
    )


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a catalog query, or None if it has none."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of ``sql`` on the tables in ``data_dir``."""
    assert_same_rows(actual, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with rtol=1e-9 and atol=1e-10. Nulls must match exactly.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-10,
                equal_nan=True,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} of {len(matches)} rows:\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to ignore rounding noise."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    sort_keys = [c for c in columns if not pa.types.is_floating(c.type)]
    sort_keys += [
        c.cast(pa.float32(), safe=False)
        for c in columns
        if pa.types.is_floating(c.type)
    ]
    names = [str(i) for i in range(len(sort_keys))]
    indices = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return pa.table(columns, table.column_names).take(indices)
