"""Generators for input tables with synthetic data quality issues."""

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from factorloom.sources.schemas import TABLES
from tests.support import make_arrow_table, month_end

_EDGE_CASE_VALUES = {
    pa.float64(): [None, np.nan, np.inf, -np.inf, 0.0, -0.0, -2.5],
    pa.int64(): [None],
    pa.string(): [None, "", " ", "é\U0001f4c8", "1e3"],
}
_NON_NULL_COLUMNS = {
    "permno",
    "gvkey",
    "company_id",
    "security_id",
    "series_id",
    "request_id",
}
_UNCORRUPTED_TABLES = {"security_updates", "security_lines", "index_lines"}
_TABLES_ALLOWING_DUPLICATES = {"security_months", "security_updates", "fund_quarters"}
_EDGE_CASE_RATE = 0.001
_NUM_FILES = 4


def write_corrupted_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, injecting edge-case values and shuffling the rows across several files.

    In tables that allow duplicates, a third of the output rows are copies of a single row.
    """
    rng = np.random.default_rng(11)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name not in _UNCORRUPTED_TABLES:
            columns = [_inject_edge_cases(table, field, rng) for field in table.schema]
            table = pa.table(columns, table.column_names)
        indices = np.arange(table.num_rows)
        if name in _TABLES_ALLOWING_DUPLICATES:
            indices = np.append(indices, np.full(len(indices) // 2, len(indices) // 2))

        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for i, part_indices in enumerate(
            np.array_split(rng.permutation(indices), _NUM_FILES)
        ):
            pq.write_table(table.take(part_indices), table_dir / f"part-{i}.parquet")


def write_low_cardinality_tables(target_dir: Path) -> None:
    """Write small, low-cardinality tables so that ties, nulls and zeros occur in every group."""
    rng = random.Random(12)
    months = [month_end(2016, month) for month in range(6, 27)]
    dates = [
        None,
        "n/a",
        *(f"{m.year}/{m.month}/{day}" for m in months for day in (1, 28)),
    ]
    values_by_type = {
        "double": [None, np.nan, -1.0, 0.0, 1.0, 1.0, 2.0, 4.0],
        "bigint": [None, 0, 1, 1, 2],
        "string": [None, "", "A", "a", "\uff21", "\U0001d400"],
        "timestamp": [dt.datetime(2018, 2, day, tzinfo=dt.UTC) for day in (1, 2)],
    }
    values_by_column = {
        **dict.fromkeys(["permco", "lpermco"], [None, *range(20)]),
        **dict.fromkeys(["permno", "gvkey"], range(3)),
        **dict.fromkeys(["trade_date", "datadate", "rdq"], dates),
        "shrcd": [10, 11, 11, 73],
        "shrout": [None, 0, 1_000_000, 2_000_000],
        "ret": [None, "C", "0", "-1", ".5", ".25"],
    }
    overrides_by_table = {
        "company_months": [
            {"company_id": company, "month_end": month, "ret": rng.gauss(0, 0.1)}
            for company in range(180)
            for month in months
            if rng.random() < 0.95
        ],
        "security_updates": [{"update_id": i, "permno": i % 2} for i in range(100)],
        "ticker_requests": [{"request_id": i} for i in range(20)],
        "security_months": [{}] * 2000,
        "fund_quarters": [{}] * 1000,
    }
    for name, schema in TABLES.items():
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        pools = {
            column: values_by_column.get(column, values_by_type.get(dtype))
            for column, dtype in dtypes.items()
        }
        rows = [
            {column: rng.choice(pool) for column, pool in pools.items() if pool}
            | overrides
            for overrides in overrides_by_table.get(name, [])
        ]
        pq.write_table(make_arrow_table(schema, rows), target_dir / f"{name}.parquet")


def _inject_edge_cases(
    table: pa.Table, field: pa.Field, rng: np.random.Generator
) -> pa.ChunkedArray:
    values = table[field.name]
    if field.name not in _NON_NULL_COLUMNS:
        for edge_value in _EDGE_CASE_VALUES.get(field.type, []):
            mask = rng.random(len(values)) < _EDGE_CASE_RATE
            values = pc.if_else(mask, pa.scalar(edge_value, field.type), values)
    return values
