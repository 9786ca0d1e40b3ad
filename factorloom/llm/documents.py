"""Shared helpers for text operators: document keys, Arrow UDF columns and span removal.

A document is identified by its id and text. Rows with the same id and text are treated as one
document and get the same result. Documents are ordered by id, nulls last; different texts with the
same id are distinguished and ordered by a 64-bit hash. Other columns are preserved unless an
operator overwrites them with an output column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEY = ("doc", "variant")
SPAN_SCHEMA = "doc long, variant long, start int, end int"

# Approximate bytes of text processed at a time. Bounds the size of a task's intermediate arrays.
SLICE_BYTES = 1 << 20

_MAX_ID = (1 << 63) - 1


def document_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return the non-null key columns ``doc`` and ``variant`` that identify and order documents."""
    doc = coalesce(col(id_col).cast("long"), lit(_MAX_ID))
    return doc.alias("doc"), xxhash64(utf8(text_col)).alias("variant")


def utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string").cast("binary"), lit(b""))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    output_col: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Left join ``results_df`` on the document key, adding it as the struct ``output_col``.

    Expects at most one result row per document. Unmatched documents get null.
    """
    doc, variant = document_key(id_col, text_col)
    join_condition = (doc == col(output_col)["doc"]) & (
        variant == col(output_col)["variant"]
    )
    return docs_df.join(
        results_df.select(struct("*").alias(output_col)), join_condition, "left"
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_BYTES`` of text, never splitting a text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def with_computed_columns(
    df: DataFrame,
    output_ddl: str,
    compute: Callable[[Iterator[list[pa.Array]]], Iterable[Iterable[Sequence]]],
    text_col: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``output_ddl``, sending only the text and ``extra_cols`` to Python.

    ``compute`` is called once per task with an iterator of input slices, whose first column is the
    text as bytes. For each slice, it yields the values of every output column.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        inputs = (
            batch[rows].flatten()
            for batch in batches
            for rows in iter_slices(batch.field(0))
        )
        for columns in compute(inputs):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    temp_col = unused_column_name(df)
    computed_df = df.withColumn(
        temp_col,
        arrow_udf(process_batches, schema)(struct(utf8(text_col), *extra_cols)),
    )
    return computed_df.withColumns(
        {field: col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)


def remove_spans(
    docs_df: DataFrame,
    spans_df: DataFrame,
    id_col: str,
    text_col: str,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove possibly overlapping byte ranges, given as ``SPAN_SCHEMA`` rows, from each document.

    Adds ``removed`` (the merged ranges), ``n_removed`` and ``kept`` (the remaining bytes). With
    ``whole_characters``, partially covered characters are removed too, so ``kept`` is valid UTF-8.
    """

    def remove_ranges(text: bytes, ranges: pa.ListScalar) -> tuple[list, int, bytes]:
        if not ranges.is_valid:
            return [], 0, text
        starts, lengths = np.divmod(ranges.values.to_numpy(), 1 << 32)
        ends = starts + lengths
        if whole_characters:
            is_continuation = np.frombuffer(text + b"\0", np.uint8) & 0xC0 == 0x80
            for _ in range(3):
                starts, ends = (
                    np.maximum(starts - is_continuation[starts], 0),
                    ends + is_continuation[ends],
                )
        starts, ends = np.sort(starts), np.sort(ends)
        gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gap)].tolist(),
            ends[np.append(gap, True)].tolist(),
        )
        remaining = b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
        return list(zip(starts, ends)), len(text) - len(remaining), remaining

    def compute(inputs):
        for texts, ranges in inputs:
            yield zip(*map(remove_ranges, texts.to_pylist(), ranges))

    # Pack each span into a long as (start, length). The JVM hashes a long by XORing its halves, so
    # packing (start, end) instead would cause hash collisions for nearly all spans of a text.
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end") - col("start")
    # A document has at most a few distinct spans per byte, so its text length bounds the set size.
    doc_spans_df = spans_df.groupBy(*KEY).agg(
        sort_array(collect_set(packed_span)).alias("spans")
    )
    temp_col = unused_column_name(docs_df)
    joined_df = join_document_results(docs_df, doc_spans_df, temp_col, id_col, text_col)
    output_ddl = (
        "removed array<struct<start: int, end: int>>, n_removed long, kept binary"
    )
    return with_computed_columns(
        joined_df, output_ddl, compute, text_col, col(temp_col)["spans"]
    ).drop(temp_col)
