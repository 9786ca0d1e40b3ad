"""Readers for vendor text files: delimited extracts and whitespace-aligned tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    split,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from factorloom.operators.selection import coerce_types
from factorloom.operators.skew import SkewAwareGrouping
from factorloom.session import materialize
from factorloom.sources.schemas import HEADER_ALIASES, get_columns_of_type


class ParsedLines(NamedTuple):
    """Parsing result: typed rows and the lines rejected as malformed."""

    rows: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``file_name`` and ``line_text``.

    Sort by ``split`` and ``position`` for file order; positions are consecutive within a split.
    """
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``line_no`` and ``line_text``, numbered from 1 across files in name order."""
    lines = read_lines(spark, path)
    sort_cols = ["file_name", "split", "position"]
    numbered = SkewAwareGrouping.measure(lines, ()).with_row_number(
        lines, sort_cols, "line_no"
    )
    return numbered.select("line_no", "line_text")


def parse_delimited(
    lines: DataFrame, schema: StructType, header: Sequence[str], sep: str = "\t"
) -> ParsedLines:
    """Split ``line_text`` into the columns of ``schema``, preserving other input columns.

    ``header`` lists the fields in file order. Blank lines and header lines (identified by their
    first field) are skipped wherever they occur. Quotes are treated as literal characters. Missing
    fields in truncated lines and unparseable values become null. Lines with too many fields are
    rejected, because their values may have shifted into the wrong columns.
    """
    field_indexes = {
        HEADER_ALIASES.get(h.lower(), h.lower()): i for i, h in enumerate(header)
    }
    missing_cols = [name for name in schema.names if name not in field_indexes]
    if missing_cols:
        raise ValueError(f"the header lacks the columns {missing_cols}")

    text = col("line_text")
    data_lines = lines.filter(
        (trim(text) != "") & (substring_index(text, sep, 1) != header[0])
    )
    is_malformed = _has_too_many_fields(header, sep)
    fields = split(text, re.escape(sep))
    return ParsedLines(
        rows=_cast_fields(
            data_lines.filter(~is_malformed), fields, schema, field_indexes
        ),
        rejected=data_lines.filter(is_malformed),
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = "\t"
) -> ParsedLines:
    """Read delimited files that start with a header, matching column names case-insensitively.

    Columns may appear in any order and include extras not in ``schema``, but all files must begin
    with the same header. Repeated headers are skipped even if malformed. For rejected lines,
    ``line_id`` is the line number in the source file.
    """
    lines = read_lines(spark, path)
    text = col("line_text")
    header_row = lines.filter((col("split") == 0) & (trim(text) != "")).first()
    header = header_row["line_text"].split(sep) if header_row else schema.names
    rows = parse_delimited(lines.select(text), schema, header, sep).rows

    split_summary = _summarize_splits(lines, header, sep)
    file_summary = split_summary.groupBy("file_name").agg(
        F.min("first_text"), F.min("first_header")
    )
    if (
        mismatch := file_summary.toDF("name", "text", "header")
        .filter("text is distinct from header")
        .first()
    ):
        raise ValueError(f"in {mismatch['name']} the header differs from {header}")
    reject_candidates = split_summary.select("line_id", "file_name", text)
    return ParsedLines(
        rows, parse_delimited(reject_candidates, schema, header, sep).rejected
    )


def parse_whitespace(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split ``line_text`` on runs of spaces and tabs, mapping the leading fields to ``schema``.

    Blank lines and header lines, which start with the first column's name, are skipped. Missing or
    unparseable values become null, extra fields are ignored and other input columns are preserved.
    """
    fields = split(btrim("line_text", lit(" \t")), r"[ \t]+")
    data_lines = lines.filter(~get(fields, 0).isin("", schema.names[0]))
    return _cast_fields(
        data_lines, fields, schema, {name: i for i, name in enumerate(schema.names)}
    )


def read_whitespace(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read whitespace-aligned files, recording the original row order in ``line_no``."""
    return parse_whitespace(read_numbered_lines(spark, path), schema)


def _has_too_many_fields(header: Sequence[str], sep: str) -> Column:
    return substring_index("line_text", sep, len(header)) != col("line_text")


def _summarize_splits(lines: DataFrame, header: Sequence[str], sep: str) -> DataFrame:
    """Aggregate to one row per split plus one per line with extra fields, to minimize the shuffle.

    ``line_id``, ``first_text`` and ``first_header`` are the file line numbers of each group's
    first line, first non-blank line and first exact header match, respectively.
    """
    text = col("line_text")
    position = col("position")
    is_malformed = _has_too_many_fields(header, sep)
    position_exprs = {
        "line_id": position,
        "first_text": when(trim(text) != "", position),
        "first_header": when(text == sep.join(header), position),
    }
    malformed_keys = when(is_malformed, position).alias("own"), when(
        is_malformed, text
    ).alias("line_text")
    split_summary = materialize(
        lines.groupBy("file_name", "split", *malformed_keys).agg(
            count("*").alias("n_lines"),
            *(F.min(expr).alias(name) for name, expr in position_exprs.items()),
        )
    )
    window = Window.partitionBy("file_name").orderBy("split")
    preceding_lines = F.sum("n_lines").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        coalesce(preceding_lines, lit(0))
        + 1
        - F.min("line_id").over(window.rangeBetween(0, 0))
    )
    return split_summary.withColumns(
        {name: col(name) + offset for name in position_exprs}
    )


def _cast_fields(
    lines: DataFrame, fields: Column, schema: StructType, field_indexes: dict[str, int]
) -> DataFrame:
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    raw_df = lines.select(*passthrough_cols, fields.alias("_fields")).select(
        *passthrough_cols,
        *(get("_fields", field_indexes[name]).alias(name) for name in schema.names),
    )
    return coerce_types(
        raw_df,
        floats=get_columns_of_type(schema, DoubleType),
        ints=get_columns_of_type(schema, LongType),
        texts=get_columns_of_type(schema, StringType),
    )
