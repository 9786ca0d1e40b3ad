"""Tests for applying user-defined functions to grouped data."""

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.grouped import (
    grouped_apply,
    grouped_reduce,
    grouped_transform,
)
from factorloom.operators.ranking import top_row_per_group
from tests.support import assert_same_rows, make_df, setting

LARGE_INT = 2**60 + 1


@pytest.fixture(autouse=True, params=[2, 10_000])
def batch_size(request, spark):
    """Run each test with groups spanning several Arrow batches and with groups sharing one."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", request.param):
        yield


@pytest.fixture
def rows(spark):
    records = [
        ("a", 2, 5.0, LARGE_INT),
        ("a", 1, 1.0, None),
        ("a", 3, None, LARGE_INT),
        (None, 1, 7.0, 0),
    ]
    return make_df(spark, "g string, t int, x double, other long", records)


def test_apply_matches_native_operator(spark):
    rng = np.random.default_rng(0)
    df = make_df(
        spark,
        "g long, x double",
        list(zip(rng.integers(100, size=400), rng.random(400))),
    )
    top_df = grouped_apply(
        df, ["g"], lambda group, n: group.tail(n), df.schema, order="x", n=1
    )
    assert_same_rows(top_df, top_row_per_group(df, ["g"], [-df["x"]]))


def test_apply_allows_empty_results(rows):
    assert grouped_apply(rows, ["g"], lambda group: group[:0], rows.schema).count() == 0
    assert (
        grouped_apply(rows, ["g"], lambda group: group[1:], "g string, t int").count()
        == 2
    )


def test_transform_sorts_rows_and_preserves_other_columns(rows):
    cumsum_df = grouped_transform(
        rows, ["g"], "t", ["x"], lambda series: series.cumsum()
    )
    assert cumsum_df.orderBy("g", "t").collect() == [
        (None, 1, 7.0, 0),
        ("a", 1, 1.0, None),
        ("a", 2, 6.0, LARGE_INT),
        ("a", 3, None, LARGE_INT),
    ]


def test_transform_raises_on_length_mismatch(rows):
    with pytest.raises(Exception, match="got 1 values of x for 3 rows"):
        grouped_transform(rows, ["g"], "t", ["x"], lambda series: series[:1]).collect()


def test_reduce_returns_declared_type(rows):
    def describe(times, values):
        return f"{times.tolist()} {values.count()}"

    reduced_df = grouped_reduce(
        rows, ["g"], "t", ["t", "x"], describe, "text", "string"
    )
    assert reduced_df.orderBy("g").collect() == [(None, "[1] 1"), ("a", "[1, 2, 3] 2")]


def test_groups_in_single_partition_match_serial_loop(spark):
    def to_strings(values):
        return [np.nan if pd.isna(value) else str(value) for value in values]

    groups = {1: [LARGE_INT, 10001], 2: [None, LARGE_INT, 10001], 3: [10001]}
    records = [
        (g, t, value) for g, values in groups.items() for t, value in enumerate(values)
    ]
    string_records = [
        (g, t, None if value is None else str(value)) for g, t, value in records
    ]
    df = make_df(spark, "g int, t int, v long", records)
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        identity_df = grouped_apply(df, ["g"], lambda group: group, df.schema, "t")
        assert identity_df.orderBy("g", "t").collect() == records
        transformed_df = grouped_transform(
            df, ["g"], "t", ["v"], to_strings, dtype="string"
        )
        assert transformed_df.orderBy("g", "t").collect() == string_records
        reduced_df = grouped_reduce(
            df, ["g"], "t", ["v"], lambda v: to_strings(v)[0], "v", "string"
        )
        assert reduced_df.orderBy("g").collect() == [
            (1, str(LARGE_INT)),
            (2, None),
            (3, "10001"),
        ]
