"""Data quality checks for key uniqueness, conflicts, gaps, missing values and table sizes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from factorloom.functions.aggregates import sum_or_zero
from factorloom.functions.numeric import any_null
from factorloom.functions.parsing import null_if_empty
from factorloom.functions.series import COMPANY, Timeline
from factorloom.operators.reshape import to_long, union_labelled, union_panels
from factorloom.operators.skew import SkewAwareGrouping

_SKETCH_BITS = 14


class IntegrityError(ValueError):
    """Raised when a table violates a constraint that downstream stages depend on."""


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and any additional named aggregates.

    If ``count_column`` is set, only rows where it is non-null are counted.
    """
    aggregates = {"n_rows": count(count_column or "*"), **extra_aggs}
    key_counts = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return key_counts.filter(col("n_rows") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`IntegrityError`, with examples, if any key is duplicated."""
    examples = find_duplicate_keys(df, keys).orderBy(desc("n_rows")).take(3)
    if examples:
        raise IntegrityError(
            f"{list(keys)} repeats, for example {[r.asDict() for r in examples]}"
        )


def check_key_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row uniqueness report. Rows with any null key column count as ``n_keyless``."""
    has_null_key = any_null(keys)
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            sum_or_zero("count").alias("n_rows"),
            sum_or_zero(when(has_null_key, col("count"))).alias("n_keyless"),
            count_if(~has_null_key).alias("n_keys"),
        )
        .withColumn("is_unique", col("n_keys") == col("n_rows"))
    )


def with_key_count(
    df: DataFrame, keys: Sequence[str], name: str, count_column: str | None = None
) -> DataFrame:
    """Add a column with the per-key row count, or the non-null count of ``count_column`` if set."""
    return SkewAwareGrouping.measure(df, keys).with_totals(
        df, {name: count(count_column or "*")}
    )


def distinct_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count distinct non-null values (``n_values``) for each duplicate key and column.

    A column that is all null for a key produces no row. Only rows with duplicate keys are
    unpivoted, so the cost scales with the number of duplicates.
    """
    dtypes = dict(df.dtypes)
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    string_exprs = {
        name: (col(name) + 0.0 if dtypes[name] == "double" else col(name)).cast(
            "string"
        )
        for name in columns
    }
    duplicates = with_key_count(df, keys, "n_rows").filter(col("n_rows") > 1)
    return (
        to_long(duplicates, [*keys, "n_rows"], string_exprs, "column_name", "_text")
        .filter(isnotnull("_text"))
        .groupBy(*keys, "column_name")
        .agg(count_distinct("_text").alias("n_values"), F.max("n_rows").alias("n_rows"))
    )


def continuity_report(
    df: DataFrame,
    max_months: int = 1,
    timeline: Timeline = COMPANY,
    repeats: bool = False,
) -> DataFrame:
    """Report each entity's date range and the number of gaps longer than ``max_months``.

    If ``repeats`` is set, duplicate rows for a month are counted as ``n_repeats`` in the same pass.
    """
    return (
        df.withColumn("_step", timeline.step())
        .groupBy(*timeline.by)
        .agg(
            count("*").alias("n_rows"),
            F.min(timeline.order).alias("first_month"),
            F.max(timeline.order).alias("last_month"),
            F.max("_step").alias("max_step"),
            count_if(col("_step") > max_months).alias("n_gaps"),
            *([count_if(col("_step") == 0).alias("n_repeats")] if repeats else []),
        )
        .withColumn("is_continuous", col("n_gaps") == 0)
    )


def missing_share(
    df: DataFrame, by: Sequence[str], column: str, max_missing: float = 0.7
) -> DataFrame:
    """Compute each group's null rate for ``column``; it ``passes`` if at most ``max_missing``."""
    null_rate = col("n_missing") / col("n_rows")
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), count_if(isnull(column)).alias("n_missing"))
        .withColumns({"missing_share": null_rate, "passes": null_rate <= max_missing})
    )


def coercion_report(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count missing, parsed and unparseable values for each string column in a single scan."""
    exprs = {
        name: struct(
            count(null_if_empty(name)).alias("given"), count(parse(name)).alias("read")
        )
        for name, parse in parsers.items()
    }
    counts = df.agg(
        count("*").alias("n_rows"), *(e.alias(name) for name, e in exprs.items())
    )
    n_present = col("_tally.given")
    n_parsed = col("_tally.read")
    return to_long(
        counts, ["n_rows"], {n: n for n in parsers}, "column_name", "_tally"
    ).select(
        "column_name",
        "n_rows",
        (col("n_rows") - n_present).alias("n_missing"),
        n_parsed.alias("n_read"),
        (n_present - n_parsed).alias("n_failed"),
    )


def approx_distinct_counts(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_rows`` and approximate distinct counts per group.

    ``columns`` maps output names to input columns. Each estimate uses a fixed-size HyperLogLog
    sketch with a standard error under 1 percent.
    """
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS)).alias(name)
        for name, column in columns.items()
    )
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *estimates)


def compare_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Diff two table versions, returning each key's ``status`` and new and old ``columns`` values.

    This is a full outer join implemented as a union and aggregation. When the inputs are bucketed
    by only part of the key, Spark shuffles both for a join but can group them without a shuffle.
    """
    before = old.select(*keys, struct(*columns).alias("old"))
    after = new.select(*keys, struct(*columns).alias("new"))
    status = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("kept")
    )
    old_columns = (col("old")[name].alias(f"old_{name}") for name in columns)
    null_key_side = when(any_null(keys), isnull("old"))
    joined = (
        union_panels(after, before)
        .groupBy(*keys, null_key_side)
        .agg(*(collect_list(side).alias(side) for side in ("old", "new")))
        .withColumn("old", explode_outer("old"))
        .withColumn("new", explode_outer("new"))
    )
    return joined.select(*keys, status.alias("status"), "new.*", *old_columns)


def table_shape(
    tables: Mapping[str, DataFrame],
    label: str = "stage",
    **precomputed_counts: DataFrame,
) -> DataFrame:
    """Return the row, column and cell counts of each named table.

    ``precomputed_counts`` supplies row counts, as single-value DataFrames, for tables that are
    expensive to compute.
    """
    counts = {
        name: df.agg(count("*")) for name, df in tables.items()
    } | precomputed_counts
    shapes = {
        name: counts[name].toDF("n_rows").withColumn("n_columns", lit(len(df.columns)))
        for name, df in tables.items()
    }
    return union_labelled(label, shapes).withColumn(
        "n_cells", col("n_rows") * col("n_columns")
    )
