"""Panel joins: equi-joins, semi/anti joins, mixed-frequency joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    struct,
    when,
)

from factorloom.buckets import buckets_needed, copartition_tables
from factorloom.functions.aggregates import sum_or_zero
from factorloom.operators.reshape import union_labelled
from factorloom.operators.skew import MAX_BROADCAST_KEYS, key_counts, salted_join
from factorloom.session import materialize
from factorloom.sources.schemas import PANEL_KEY


def join_panels(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = PANEL_KEY,
    lsuffix: str = "",
    rsuffix: str = "_fund",
) -> DataFrame:
    """Run a many-to-many left join, adding suffixes to overlapping non-key columns."""
    left, right = _suffix_overlapping_columns(left, right, keys, lsuffix, rsuffix)
    return salted_join(left, right, keys, "left", many_to_many=True)


def joined_row_count(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Compute the :func:`join_panels` row count from per-key counts, without running the join."""
    rows_per_key = col("n_left") * greatest("n_right", lit(1))
    return key_counts(left, right, keys).agg(sum_or_zero(rows_per_key).alias("n_rows"))


def join_monthly_series(
    panel: DataFrame, series: DataFrame, on: str = "month_end"
) -> DataFrame:
    """Left-join a monthly series. With one row per month, it is small enough to broadcast."""
    value_columns = [name for name in series.columns if name != on]
    return panel.join(broadcast(series), on, "left").select(
        *panel.columns, *value_columns
    )


def restrict_to_universe(
    df: DataFrame, universe: DataFrame, exclude: bool = False
) -> DataFrame:
    """Keep rows whose keys are in ``universe``, or drop them if ``exclude`` is set.

    ``universe`` must contain only the join keys (id or date columns). A small set of distinct
    keys is broadcast to avoid shuffling ``df``; a larger set uses a salted join.
    """
    keys = universe.columns
    how = "left_anti" if exclude else "left_semi"
    distinct_keys = materialize(universe.distinct())
    return join_lookup_table(df, distinct_keys, keys, how).select(*df.columns)


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a salted join otherwise.

    ``lookup`` should be materialized and have one narrow row per key.
    """
    if lookup.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, tasks=buckets_needed(df))


def merge_mixed_frequency(
    monthly: DataFrame,
    quarterly: DataFrame,
    fill_columns: Sequence[str] | None = None,
    rsuffix: str = "_fund",
) -> DataFrame:
    """Merge quarterly data into a monthly panel and forward-fill each column.

    Both tables must be unique on company and month. The result has one row per monthly row. A
    quarterly row matches on its own month and is dropped if unmatched. Forward filling has no
    staleness limit and covers all columns, including monthly ones, unless ``fill_columns`` is set.
    Quarters are dated by period end rather than publication, so the result has look-ahead bias.

    This uses a union and a per-company window instead of a join. Quarterly rows are filled first,
    while the row count is low, and then propagated to later months as a single struct, so the wide
    result is never shuffled or sorted. The keys of ``monthly`` are read twice.
    """
    monthly, quarterly = _suffix_overlapping_columns(
        monthly, quarterly, PANEL_KEY, "", rsuffix
    )
    window = _company_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def forward_fill(df: DataFrame) -> list[Column | str]:
        return [
            (
                last(name, ignorenulls=True).over(window).alias(name)
                if should_fill(name)
                else name
            )
            for name in df.columns
            if name not in PANEL_KEY
        ]

    def should_fill(name: str) -> bool:
        return fill_columns is None or name in fill_columns

    # A struct keeps monthly rows narrow in the sort: each gets one null instead of one per column.
    packed = quarterly.select(*PANEL_KEY, struct("*").alias("_quarter"))
    quarter_fields = [
        f"_quarter.{name}" for name in quarterly.columns if name not in PANEL_KEY
    ]
    filled_quarters = (
        _union_by_company(monthly.select(*PANEL_KEY), packed)
        .withColumn("_next_month", lead("month_end").over(_company_history_window()))
        .filter("not _is_panel and _next_month = month_end")
        .select(*PANEL_KEY, "_is_panel", *quarter_fields)
        .select(
            *PANEL_KEY, struct("month_end", *forward_fill(quarterly)).alias("_quarter")
        )
    )
    latest_quarter = last("_quarter", ignorenulls=True).over(window).alias("_quarter")
    exact_match = when(col("_quarter.month_end") == col("month_end"), col("_quarter"))
    return (
        _union_by_company(monthly, filled_quarters)
        .select(*PANEL_KEY, *forward_fill(monthly), latest_quarter, "_is_panel")
        .filter("_is_panel")
        .select(
            *monthly.columns,
            *(
                (
                    f"_quarter.{name}"
                    if should_fill(name)
                    else exact_match[name].alias(name)
                )
                for name in quarterly.columns
                if name not in PANEL_KEY
            ),
        )
    )


def as_of_join(
    panel: DataFrame, facts: DataFrame, known_on: str, version: str
) -> DataFrame:
    """Join each panel row to its company's highest-``version`` fact available as of that month.

    A fact is available from its ``known_on`` date; a late-arriving lower version never replaces a
    higher one. All joined columns come from the same fact, including nulls. Facts must be unique
    on company and ``version``. Each table is shuffled once, with no intermediate row explosion.
    """
    fields = [
        name for name in facts.columns if name not in ("company_id", known_on, version)
    ]
    events = facts.filter(isnotnull(known_on)).select(
        "company_id",
        col(known_on).alias("month_end"),
        struct(version, *fields).alias("_fact"),
    )
    window = _company_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _union_by_company(panel, events)
        .withColumn("_fact", F.max("_fact").over(window))
        .filter("_is_panel")
        .select(*panel.columns, "_fact.*")
    )


def _union_by_company(panel: DataFrame, other: DataFrame) -> DataFrame:
    """Co-partition by company and union. An input already partitioned that way is not shuffled."""
    panel, other = copartition_tables("company_id", panel, other)
    return union_labelled("_is_panel", {True: panel, False: other})


def _company_history_window() -> WindowSpec:
    """Return a per-company window ordered by date, with the panel row last on each date."""
    return Window.partitionBy("company_id").orderBy("month_end", "_is_panel")


def _suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lsuffix: str, rsuffix: str
) -> tuple[DataFrame, DataFrame]:
    overlap = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    if overlap and lsuffix == rsuffix:
        raise ValueError(
            f"the columns {overlap} are on both sides and need different suffixes"
        )
    return (
        left.withColumnsRenamed({name: name + lsuffix for name in overlap}),
        right.withColumnsRenamed({name: name + rsuffix for name in overlap}),
    )
