"""Skew-aware joins and window operators.

Aggregations need no skew handling, since Spark partially aggregates before the shuffle. A join or
window sends every row of a key to one task. These operators first count rows per key, in a pass
that reads only the key columns. If no key exceeds the session's group row limit, they use a
standard join or window; otherwise they distribute the hot keys across many tasks. The result is
the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from factorloom.buckets import get_bucket_count, buckets_needed, repartition_by_keys
from factorloom.functions import ColumnOrName
from factorloom.operators.reshape import union_labelled, union_panels
from factorloom.session import group_row_limit, materialize, shuffle_partitions

# Maximum number of keys to broadcast, roughly tens of megabytes per executor.
MAX_BROADCAST_KEYS = 2_000_000

# Number of salt values per key in the first stage of a two-stage operator.
_SALTS = 64


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys over the group row limit with their slice counts, or None if there are none.

    ``_key`` is a struct, which allows null-safe key matching.
    """
    return _filter_hot_keys(df.groupBy(*keys).agg(count("*").alias("_rows")), keys)


def key_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per join key as ``n_left`` and ``n_right``, ignoring null keys on the right."""
    sides = {True: left.select(*keys), False: right.select(*keys).dropna()}
    is_left = col("_is_left")
    return (
        union_labelled("_is_left", sides)
        .groupBy(*keys)
        .agg(count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right"))
    )


def broadcast_if_few(df: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint if ``n_keys`` is within the limit. Assumes one small row per key."""
    return broadcast(df) if n_keys <= MAX_BROADCAST_KEYS else df


def group_key(keys: Sequence[str]) -> Column:
    """Build a composite key with null-safe equality, matching ``groupBy`` semantics."""
    return struct(*keys) if keys else lit(0)


def salt() -> Column:
    """Return a salt that distributes a key across tasks and is stable across task retries."""
    return spark_partition_id() % _SALTS


def drop_duplicates_salted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with equal keys are identical.

    In streaming, Spark shuffles every duplicate, so a salted stage partially deduplicates first.
    """
    if df.isStreaming:
        df = (
            df.withColumn("_salt", salt())
            .dropDuplicates([*keys, "_salt"])
            .drop("_salt")
        )
    return df.dropDuplicates(list(keys))


def colocate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that later, finer-grained aggregations share one shuffle.

    If a key is hot, ``df`` is returned unchanged and each aggregation does a map-side combine
    before its own shuffle.
    """
    return df.repartition(*keys) if find_hot_keys(df, keys) is None else df


def combine_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate groups within ``keys`` and return the result partitioned by those keys.

    Rows of regular keys are shuffled once, for both the aggregation and downstream operations.
    Rows of hot keys are aggregated across the cluster first, and only the results move to one task.
    The bucket count is derived from the size of ``df`` unless one is already set for the keys.
    """
    if df.isStreaming:
        return aggregate(df)
    hot_keys = find_hot_keys(df, keys)
    n_buckets = get_bucket_count(df, keys[0]) or buckets_needed(df)
    if hot_keys is None:
        return aggregate(repartition_by_keys(df, keys, n_buckets))
    hot_keys = broadcast_if_few(hot_keys, hot_keys.count())
    on = group_key(keys) == col("_key")
    regular = aggregate(
        repartition_by_keys(df.join(hot_keys, on, "left_anti"), keys, n_buckets)
    )
    skewed = aggregate(df.join(hot_keys, on, "left_semi"))
    return regular.unionByName(repartition_by_keys(skewed, keys, n_buckets))


def fan_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into all shuffle partitions, for a stage that sorts or runs Python.

    Adaptive query execution would coalesce partitions by byte size, which understates such work.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "left",
    many_to_many: bool = False,
    left_counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run an equi-join that salts hot keys into slices and replicates matching rows to each.

    The right side is assumed to have few rows per key. With ``many_to_many`` it may have any
    number, and hot keys are identified by their join output size.

    ``left_counts`` supplies a precomputed ``count`` of left rows per key and may omit rare keys.
    ``tasks`` overrides the session's shuffle partition count. Both are ignored with
    ``many_to_many``.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks is not None:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if many_to_many:
        return _grid_join(left, right, keys, how)
    if left_counts is None:
        hot_keys = find_hot_keys(left, keys)
    else:
        hot_keys = _filter_hot_keys(
            left_counts.withColumnRenamed("count", "_rows"), keys
        )
    if hot_keys is None:
        return join(left, right, list(keys))

    hot_keys = broadcast_if_few(hot_keys, hot_keys.count())
    # Including the partition id keeps exact duplicates as distributed as they were in the input,
    # and the hash is stable across task retries.
    salt_hash = _assign_slice(
        xxhash64(_row_hash(left), spark_partition_id()), "_slices"
    )
    left = _mark_hot_keys(left, keys, hot_keys).withColumn("_slices", salt_hash)
    right = _mark_hot_keys(right, keys, hot_keys).withColumn(
        "_slices", _explode_slices("_slices")
    )
    return join(left, right, [*keys, "_slices"]).drop("_slices")


def _grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted on both sides, so each slice pair yields about the row limit."""
    if how not in ("inner", "left"):
        raise ValueError("make the right side distinct for a semi or anti join")
    limit = group_row_limit(left.sparkSession)
    n_left, n_right = (greatest(name, lit(1.0)) for name in ("n_left", "n_right"))

    def count_slices(n_rows: Column, n_other_rows: Column) -> Column:
        return ceil(n_rows / greatest(lit(math.sqrt(limit)), limit / n_other_rows))

    hot_keys = _materialize_if_nonempty(
        key_counts(left, right, keys)
        .filter(n_left * n_right > limit)
        .select(
            group_key(keys),
            count_slices(n_left, n_right),
            count_slices(n_right, n_left),
        )
        .toDF("_key", "_down", "_across")
    )
    if hot_keys is None:
        return left.join(right, list(keys), how)
    hot_keys, on = broadcast_if_few(hot_keys, hot_keys.count()), [
        *keys,
        "_down",
        "_across",
    ]

    def add_salts(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        # Assign slices round-robin, which also distributes exact duplicates. Sorting keeps the
        # assignment deterministic across task retries, regardless of input order.
        row_index = monotonically_increasing_id() + spark_partition_id()
        ordered = _mark_hot_keys(df, keys, hot_keys).sortWithinPartitions(
            *keys, _row_hash(df)
        )
        salted = ordered.withColumn(salt_column, _assign_slice(row_index, salt_column))
        return fan_out(
            salted.withColumn(replica_column, _explode_slices(replica_column)), on
        )

    salted_right = add_salts(right.dropna(subset=list(keys)), "_across", "_down")
    joined = add_salts(left, "_down", "_across").join(
        salted_right.withColumn("_met", lit(True)), on, how
    )
    # A left row is replicated only if its key has matches, so unmatched replicas must be dropped.
    is_valid = (col("_across") == 0) | col("_met")
    return joined.filter(is_valid).drop("_down", "_across", "_met")


def _filter_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    limit = group_row_limit(counts.sparkSession)
    n_slices = ceil(col("_rows") / limit).alias("_slices")
    hot_keys = counts.filter(col("_rows") > limit).select(
        group_key(keys).alias("_key"), n_slices
    )
    return _materialize_if_nonempty(hot_keys)


def _materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df`` to shared storage, or return None if it is empty.

    Caching and counting first avoids a write in the common empty case.
    """
    try:
        return materialize(df) if df.persist().count() else None
    finally:
        df.unpersist()


def _mark_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return df.join(hot_keys, group_key(keys) == col("_key"), "left").drop("_key")


def _row_hash(df: DataFrame) -> Column:
    """Hash the whole row. Spark cannot hash maps, so columns containing them are cast to string."""
    columns = (df[f"`{name.replace('`', '``')}`"] for name in df.columns)
    has_map = ("map<" in dtype for _, dtype in df.dtypes)
    return xxhash64(
        *(c.cast("string") if as_text else c for c, as_text in zip(columns, has_map))
    )


def _assign_slice(salt_value: Column, count_column: str) -> Column:
    """Return slice 0 for an unsplit key, otherwise a slice id from 1 to n."""
    return when(col(count_column) > 1, 1 + pmod(salt_value, count_column)).otherwise(0)


def _explode_slices(count_column: str) -> Column:
    slice_ids = when(col(count_column) > 1, sequence(lit(1), count_column))
    return explode(slice_ids.otherwise(array(lit(0))))


@dataclass(frozen=True)
class SkewAwareGrouping:
    """Window operators partitioned by ``keys`` that support groups of any size.

    Create one with :meth:`measure`, or use ``SkewAwareGrouping(keys)`` to skip the count when group
    sizes have a known bound. An instance is valid for any table with the same row counts per key.
    """

    keys: tuple[str, ...]
    hot: DataFrame | None = None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> SkewAwareGrouping:
        """Create a grouping by detecting the groups of ``df`` that are too large for one task."""
        return cls(tuple(keys), find_hot_keys(df, keys))

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add aggregates of each group to all of its rows.

        Aggregates of hot groups are joined by broadcast to avoid shuffling their rows.
        """
        window = Window.partitionBy(*self.keys)
        window_exprs = {name: expr.over(window) for name, expr in aggregates.items()}
        if self.hot is None:
            return df.withColumns(window_exprs)

        on = group_key(self.keys) == col("_key")
        n_keys = self.hot.count()
        hot_keys = broadcast_if_few(self.hot, n_keys)
        hot_aggregates = (
            df.join(hot_keys, on, "left_semi")
            .groupBy(group_key(self.keys).alias("_key"))
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
        regular = df.join(hot_keys, on, "left_anti").withColumns(window_exprs)
        skewed = df.join(broadcast_if_few(hot_aggregates, n_keys), on).drop("_key")
        return regular.unionByName(skewed)

    def with_row_number(
        self, df: DataFrame, order: Sequence[ColumnOrName], name: str
    ) -> DataFrame:
        """Add a 1-based bigint row number within each group, sorted by ``order``."""
        if self.hot is None:
            return df.withColumn(
                name, row_number().over(self._window(*order)).cast("long")
            )

        rows = self._blocks(df, order).withColumn(name, lit(1))
        preceding_blocks = self._window("_block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        seed_rows = (
            rows.groupBy(*self.keys, "_block")
            .agg(count("*").alias(name))
            .withColumn(name, F.sum(name).over(preceding_blocks))
        )
        return self._continue_blocks(rows, seed_rows, {name: F.sum(name)})

    def with_previous(
        self, df: DataFrame, order: Sequence[ColumnOrName], columns: Mapping[str, str]
    ) -> DataFrame:
        """Add columns lagged one row per group; ``columns`` maps output names to source columns."""
        lags = {name: F.lag(source) for name, source in columns.items()}
        if self.hot is None:
            window = self._window(*order)
            return df.withColumns(
                {name: lag.over(window) for name, lag in lags.items()}
            )

        rows = self._blocks(df, order)
        seed_rows = (
            rows.groupBy(*self.keys, "_block")
            .agg(max_by(struct(*columns.values()), "_position").alias("_last"))
            .withColumn("_last", F.lag("_last").over(self._window("_block")))
            .select(*self.keys, "_block", "_last.*")
        )
        return self._continue_blocks(rows, seed_rows, lags)

    def _window(self, *order: ColumnOrName) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order)

    def _blocks(self, df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
        """Range-partition the table into sorted, evenly sized blocks and materialize the result.

        The source partition id breaks ties, so long runs of exact duplicates are also split.
        """
        ordered = (
            df.withColumn("_source", spark_partition_id())
            .repartitionByRange(
                shuffle_partitions(df.sparkSession), *self.keys, *order, "_source"
            )
            .sortWithinPartitions(*self.keys, *order)
        )
        id_columns = {
            "_block": spark_partition_id(),
            "_position": monotonically_increasing_id(),
        }
        return materialize(ordered.withColumns(id_columns).drop("_source"))

    def _continue_blocks(
        self, rows: DataFrame, seed_rows: DataFrame, window_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Apply window functions per block, using a seed row to carry state from earlier blocks."""
        window = Window.partitionBy(*self.keys, "_block").orderBy(
            asc_nulls_first("_position")
        )
        return (
            union_panels(rows, seed_rows)
            .withColumns(
                {name: expr.over(window) for name, expr in window_exprs.items()}
            )
            .filter(isnotnull("_position"))
            .drop("_block", "_position")
        )
