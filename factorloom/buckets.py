"""Hash partitioning with a bucket count that scales with table size.

Adaptive query execution coalesces small shuffle partitions but never splits one that feeds a window
or sort aggregation, so with a fixed partition count each task's sort grows with the table. This
module scales the count instead and stores it in the first key column's metadata, so later stages
and stored tables can reuse the partitioning without a shuffle. The count never affects results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.session import bucket_cell_limit, shuffle_partitions


def buckets_needed(df: DataFrame, width: int | None = None) -> int:
    """Count the rows and return a multiple of the shuffle partition count that keeps buckets small.

    ``width`` is the number of values a task holds per row. It defaults to the column count.
    """
    spark = df.sparkSession
    num_cells = df.count() * (width or len(df.columns))
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(
        1, math.ceil(num_cells / (num_partitions * bucket_cell_limit(spark)))
    )


def get_bucket_count(df: DataFrame, key: str) -> int | None:
    """Return the bucket count from the key column's metadata, or None if unset."""
    return df.select(key).schema[0].metadata.get("buckets")


def with_bucket_count(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Set the bucket count in the key column's metadata without repartitioning."""
    return df.withMetadata(
        key, {**df.select(key).schema[0].metadata, "buckets": num_buckets}
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Hash partition by ``keys`` into ``num_buckets`` buckets.

    The count falls back to the first key's metadata, then to Spark's default. Spark skips the
    shuffle if the data is already partitioned this way.
    """
    num_buckets = num_buckets or get_bucket_count(df, keys[0])
    if num_buckets is None:
        return df.repartition(*keys)
    return with_bucket_count(df, keys[0], num_buckets).repartition(num_buckets, *keys)


def copartition_tables(key: str, *dfs: DataFrame) -> list[DataFrame]:
    """Repartition the tables to their largest bucket count so their union stays partitioned."""
    num_buckets = max(
        filter(None, (get_bucket_count(df, key) for df in dfs)), default=None
    )
    return [repartition_by_keys(df, [key], num_buckets) for df in dfs]
