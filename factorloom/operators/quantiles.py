"""Exact weighted and unweighted quantiles for groups of any size.

Quantiles are computed from each group's cumulative weight in value order. Small groups are sorted
directly. When a group is too large for one task, the table is first aggregated into histogram
cells: disjoint value ranges, each with its total weight. Only cells containing a requested
quantile are split further, until each holds one value. Quantiles are then computed from the cells.
Every pass uses partial aggregation before the shuffle; the table itself is never sorted.

NaN and infinities are treated as null. The input is read more than once, so materialize it first
if it is expensive to compute.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    signum,
    when,
)
from pyspark.sql.types import IntegralType

from factorloom.functions.aggregates import sum_or_zero
from factorloom.functions.numeric import positive_or_null
from factorloom.operators.reshape import to_long
from factorloom.operators.selection import nullify_non_finite
from factorloom.operators.skew import group_key, find_hot_keys, salted_join
from factorloom.session import group_row_limit, materialize

# Initial cells are 1/32 wide on a log2 scale, and each split yields up to _CELL_SPLITS equal-width
# subcells. A double has 2**52 values per doubling, so at most four splits isolate any value.
_CELLS_PER_DOUBLING = 32
_CELL_SPLITS = 4096

# Floating-point rounding depends on summation order. A cumulative weight within this relative
# tolerance counts as reaching its target, so ten weights of 0.1 behave like ten weights of 1.
_SUM_TOLERANCE = 1e-12


class Quantile(NamedTuple):
    """A level between 0 and 1, and the column that weighs the rows (None weighs them alike)."""

    level: float
    weight: str | None = None


def step_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, Quantile],
    tolerance: float = 0.0,
) -> DataFrame:
    """Find the smallest value per group whose cumulative weight fraction reaches each level.

    Returns ``by``, ``n_rows`` (the non-null value count) and one column per entry of ``quantiles``,
    which may use different weight columns. There is no interpolation: level 0 is the minimum and 1
    the maximum. Rows without a positive weight are ignored, and a quantile is null if none remain.

    With a ``tolerance``, the weight fraction below a result may exceed the level by up to that
    amount. All groups then use a histogram regardless of size, usually in one pass.
    """
    targets = {}
    for name, (level, weight) in quantiles.items():
        _check_level(level)
        is_integral = weight is None or isinstance(
            df.schema[weight].dataType, IntegralType
        )
        targets[name] = _WeightTarget(
            weight or "_rows", partial(_target_weight, level, is_integral)
        )
    return _find_target_values(df, by, value, targets, tolerance)


def weighted_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    weight: str | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Run :func:`step_quantiles` with one weight column; ``levels`` maps output names to levels."""
    quantiles = {name: Quantile(level, weight) for name, level in levels.items()}
    return step_quantiles(df, by, value, quantiles, tolerance)


def group_quantiles(
    df: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, interpolated linearly at position ``level * (n - 1)``.

    Matches Spark's ``percentile`` without holding all of a group's values in one task's memory.
    """
    targets = {}
    for name, level in levels.items():
        _check_level(level)
        targets[f"_below_{name}"] = _WeightTarget(
            "_rows", partial(_neighbour_rank, floor, level)
        )
        targets[f"_above_{name}"] = _WeightTarget(
            "_rows", partial(_neighbour_rank, ceil, level)
        )

    def interpolate(name: str, level: float) -> Column:
        lower = col(f"_below_{name}")
        upper = col(f"_above_{name}")
        fraction = (_to_exact_decimal(level) * (col("n_rows") - 1) % 1).cast("double")
        return (lower + fraction * (upper - lower)).alias(name)

    bounds = _find_target_values(df, by, value, targets, tolerance=0.0)
    return bounds.select(
        *by, "n_rows", *(interpolate(*entry) for entry in levels.items())
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles per group in one pass, with a rank error of up to about ``error * n``."""
    for level in levels.values():
        _check_level(level)
    probabilities = [float(level) for level in levels.values()]
    estimates = (
        nullify_non_finite(df)
        .filter(isnotnull(value))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx(value, probabilities, math.ceil(1 / error)).alias(
                "_values"
            ),
        )
    )
    return estimates.select(
        *by, "n_rows", *(get("_values", i).alias(name) for i, name in enumerate(levels))
    )


def percentile_levels(percents: Sequence[int]) -> dict[str, float]:
    """Convert integer percentages to named quantile levels: ``{"p05": 0.05, ...}``."""
    return {f"p{percent:02d}": percent / 100 for percent in percents}


def unpivot_percentiles(
    quantiles: DataFrame,
    by: Sequence[str],
    percents: Sequence[int],
    count_column: str,
    value: str,
) -> DataFrame:
    """Unpivot quantiles at :func:`percentile_levels`, naming the count and value columns."""
    columns = dict(zip(percents, percentile_levels(percents)))
    unpivoted = to_long(quantiles, [*by, "n_rows"], columns, "percent", value)
    return unpivoted.select(*by, "percent", col("n_rows").alias(count_column), value)


@dataclass(frozen=True)
class _WeightTarget:
    """A threshold, ``amount(total weight)``, for the cumulative sum of column ``weight``."""

    weight: str
    amount: Callable[[Column], Column]

    def is_met(self) -> Column:
        """Return whether the cumulative weight, including this row, reaches the target."""
        return col(f"_through_{self.weight}") >= self._wanted()

    def is_first_met(self) -> Column:
        """Return whether this is the first row to reach the target."""
        return self.is_met() & (col(f"_before_{self.weight}") < self._wanted())

    def _wanted(self) -> Column:
        return self.amount(col(f"_total_{self.weight}"))


def _check_level(level: float) -> None:
    if not 0 <= level <= 1:
        raise ValueError(f"quantile levels must lie between 0 and 1, not {level}")


def _to_exact_decimal(level: float) -> Column:
    """Convert the level to a decimal literal, so that 33 of 100 rows reach 0.33 exactly."""
    return lit(Decimal(str(level)))


def _target_weight(level: float, whole: bool, total: Column) -> Column:
    if whole:
        return ceil(_to_exact_decimal(level) * total).cast("long")
    # Tiny weights can be lost to rounding, so use an infinite target to select the maximum.
    return lit(math.inf) if level == 1 else total * (level * (1 - _SUM_TOLERANCE))


def _neighbour_rank(
    side: Callable[[Column], Column], level: float, n: Column
) -> Column:
    return side(_to_exact_decimal(level) * (n - 1)).cast("long") + 1


def _find_target_values(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    targets: Mapping[str, _WeightTarget],
    tolerance: float,
) -> DataFrame:
    """Return one row per group with the smallest value at which each target is reached."""
    custom_weights = sorted({target.weight for target in targets.values()} - {"_rows"})
    valid_rows = nullify_non_finite(df).filter(isnotnull(value))
    rows = valid_rows.select(
        *by,
        col(value).alias("_value"),
        lit(1).cast("long").alias("_rows"),
        *(positive_or_null(weight).alias(weight) for weight in custom_weights),
    )
    weights = ["_rows", *custom_weights]
    if tolerance or not by or find_hot_keys(rows, by) is not None:
        rows = _aggregate_into_cells(
            rows, by, weights, list(targets.values()), tolerance
        )
    aggs = (
        F.min(when(t.is_met(), col("_value"))).alias(name)
        for name, t in targets.items()
    )
    return (
        _with_running_weights(rows, by, weights)
        .groupBy(*by)
        .agg(sum_or_zero("_rows").alias("n_rows"), *aggs)
    )


def _with_running_weights(
    rows: DataFrame, by: Sequence[str], weights: list[str]
) -> DataFrame:
    """Add each weight's group total and its exclusive and inclusive cumulative sums.

    Among rows with a non-null weight, the first exclusive sum is -inf and the last inclusive sum
    is +inf, so every target falls in exactly one row's interval.
    """
    window = Window.partitionBy(*by).orderBy("_value")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name in weights:
        weight = col(name)
        prior_sum = F.sum(name).over(preceding_window)
        max_value = F.max(when(weight.isNotNull(), col("_value"))).over(full_window)
        offset = when(col("_value") == max_value, math.inf).otherwise(
            coalesce(prior_sum, lit(0))
        )
        columns[f"_total_{name}"] = F.sum(weight).over(full_window)
        columns[f"_before_{name}"] = coalesce(prior_sum, lit(-math.inf))
        columns[f"_through_{name}"] = offset + weight
    return rows.withColumns(columns)


def _aggregate_into_cells(
    rows: DataFrame,
    by: Sequence[str],
    weights: list[str],
    targets: list[_WeightTarget],
    tolerance: float,
) -> DataFrame:
    """Build a histogram with the quantiles of ``rows``. Each cell spans ``_low`` to ``_value``."""
    limit = group_row_limit(rows.sparkSession)
    # Splitting small cells by exact value saves passes, but is disabled with a tolerance because
    # the estimate would then depend on the row limit.
    exact_limit = 0 if tolerance else limit

    def summarize(df: DataFrame, *cell_keys: Column) -> DataFrame:
        return (
            df.groupBy(*by, *cell_keys)
            .agg(
                F.min("_value").alias("_low"),
                F.max("_value").alias("_value"),
                *(F.sum(weight).alias(weight) for weight in weights),
            )
            .select(*by, "_low", "_value", *weights)
        )

    over_tolerance = {
        name: col(name) > tolerance * col(f"_total_{name}") for name in weights
    }
    is_candidate = reduce(
        operator.or_, (t.is_first_met() & over_tolerance[t.weight] for t in targets)
    )
    needs_split = coalesce(is_candidate & (col("_low") < col("_value")), lit(False))
    cells = summarize(rows, _magnitude("_value"))
    while True:
        flagged = materialize(
            _with_running_weights(cells, by, weights).select(
                *cells.columns, needs_split.alias("_coarse")
            )
        )
        coarse = flagged.filter("_coarse")
        resolved = flagged.filter("not _coarse").drop("_coarse")
        n_coarse, max_cell_rows = coarse.agg(count("*"), F.max("_rows")).first()
        if n_coarse == 0:
            return resolved
        cell_rows = _rows_in_cells(rows, coarse, by, broadcast=n_coarse <= limit)
        cells = resolved.unionByName(
            summarize(cell_rows, col("_from"), _subcell_key(exact_limit))
        )
        if max_cell_rows <= exact_limit:
            return cells


def _rows_in_cells(
    rows: DataFrame, cells: DataFrame, by: Sequence[str], broadcast: bool
) -> DataFrame:
    """Return the rows within the given cells, each with its cell's bounds and row count."""
    ranges = cells.select(
        group_key(by).alias("_group"),
        _magnitude("_low").alias("_magnitude"),
        col("_low").alias("_from"),
        col("_value").alias("_to"),
        col("_rows").alias("_size"),
    )
    join_keys = {"_group": group_key(by), "_magnitude": _magnitude("_value")}
    if broadcast:
        joined = rows.withColumns(join_keys).join(F.broadcast(ranges), list(join_keys))
    else:
        joined = salted_join(
            rows.withColumns(join_keys), ranges, list(join_keys), "inner"
        )
    return joined.filter(col("_value").between(col("_from"), col("_to")))


def _magnitude(value: str) -> Column:
    """Return a value's cell id on a log scale, which needs no prior scan of the data's range."""
    log_index = floor(log2(F.abs(value)) * _CELLS_PER_DOUBLING)
    return coalesce(3 * log_index + signum(value).cast("long"), lit(0))


def _subcell_key(exact_limit: int) -> Column:
    """Return a row's subcell key: its value in a small cell, otherwise an equal-width bin index."""
    fraction = (col("_value") - col("_from")) / (col("_to") - col("_from"))
    return when(col("_size") <= exact_limit, col("_value")).otherwise(
        floor(fraction * _CELL_SPLITS)
    )
