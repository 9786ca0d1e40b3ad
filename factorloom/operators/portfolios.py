"""Monthly long/short portfolios on any signal.

The input, ``stocks``, has one row per company and month with ``month_end``, ``exchange_code``,
``ret``, ``lagged_cap`` and the signal. A row is *eligible* if it has a signal and a lagged cap.
Three schemes convert the signal, centered on its cap-weighted median, into an exposure:

``count_sort``
    -1, 0 or +1, using equal-weighted breakpoints from the main exchange's stocks.
``cap_sort``
    -1, 0 or +1, using cap-weighted breakpoints from all stocks.
``linear``
    The centered signal, winsorized at cap-weighted quantiles.

A stock's weight is its exposure times its lagged cap, normalized so that each side sums to one.

A single month can hold a large share of all rows, so stocks are never partitioned by month here.
Monthly aggregates are bounded by the number of months and are broadcast-joined back instead.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from factorloom.functions.aggregates import sum_or_zero, top_row, weighted_mean
from factorloom.functions.dates import shift_months
from factorloom.functions.numeric import positive_or_null, winsorize
from factorloom.functions.series import COMPANY, Timeline
from factorloom.operators.quantiles import Quantile, step_quantiles
from factorloom.operators.reshape import to_long, to_wide
from factorloom.operators.selection import nullify_non_finite
from factorloom.session import materialize
from factorloom.sources.schemas import MAIN_EXCHANGE, PANEL_KEY

SCHEMES = ("count_sort", "cap_sort", "linear")

_MONTH = ("month_end",)
_MARKET_COLUMNS = ("month_end", "exchange_code", "lagged_cap", "ret")
_SORT_WEIGHTS = {"cap": "lagged_cap", "count": "_on_exchange"}


@dataclass(frozen=True)
class SortRules:
    """Portfolio construction parameters."""

    min_count: int = 100
    """Minimum number of eligible stocks required to form a portfolio in a month."""
    cuts: tuple[float, float, float, float] = (0, 0.33, 0.67, 1)
    """Quantile levels that bound the short, neutral and long buckets."""
    clip: tuple[float, float] = (0.05, 0.95)
    """Quantile levels at which the linear exposure is clipped."""
    exchange: int = MAIN_EXCHANGE
    """The exchange whose stocks set the ``count_sort`` breakpoints."""


STANDARD_SORT = SortRules()


def breakpoints(
    stocks: DataFrame, signal: str, rules: SortRules = STANDARD_SORT
) -> DataFrame:
    """Compute the monthly signal median (``center``) and centered clip bounds and breakpoints."""
    return _breakpoints(
        materialize(_filter_eligible(_select_signal_columns(stocks, signal))),
        _MONTH,
        rules,
    )


def center_signal(df: DataFrame, signal: str) -> DataFrame:
    """Add centered and clipped signal columns to stocks joined with their :func:`breakpoints`."""
    clipped = winsorize("signal_centered", col("clip_low"), col("clip_high"))
    centered = df.withColumn("signal_centered", col(signal) - col("center"))
    return centered.withColumn("signal_clipped", clipped)


def sort_exposure(signal: str, breakpoint_columns: Sequence[str]) -> Column:
    """Return -1, 0 or +1 for the three buckets between four breakpoints, or null outside them.

    Intervals are left-open, so a stock at the lowest breakpoint is not assigned a bucket.
    """
    value = col(signal)
    lowest, short, neutral, long = map(col, breakpoint_columns)
    exposure = when(value <= short, -1).when(value <= neutral, 0).when(value <= long, 1)
    return when(value > lowest, exposure)


def build_portfolios(
    stocks: DataFrame,
    signal: str,
    rules: SortRules = STANDARD_SORT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute each eligible stock's weight and return contribution under each scheme.

    ``keep`` lists additional columns of ``stocks`` to include in the output.
    """
    eligible = materialize(
        _filter_eligible(_select_signal_columns(stocks, signal, "company_id", *keep))
    )
    cutoffs = materialize(_breakpoints(eligible, _MONTH, rules))
    weights = normalize_long_short(
        _with_cap_weighted_exposures(eligible.join(broadcast(cutoffs), *_MONTH)),
        SCHEMES,
    )
    return weights.select(
        *PANEL_KEY,
        *keep,
        "lagged_cap",
        "ret",
        "signal_centered",
        "signal_clipped",
        *(col(scheme).alias(f"{scheme}_weight") for scheme in SCHEMES),
        *(
            (col(scheme) * col("ret")).alias(f"{scheme}_contribution")
            for scheme in SCHEMES
        ),
    )


def normalize_long_short(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each month's positive values to sum to 1 and its negative values to sum to -1.

    Zeros and nulls are unchanged, and either side may be empty.
    """
    totals, scaled = [], {}
    for name in columns:
        value = col(name)
        long = f"_long_{name}"
        short = f"_short_{name}"
        totals += [
            F.sum(positive_or_null(value)).alias(long),
            F.sum(positive_or_null(-value)).alias(short),
        ]
        scaled[name] = (
            when(value > 0, value / col(long))
            .when(value < 0, value / col(short))
            .when(value == 0, 0.0)
        )
    side_totals = df.groupBy(*_MONTH).agg(*totals)
    return (
        df.join(broadcast(side_totals), *_MONTH).withColumns(scaled).select(*df.columns)
    )


def portfolio_returns(
    stocks: DataFrame, signal: str, rules: SortRules = STANDARD_SORT
) -> DataFrame:
    """Compute the return and long/short position counts per scheme and month in ``stocks``.

    The return equals the sum of the contributions in :func:`build_portfolios`, or 0 in a month
    without a portfolio. It is computed directly from each side's totals, without building holdings.
    """
    return _returns(materialize(_select_signal_columns(stocks, signal)), _MONTH, rules)


def multi_signal_returns(
    stocks: DataFrame, signals: Mapping[str, str], rules: SortRules = STANDARD_SORT
) -> DataFrame:
    """Compute :func:`portfolio_returns` for multiple signals; ``signals`` maps names to columns."""
    df = materialize(
        stocks.select(*dict.fromkeys([*_MARKET_COLUMNS, *signals.values()]))
    )
    per_signal = to_long(df, _MARKET_COLUMNS, signals, "signal_name", "signal")
    return _returns(nullify_non_finite(per_signal), ("signal_name", *_MONTH), rules)


def compare_portfolios(returns: DataFrame) -> DataFrame:
    """Compute cumulative log returns from :func:`portfolio_returns`, with one column per scheme."""
    cumulative = returns.withColumn(
        "growth", Timeline(("scheme",)).cumulative_log_return("ret")
    )
    return to_wide(cumulative, _MONTH, "scheme", "growth", SCHEMES)


def attribute_returns(
    holdings: DataFrame, returns: DataFrame, cumulative: DataFrame
) -> DataFrame:
    """Report return contribution, size and largest position per month, scheme and non-empty side.

    The arguments are the outputs of :func:`build_portfolios`, :func:`portfolio_returns` and
    :func:`compare_portfolios`.
    """
    positions = {
        scheme: struct(
            *(col(f"{scheme}_{c}").alias(c) for c in ("weight", "contribution"))
        )
        for scheme in SCHEMES
    }
    weight = col("weight")
    keys = ["month_end", "scheme"]
    top_position = top_row([-F.abs(weight)], ["company_id", "weight"])
    side_stats = (
        to_long(holdings, [*PANEL_KEY, "lagged_cap"], positions, "scheme", "held")
        .select("*", "held.*")
        .filter(weight != 0)
        .groupBy(*keys, when(weight > 0, "long").otherwise("short").alias("side"))
        .agg(
            count("*").alias("n_stocks"),
            sum_or_zero("contribution").alias("contribution"),
            weighted_mean("lagged_cap", F.abs(weight)).alias("mean_cap"),
            top_position["company_id"].alias("top_company_id"),
            top_position["weight"].alias("top_weight"),
        )
    )
    cum_returns = to_long(
        cumulative, _MONTH, {s: s for s in SCHEMES}, "scheme", "cum_log_ret"
    )
    return side_stats.join(
        broadcast(returns.select(*keys, "ret").join(cum_returns, keys)), keys
    )


def quantile_portfolios(
    stocks: DataFrame, signal: str, buckets: int = 10, rules: SortRules = STANDARD_SORT
) -> DataFrame:
    """Compute the size and cap-weighted return of equal-count and equal-market-cap buckets.

    A stock's ``bucket`` is 1 plus the number of breakpoints strictly below its signal, so ties
    share a bucket and every stock is assigned to one.
    """
    eligible = materialize(_filter_eligible(_select_signal_columns(stocks, signal)))
    levels = {f"b{i}": i / buckets for i in range(1, buckets)}
    cutoffs = _monthly_quantiles(eligible, _MONTH, _sort_quantiles(levels), rules)

    def assign_bucket(kind: str) -> Column:
        exceeded = (
            (col(f"{kind}_{name}") < col("signal")).cast("int") for name in levels
        )
        return reduce(operator.add, exceeded, lit(1))

    assigned = to_long(
        eligible.join(broadcast(cutoffs), *_MONTH),
        _MARKET_COLUMNS,
        {f"{kind}_sort": assign_bucket(kind) for kind in _SORT_WEIGHTS},
        "scheme",
        "bucket",
    )
    totals = (
        assigned.dropna(subset="bucket")
        .groupBy("month_end", "scheme", "bucket")
        .agg(
            count("*").alias("n_stocks"),
            F.sum("lagged_cap").alias("cap"),
            sum_or_zero(col("lagged_cap") * col("ret")).alias("gain"),
        )
    )
    month_scheme_window = Timeline(("month_end", "scheme"), order="bucket").whole
    return totals.select(
        "month_end",
        "scheme",
        "bucket",
        "n_stocks",
        try_divide("cap", F.sum("cap").over(month_scheme_window)).alias("cap_share"),
        try_divide("gain", "cap").alias("ret"),
    )


def portfolio_trading(holdings: DataFrame) -> DataFrame:
    """Compute turnover since the previous calendar month, per scheme and month with holdings.

    Missing stocks have zero weight, so entries and exits count as trades. Price drift is ignored.
    """
    zero, month = lit(0.0), col("month_end")
    weights = struct(
        *(coalesce(f"{scheme}_weight", zero).alias(scheme) for scheme in SCHEMES)
    )
    zero_weights = struct(*(zero.alias(scheme) for scheme in SCHEMES))
    positions = holdings.select(*PANEL_KEY, weights.alias("now")).withColumns(
        {
            "before": when(COMPANY.step() == 1, COMPANY.lag("now")).otherwise(
                zero_weights
            ),
            "stays": COMPANY.lead(month).eqNullSafe(shift_months(month, 1)),
        }
    )

    def build_trade(
        date: Column, is_held: bool, previous: Column, current: Column
    ) -> Column:
        fields = {
            "month_end": date,
            "held": lit(is_held),
            "before": previous,
            "now": current,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    rebalance = build_trade(month, True, col("before"), col("now"))
    exit_trade = build_trade(shift_months(month, 1), False, col("now"), zero_weights)
    trades = when(col("stays"), array(rebalance)).otherwise(
        array(rebalance, exit_trade)
    )

    def aggregate_trades(scheme: str) -> Column:
        previous = col(f"before.{scheme}")
        current = col(f"now.{scheme}")
        return struct(
            F.sum(F.abs(current - previous)).alias("traded"),
            count_if((previous == 0) & (current != 0)).alias("n_opened"),
            count_if((previous != 0) & (current == 0)).alias("n_closed"),
            F.max(F.abs(current)).alias("max_weight"),
        ).alias(scheme)

    monthly_turnover = (
        positions.select(inline(trades))
        .groupBy(*_MONTH)
        .agg(bool_or("held").alias("held"), *map(aggregate_trades, SCHEMES))
    )
    return _unpivot_schemes(monthly_turnover.filter("held"), _MONTH)


def _select_signal_columns(
    stocks: DataFrame, signal: str, *extra_columns: str
) -> DataFrame:
    columns = dict.fromkeys([*extra_columns, *_MARKET_COLUMNS])
    return nullify_non_finite(
        stocks.select(*columns, col(signal).cast("double").alias("signal"))
    )


def _filter_eligible(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["signal", "lagged_cap"])


def _sort_quantiles(levels: Mapping[str, float]) -> dict[str, Quantile]:
    return {
        f"{kind}_{name}": Quantile(level, weight)
        for kind, weight in _SORT_WEIGHTS.items()
        for name, level in levels.items()
    }


def _monthly_quantiles(
    eligible: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    rules: SortRules,
) -> DataFrame:
    on_exchange = (col("exchange_code") == rules.exchange).cast("long")
    weighted = eligible.withColumn("_on_exchange", on_exchange)
    cutoffs = step_quantiles(weighted, by, "signal", quantiles)
    return cutoffs.filter(col("n_rows") >= rules.min_count).withColumnRenamed(
        "n_rows", "n_stocks"
    )


def _breakpoints(eligible: DataFrame, by: Sequence[str], rules: SortRules) -> DataFrame:
    bounds = {
        "clip_low": Quantile(rules.clip[0], "lagged_cap"),
        "clip_high": Quantile(rules.clip[1], "lagged_cap"),
        **_sort_quantiles({f"b{i}": level for i, level in enumerate(rules.cuts)}),
    }
    quantiles = {"center": Quantile(0.5, "lagged_cap"), **bounds}
    cutoffs = _monthly_quantiles(eligible, by, quantiles, rules)
    return cutoffs.withColumns({name: col(name) - col("center") for name in bounds})


def _with_cap_weighted_exposures(df: DataFrame) -> DataFrame:
    """Add each scheme's exposure times lagged cap to rows joined with their breakpoints."""
    exposures = {
        f"{kind}_sort": sort_exposure(
            "signal_centered", [f"{kind}_b{i}" for i in range(4)]
        )
        for kind in _SORT_WEIGHTS
    }
    exposures["linear"] = col("signal_clipped")
    weighted_exposures = {
        scheme: exposures[scheme] * col("lagged_cap") for scheme in SCHEMES
    }
    return center_signal(df, "signal").withColumns(weighted_exposures)


def _returns(df: DataFrame, by: Sequence[str], rules: SortRules) -> DataFrame:
    def compute_side_return(weight: Column) -> Column:
        return coalesce(F.sum(weight * col("ret")) / F.sum(weight), lit(0.0))

    def aggregate_scheme(scheme: str) -> Column:
        long = positive_or_null(scheme)
        short = positive_or_null(-col(scheme))
        return struct(
            count(long).alias("n_long"),
            count(short).alias("n_short"),
            (compute_side_return(long) - compute_side_return(short)).alias("ret"),
        ).alias(scheme)

    cutoffs = _breakpoints(_filter_eligible(df), by, rules)
    exposures = _with_cap_weighted_exposures(
        df.join(broadcast(cutoffs), list(by), "left")
    )
    return _unpivot_schemes(
        exposures.groupBy(*by).agg(*map(aggregate_scheme, SCHEMES)), by
    )


def _unpivot_schemes(wide_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot one struct column per scheme into one row per scheme."""
    long_df = to_long(
        wide_df, by, {scheme: scheme for scheme in SCHEMES}, "scheme", "_figures"
    )
    return long_df.select(*by, "scheme", "_figures.*")
