"""Market-level operators for the index series and the company size distribution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnull,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from factorloom.functions.aggregates import sum_or_zero, weighted_mean
from factorloom.functions.dates import month_from_number, month_number
from factorloom.functions.numeric import positive_or_null
from factorloom.functions.parsing import to_month_end
from factorloom.operators.joins import join_monthly_series
from factorloom.operators.quantiles import (
    group_quantiles,
    percentile_levels,
    weighted_quantiles,
)
from factorloom.operators.reshape import to_long
from factorloom.operators.selection import (
    filter_calendar_month,
    filter_codes,
    filter_dates,
)
from factorloom.operators.signals import with_lagged_cap
from factorloom.operators.skew import SkewAwareGrouping
from factorloom.sources.schemas import MAIN_EXCHANGE

SIZE_PERCENTS = (5, 10, 25, 50, 75, 90, 95, 99, 100)

# Floating-point error can put an interpolated breakpoint one ULP below the cap it should equal.
_INTERPOLATION_TOLERANCE = 1e-15


def prepare_index_series(raw_index: DataFrame) -> DataFrame:
    """Return one row per month with the market return and the next return (the forecast target).

    ``raw_index`` has ``line_no``, ``caldt`` and ``vwretd``. The next return is taken from the next
    line before any filtering. Rows missing a date or next return are then dropped, and each month
    is deduplicated by keeping the highest ``line_no``.
    """
    with_next_ret = SkewAwareGrouping.measure(raw_index, ()).with_previous(
        raw_index, [desc("line_no")], {"next_ret": "vwretd"}
    )
    return (
        with_next_ret.withColumn("month_end", to_month_end("caldt"))
        .dropna(subset=["month_end", "next_ret"])
        .groupBy("month_end")
        .agg(
            max_by("vwretd", "line_no").alias("market_ret"),
            max_by("next_ret", "line_no").alias("next_ret"),
        )
    )


def find_missing_months(series: DataFrame) -> DataFrame:
    """Return the month ends missing between the first and last month of a series."""
    month = month_number("month_end")
    missing = array_except(sequence(F.min(month), F.max(month)), collect_set(month))
    month_numbers = series.agg(missing.alias("absent")).select(
        explode("absent").alias("number")
    )
    return month_numbers.select(month_from_number("number").alias("month_end"))


def audit_index_coverage(
    panel: DataFrame, index: DataFrame, before: dt.date | None = None
) -> DataFrame:
    """Return panel rows whose market return is missing or above 1 (probably a percentage)."""
    filtered = filter_dates(panel, end=before, closed="neither")
    problem = when(isnull("market_ret"), "missing").when(
        col("market_ret") > 1, "above_one"
    )
    return (
        join_monthly_series(filtered, index)
        .select(
            "company_id",
            "month_end",
            "company_name",
            "market_ret",
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def compare_panel_to_index(panel: DataFrame, index: DataFrame) -> DataFrame:
    """Compare the panel's monthly value-weighted return with the index return."""
    weight = positive_or_null("lagged_cap")
    panel_returns = (
        with_lagged_cap(panel)
        .groupBy("month_end")
        .agg(
            count(col("ret") * weight).alias("n_companies"),
            weighted_mean("ret", weight).alias("panel_ret"),
        )
    )
    joined = join_monthly_series(panel_returns, index.select("month_end", "market_ret"))
    return joined.withColumn("difference", col("panel_ret") - col("market_ret"))


def size_quantiles(
    panel: DataFrame,
    percentiles: Sequence[int] = SIZE_PERCENTS,
    by_value: bool = False,
    month: int = 1,
    exchange: int = MAIN_EXCHANGE,
) -> DataFrame:
    """Compute market cap quantiles for one exchange in the given month of each year.

    By default, quantiles are equal-weighted and interpolated. With ``by_value`` they are
    cap-weighted: each is the size at which cumulative cap reaches that share of the exchange total.
    """
    listed = filter_codes(
        filter_calendar_month(panel, month), "exchange_code", [exchange]
    )
    levels = percentile_levels(percentiles)
    if by_value:
        valid_caps = listed.filter(col("market_cap") > 0)
        sizes = weighted_quantiles(
            valid_caps, ["month_end"], "market_cap", levels, "market_cap"
        )
    else:
        sizes = group_quantiles(listed, ["month_end"], "market_cap", levels)
    return sizes.withColumnRenamed("n_rows", "n_companies")


def small_firm_cap_share(
    panel: DataFrame, percentiles: Sequence[int] = SIZE_PERCENTS, month: int = 1
) -> DataFrame:
    """Compute company count and cap share at or below each size breakpoint, over all exchanges."""
    cap = col("market_cap")
    companies = filter_calendar_month(panel, month).filter(cap.isNotNull())
    breakpoints = size_quantiles(panel, percentiles, month=month)
    percentile_columns = dict(zip(percentiles, percentile_levels(percentiles)))

    def summarize(name: str, tolerance: float) -> Column:
        is_small = cap <= col(name) + F.abs(name) * tolerance
        return struct(
            F.max(name).alias("breakpoint"),
            count_if(is_small).alias("n_small"),
            (count_if(is_small) / count("*")).alias("count_share"),
            try_divide(sum_or_zero(when(is_small, cap)), F.sum(cap)).alias("cap_share"),
        )

    def has_exact_match(name: str) -> Column:
        return bool_or((cap == col(name)) & (col("exchange_code") == MAIN_EXCHANGE))

    share_exprs = (
        when(has_exact_match(n), summarize(n, 0))
        .otherwise(summarize(n, _INTERPOLATION_TOLERANCE))
        .alias(n)
        for n in percentile_columns.values()
    )
    monthly_shares = (
        join_monthly_series(companies, breakpoints)
        .dropna(subset="n_companies")
        .groupBy("month_end")
        .agg(*share_exprs)
    )
    return to_long(
        monthly_shares, ["month_end"], percentile_columns, "percent", "share"
    ).select("month_end", "percent", "share.*")
