"""Tests for portfolio formation, using hand-calculated examples and invariant checks."""

import math
import random

import pytest
from pyspark.sql.functions import col, least, lit
from pytest import approx

from factorloom.operators import portfolios
from factorloom.operators.portfolios import SCHEMES, SortRules
from tests.support import assert_same_rows, collect_column, make_df, month_end

STOCKS_SCHEMA = "company_id long, month_end date, exchange_code long, lagged_cap double, ret double, s double"
LOW_MIN_COUNT_RULES = SortRules(min_count=5)
JAN, FEB, MAR, APR = (month_end(2000, month) for month in range(1, 5))


@pytest.fixture
def six(spark):
    """Six stocks with equal market cap, signals 1 to 6 and returns of ``signal**2 / 100``."""
    return make_df(
        spark,
        STOCKS_SCHEMA,
        [(i, JAN, 1, 1.0, i * i / 100, float(i)) for i in range(1, 7)],
    )


@pytest.fixture
def market(spark):
    rng = random.Random(3)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    rows = [
        (
            company_id,
            month,
            rng.choice([1, 2, None]),
            maybe_null(rng.lognormvariate(0, 1)),
        )
        + (maybe_null(rng.gauss(0, 0.1)), maybe_null(rng.randrange(-20, 20) / 10))
        for company_id in range(60)
        for month in (JAN, FEB, APR)
    ]
    return make_df(spark, STOCKS_SCHEMA, rows)


def returns_by_scheme(stocks_df, rules=LOW_MIN_COUNT_RULES):
    rows = portfolios.portfolio_returns(stocks_df, "s", rules).collect()
    return {row["scheme"]: row[2:] for row in rows}


def test_breakpoints_are_relative_to_median(six):
    breakpoints = portfolios.breakpoints(six, "s", LOW_MIN_COUNT_RULES).first()
    assert breakpoints[1:] == (6, 3, -2, 3, *(-2, -1, 2, 3) * 2)


def test_lowest_signal_stock_has_no_bucket(six):
    holdings_df = portfolios.build_portfolios(six, "s", LOW_MIN_COUNT_RULES)
    for scheme in ("count_sort", "cap_sort"):
        assert collect_column(holdings_df, f"{scheme}_weight", "company_id") == [
            None,
            -1,
            0,
            0,
            0,
            1,
        ]
    linear_weights = collect_column(holdings_df, "linear_weight", "company_id")
    assert linear_weights == approx([-2 / 3, -1 / 3, 0, 1 / 6, 1 / 3, 1 / 2])


def test_returns_match_hand_calculated_values(six, either_route):
    assert returns_by_scheme(six) == {
        "count_sort": approx((1, 1, 0.32)),
        "cap_sort": approx((1, 1, 0.32)),
        "linear": approx((3, 2, 0.27)),
    }


def test_excludes_stocks_with_non_finite_signal_or_cap(spark, six):
    invalid_df = make_df(
        spark,
        STOCKS_SCHEMA,
        [(7, JAN, 1, 1.0, 0.5, math.nan), (8, JAN, 1, math.inf, 0.5, 9.0)],
    )
    assert returns_by_scheme(six.union(invalid_df))["linear"] == approx((3, 2, 0.27))


def test_months_without_portfolio_return_zero(six):
    zero_returns = dict.fromkeys(SCHEMES, (0, 0, 0.0))
    assert portfolios.build_portfolios(six, "s", SortRules(min_count=7)).count() == 0
    assert returns_by_scheme(six, SortRules(min_count=7)) == zero_returns
    assert returns_by_scheme(six.withColumn("s", lit(1.0))) == zero_returns
    assert returns_by_scheme(six.withColumn("lagged_cap", lit(0.0))) == zero_returns
    assert returns_by_scheme(six.withColumn("exchange_code", lit(3)))["count_sort"] == (
        0,
        0,
        0,
    )


def test_weights_sum_to_one_per_side_and_contributions_sum_to_return(market):
    holdings_pdf = portfolios.build_portfolios(
        market, "s", LOW_MIN_COUNT_RULES
    ).toPandas()
    for row in portfolios.portfolio_returns(market, "s", LOW_MIN_COUNT_RULES).collect():
        month_pdf = holdings_pdf[holdings_pdf["month_end"] == row["month_end"]]
        weights = month_pdf[f"{row['scheme']}_weight"]
        long = weights[weights > 0]
        short = weights[weights < 0]
        assert (long.sum(), short.sum()) == approx((1, -1))
        assert row[2:] == approx(
            (len(long), len(short), month_pdf[f"{row[1]}_contribution"].sum())
        )


def test_returns_are_invariant_to_market_cap_scale(market, either_route):
    rescaled_df = market.withColumn(
        "lagged_cap", col("lagged_cap") * 3e-20
    ).repartition(5)
    assert_same_rows(
        *(
            portfolios.portfolio_returns(df, "s", LOW_MIN_COUNT_RULES)
            for df in (market, rescaled_df)
        )
    )


def test_tied_signals_share_a_bucket(six):
    tied_df = six.withColumn("s", least("s", lit(2.0)))
    buckets_df = portfolios.quantile_portfolios(
        tied_df, "s", 6, LOW_MIN_COUNT_RULES
    ).where("scheme = 'count_sort'")
    assert collect_column(buckets_df, "n_stocks", "bucket") == [1, 5]


def test_trading_counts_exits_and_resets_after_empty_month(spark):
    weights = [
        (1, JAN, 1.0),
        (2, JAN, -1.0),
        (1, FEB, -1.0),
        (3, FEB, 1.0),
        (4, FEB, None),
    ]
    weights += [(1, APR, -1.0), (3, APR, 1.0)]
    holdings_df = make_df(
        spark, "company_id long, month_end date, w double", weights
    ).withColumns({f"{scheme}_weight": col("w") for scheme in SCHEMES})
    trading_df = (
        portfolios.portfolio_trading(holdings_df)
        .where("scheme = 'linear'")
        .drop("scheme")
    )
    assert sorted(trading_df.collect()) == [
        (JAN, 2, 2, 0, 1),
        (FEB, 4, 1, 1, 1),
        (APR, 2, 2, 0, 1),
    ]
