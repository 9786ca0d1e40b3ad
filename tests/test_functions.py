"""Tests for column expressions against hand-calculated values."""

import datetime as dt
import math
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when
from pytest import approx

from factorloom.functions import dates, parsing
from factorloom.functions.moments import Moments, merge_moments, pair_moments
from factorloom.functions.numeric import row_null_count, squared_error, winsorize
from factorloom.functions.series import COMPANY
from tests.support import collect_column, make_df, month_end, setting


def evaluate(spark, column_fn, values, dtype="string"):
    df = make_df(spark, f"i int, x {dtype}", list(enumerate(values)))
    return collect_column(df.withColumn("y", column_fn("x")), "y", "i")


def evaluate_over_history(spark, column_fn, values):
    rows = [(1, month_end(2000, i + 1), value) for i, value in enumerate(values)]
    history_df = make_df(spark, "company_id long, month_end date, x double", rows[::-1])
    return collect_column(history_df.withColumn("y", column_fn("x")), "y")


def test_to_month_end_parses_valid_dates_and_nulls_invalid_ones(spark):
    # The malformed dates are synthetic.
    cases = {
        "2020/02/03": dt.date(2020, 2, 29),
        "2020-02-29": dt.date(2020, 2, 29),
        " 2021/2/3  ": dt.date(2021, 2, 28),
        "1678/01/01": dt.date(1678, 1, 31),
        "2261-12-31": dt.date(2261, 12, 31),
    }
    invalid_dates = [
        "1677/12/31",
        "2262/01/01",
        "2020/02/30",
        "2020/13/01",
        "2020/02-03",
        "2020-02",
    ]
    invalid_dates += [
        "20200203",
        "2020-02-03T00",
        "2020-02-03\n",
        "\t2020-02-03",
        "bad",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid_dates)
    assert evaluate(spark, parsing.to_month_end, cases) == list(cases.values())


def test_to_day_parses_only_supported_years(spark):
    days = evaluate(
        spark, parsing.to_day, [f"{year}/06/15" for year in range(1600, 2400)]
    )
    assert [day.year for day in days if day] == list(range(1678, 2262))


def test_to_number_parses_only_finite_decimals(spark):
    cases = {"0.05": 0.05, " -.5 ": -0.5, "+1.": 1.0, "1.2e-2": 0.012}
    cases |= dict.fromkeys(
        ["C", "NaN", "inf", "1D", "1f", "0x10", "3.1%", ".", "1e999", "1\n", ""]
    )
    assert evaluate(spark, parsing.to_number, cases) == list(cases.values())


def test_to_whole_number_parses_without_precision_loss(spark):
    cases = {
        "10.0": 10,
        " +7 ": 7,
        "12345E02": 1234500,
        "1500e-2": 15,
        "0e999": 0,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
    }
    cases |= dict.fromkeys(
        ["150.5", "0.5", "12345E67", "9223372036854775808", "1e-999999999"]
    )
    cases["1." + "0" * 50 + "1"] = None
    assert evaluate(spark, parsing.to_whole_number, cases) == list(cases.values())


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("00159.e-+ ", max_size=6), min_size=100, max_size=200))
def test_number_parsers_match_exact_arithmetic(spark, texts):
    def parse_exact(text):
        is_numeric = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
        return Fraction(text) if is_numeric and math.isfinite(float(text)) else None

    values = [parse_exact(text) for text in texts]
    integers = [
        v if v is not None and v.denominator == 1 and abs(v) < 2**63 else None
        for v in values
    ]
    assert evaluate(spark, parsing.to_number, texts) == [v and float(v) for v in values]
    assert evaluate(spark, parsing.to_whole_number, texts) == integers


def test_winsorize_preserves_nulls_and_finite_nulls_nan_and_inf(spark):
    values = [-1.0, 1.0, 3.0, None]
    assert evaluate(spark, lambda x: winsorize(x, 0, 2), values, "double") == [
        0,
        1,
        2,
        None,
    ]
    edge_cases = [math.nan, math.inf, -math.inf, 1e308]
    assert evaluate(spark, parsing.finite, edge_cases, "double") == [
        None,
        None,
        None,
        1e308,
    ]


def test_row_null_count_and_squared_error(spark):
    df = make_df(spark, "a double, `b c` string, d double", [(3.0, None, 1.0)])
    result_df = df.select(row_null_count(df.columns), squared_error("a", "d"))
    assert tuple(result_df.first()) == (1, 4.0)


def test_window_bounds_account_for_leap_days(spark):
    targets = [dt.date(2010, 1, 31), dt.date(2009, 1, 31)]
    bounds = evaluate(
        spark, lambda x: array(*dates.window_bounds(x, 5, 2)), targets, "date"
    )
    assert bounds == [
        [dt.date(2005, 1, 31), dt.date(2009, 11, 30)],
        [dt.date(2004, 2, 29), dt.date(2008, 11, 30)],
    ]
    assert (dates.window_days(60), dates.window_days(480)) == (1826, 14609)


def test_gap_days_separates_consecutive_month_counts():
    for gap in range(1, 30):
        for start in range(1, 49):
            start_date = month_end(1999, start)
            assert (month_end(1999, start + gap) - start_date).days >= dates.gap_days(
                gap
            )
            assert (
                month_end(1999, start + gap - 1) - start_date
            ).days < dates.gap_days(gap)


def test_month_number_round_trips(spark):
    months = [month_end(1925, i) for i in range(1, 1200, 7)]
    actual = evaluate(
        spark, lambda x: dates.month_from_number(dates.month_number(x)), months, "date"
    )
    assert actual == months


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [dt.datetime(2019, 3, 1, hour, tzinfo=dt.UTC) for hour in (0, 23)]
    with setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        assert (
            evaluate(spark, dates.utc_day, timestamps, "timestamp")
            == [dt.date(2019, 3, 1)] * 2
        )


@pytest.mark.parametrize(
    ("returns", "expected"),
    [
        ([math.expm1(0.1), None, math.expm1(0.2)], [0.1, None, 0.3]),
        ([math.expm1(0.1), -1.5, math.expm1(0.2)], [0.1, None, 0.3]),
        ([0.0, -1.0, 0.1], [0.0, None, None]),
    ],
)
def test_cumulative_log_return_skips_invalid_returns_and_stops_at_total_loss(
    spark, returns, expected
):
    assert evaluate_over_history(
        spark, COMPANY.cumulative_log_return, returns
    ) == approx(expected)


def test_lag_lead_forward_fill_and_rebase(spark):
    values = [None, 2.0, None, 5.0]
    assert evaluate_over_history(spark, COMPANY.lag, values) == [None, None, 2, None]
    assert evaluate_over_history(spark, lambda x: COMPANY.lead(x, 2), values) == [
        None,
        5,
        None,
        None,
    ]
    assert evaluate_over_history(spark, COMPANY.forward_fill, values) == [None, 2, 2, 5]
    for anchor, expected in [
        (4, [None, -3, None, 0]),
        (3, [None] * 4),
        (9, [None] * 4),
    ]:
        rebased = evaluate_over_history(
            spark, lambda x: COMPANY.rebase(x, month_end(2000, anchor)), values
        )
        assert rebased == expected


@pytest.mark.parametrize("rows", [1, 3, 36, 53, 120])
def test_rolling_mean_requires_full_window_and_ignores_outliers_outside_it(spark, rows):
    values = [float(i % 17) for i in range(400)]
    values[5], values[150] = 1e18, None
    windows = [values[max(0, i + 1 - rows) : i + 1] for i in range(len(values))]
    expected = [
        sum(w) / rows if len(w) == rows and None not in w else None for w in windows
    ]
    assert evaluate_over_history(
        spark, lambda x: COMPANY.rolling_mean(x, rows), values
    ) == approx(expected)


def test_merged_moments_match_full_sample_regression(spark):
    rng = np.random.default_rng(1)
    x = 1e6 + rng.normal(size=30)
    y = 2 * x + rng.normal(size=30)
    df = make_df(spark, "x double, y double", [*zip(x, y), (None, 1.0), (1.0, None)])
    is_low = col("x") < 1e6
    partials = [
        pair_moments(when(mask, col("x")), "y")
        for mask in (is_low, ~is_low, lit(False))
    ]
    merged_df = df.agg(
        merge_moments(*partials[:2]).alias("both"), partials[2].alias("none")
    ).select(merge_moments("none", "both").alias("all"))
    fit = Moments("all")
    actual = merged_df.select(fit.n, fit.slope, fit.correlation, fit.mean_y).first()
    slope = np.cov(x, y)[0, 1] / x.var(ddof=1)
    assert tuple(actual) == approx((30, slope, np.corrcoef(x, y)[0, 1], y.mean()))


def test_constant_column_has_null_or_zero_slope_after_repartition(spark):
    df = make_df(
        spark, "x double, y double", [(0.1, float(i)) for i in range(101)]
    ).repartition(7)
    const_x, const_y = Moments("a"), Moments("b")
    result_df = df.agg(
        pair_moments("x", "y").alias("a"), pair_moments("y", "x").alias("b")
    ).select(
        const_x.slope,
        const_x.correlation,
        const_y.slope,
        const_y.intercept,
        const_y.correlation,
    )
    assert tuple(result_df.first()) == (None, None, 0.0, 0.1, None)
