"""Test out-of-sample forecasts and scores against hand-computed and brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, when
from pytest import approx

from factorloom.functions.moments import Moments
from factorloom.functions.series import SERIES
from factorloom.operators import evaluation
from factorloom.operators.windows import with_trailing_moments
from factorloom.sources.schemas import FACTOR_MONTHS
from tests.support import assert_same_rows, collect_column, make_df, month_end


@pytest.fixture
def short(spark):
    outcomes = enumerate([1.0, 3.0, 2.0, 5.0, 4.0, 7.0], start=1)
    return make_df(
        spark,
        FACTOR_MONTHS,
        [(1, month_end(2000, i), float(i), y) for i, y in outcomes],
    )


@pytest.fixture(scope="module")
def ragged_rows():
    """Return a series with missing months, a long gap, a constant period and an early outlier."""
    rng = np.random.default_rng(4)
    months = [m for m in range(1, 200) if rng.random() < 0.8 and not 90 < m < 130]
    factors = {m: 0.3 if 40 < m < 80 else rng.normal() for m in months}
    rows = [
        (1, month_end(1962, m), factor, rng.normal()) for m, factor in factors.items()
    ]
    return [(1, month_end(1961, 12), 1e9, 0.0), *rows]


def test_forecasts_and_positions_match_hand_computed_values(short):
    timing_df = evaluation.with_timing_position(
        evaluation.with_expanding_forecast(short, min_obs=4)
    )
    assert collect_column(timing_df, "expanding_forecast") == approx(
        [None, None, None, 3, 5.5, 5.4]
    )
    assert collect_column(timing_df, "prior_mean") == approx([None] * 4 + [2.75, 3])
    assert collect_column(timing_df, "position") == approx([None] * 4 + [2, 1.8])

    performance = evaluation.with_timing_performance(
        timing_df, anchor=month_end(2000, 5)
    )
    excess_log_return = math.log(1 + 1.8 * 7) - math.log(1 + 7)
    assert collect_column(performance, "excess_cum") == approx(
        [None] * 4 + [0, excess_log_return]
    )


def test_split_r2_matches_hand_computed_values(short):
    scores_df = evaluation.with_split_r2(
        short, {"all": None, "cut": month_end(2000, 5)}, min_obs=3
    )
    assert collect_column(scores_df, "all") == approx(
        [None, None, None, 1 - 13.25 / 38, None, None]
    )
    assert collect_column(scores_df, "cut") == [None] * 6


def test_r2_is_null_for_constant_target(short):
    constant_df = short.withColumn("next_ret", lit(0.1))
    forecasts = evaluation.with_forecasts(constant_df, min_obs=3)
    scores_df = evaluation.with_split_r2(
        evaluation.with_rolling_r2(forecasts, 2), {"r2": None}, 3
    )
    assert collect_column(scores_df, "mse_mean")[-2:] == [0, 0]
    assert (
        scores_df.filter("coalesce(r2, r2_rolling, r2_expanding) is not null").count()
        == 0
    )


@pytest.mark.parametrize(("far", "near"), [(730, 1), (731, 45), (400, 0), (365, 300)])
def test_trailing_moments_match_per_row_refit(spark, ragged_rows, far, near):
    expected_counts, expected_slopes = [], []
    for _, date, _, _ in ragged_rows:
        window = np.array(
            [row[2:] for row in ragged_rows if near <= (date - row[1]).days <= far]
        )
        expected_counts.append(len(window))
        has_variance = len(window) and np.ptp(window[:, 0]) > 0
        expected_slopes.append(np.polyfit(*window.T, 1)[0] if has_variance else np.nan)

    series = make_df(spark, FACTOR_MONTHS, ragged_rows)
    moments = Moments("m")
    moments_df = with_trailing_moments(
        series, "factor", "next_ret", "m", SERIES, far, near
    )
    assert collect_column(moments_df.withColumn("n", moments.n), "n") == expected_counts
    actual_slopes = np.array(
        collect_column(moments_df.withColumn("b", moments.slope), "b"), float
    )
    np.testing.assert_allclose(actual_slopes, expected_slopes, rtol=1e-9)


def test_window_frame_ending_on_block_boundary_includes_all_rows(spark):
    rows = [(1, month_end(1960, month), float(month), 1.0) for month in range(1, 121)]
    series = make_df(spark, FACTOR_MONTHS, rows)
    moments_df = with_trailing_moments(
        series, "factor", "next_ret", "m", SERIES, far=1826, near=0
    )
    assert collect_column(moments_df.withColumn("n", Moments("m").n), "n")[-1] == 61


def test_forecasts_have_no_lookahead_bias(spark, ragged_rows):
    series = make_df(spark, FACTOR_MONTHS, ragged_rows)
    cutoff = ragged_rows[100][1]
    is_future = col("month_end") >= cutoff
    perturbed_df = series.withColumn(
        "next_ret", when(is_future, 5.0).otherwise(col("next_ret"))
    )
    assert_same_rows(
        *(
            evaluation.with_forecasts(df, 24, 6)
            .filter(col("month_end") <= cutoff)
            .drop("next_ret")
            for df in (series, perturbed_df)
        )
    )


def test_decade_ranks_break_ties_by_series_id(short, either_route):
    replicated_df = short.withColumn(
        "series_id", explode(lit([3, 1, 2, 4]))
    ).withColumn(
        "next_ret", when(col("series_id") == 1, 0.1).otherwise(col("next_ret"))
    )
    ranks = evaluation.skill_by_decade(
        evaluation.with_expanding_forecast(replicated_df, min_obs=3)
    )
    assert collect_column(ranks, "series_id", "skill_rank") == [2, 3, 4, 1]
