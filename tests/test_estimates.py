"""Test approximations against exact results, and the learned signal against a holdout baseline."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from factorloom.operators.learned_signal import return_features
from factorloom.plans.studies import run_learned_signal, score_returns
from factorloom.queries import audits, explore, portfolios
from factorloom.queries.inputs_sql import PANEL, TYPED_SECURITIES
from factorloom.queries.portfolios_sql import MOMENTUM_SIGNAL
from factorloom.session import GROUP_ROW_LIMIT
from factorloom.sources.schemas import COMPANY_MONTHS
from factorloom.sources.tables import read_company_months
from tests.support import make_df, month_end, run_sql, setting, fetch_sql_rows

TRAIN_THROUGH = dt.date(2015, 12, 31)


def assert_within_one_percent(estimate, percentile, values, weights):
    normalized_weights = np.array(weights) / np.sum(weights)
    assert (
        normalized_weights[np.array(values) < estimate - 1e-9].sum()
        <= percentile / 100 + 0.01
    )
    assert (
        normalized_weights[np.array(values) <= estimate + 1e-9].sum()
        >= percentile / 100 - 0.01
    )


def test_approx_size_quantiles_are_within_tolerance(spark, damaged_tables):
    sql = f"""SELECT month_end, exchange_code, list(market_cap) AS caps
        FROM ({PANEL}) WHERE market_cap IS NOT NULL GROUP BY ALL"""
    exact = {(m, code): caps for m, code, caps in fetch_sql_rows(sql, damaged_tables)}
    estimates = explore.approx_size_quantiles(spark, damaged_tables).collect()
    assert len(estimates) == 9 * len(exact)
    for month, exchange, percentile, count, estimate in estimates:
        caps = exact[month, exchange]
        assert count == len(caps) and estimate in caps
        assert_within_one_percent(estimate, percentile, caps, [1] * count)


@pytest.mark.parametrize("limit", [15, 100_000])
def test_approx_momentum_breakpoints_are_within_tolerance(spark, damaged_tables, limit):
    sql = f"""SELECT month_end, list([momentum, lagged_cap]) AS stocks FROM ({MOMENTUM_SIGNAL})
        WHERE momentum IS NOT NULL AND lagged_cap > 0 GROUP BY ALL"""
    exact = dict(fetch_sql_rows(sql, damaged_tables))
    with setting(spark, GROUP_ROW_LIMIT, limit):
        estimates = portfolios.approx_momentum_breakpoints(
            spark, damaged_tables
        ).collect()
    assert len(estimates) == 5 * len(exact)
    for month, percentile, count, estimate in estimates:
        assert count == len(exact[month])
        assert_within_one_percent(estimate, percentile, *zip(*exact[month]))


def test_approx_coverage_is_within_tolerance(spark, data_root):
    sql = f"""SELECT year(month_end), count(*), count(DISTINCT company_id),
        count(DISTINCT security_id), count(DISTINCT ticker)
        FROM ({TYPED_SECURITIES}) GROUP BY ALL"""
    data_dir = f"{data_root}/sf0.1"
    exact = {year: counts for year, *counts in fetch_sql_rows(sql, data_dir)}
    coverage = audits.approx_extract_coverage(spark, data_dir)
    estimates = {year: counts for year, *counts in coverage.collect()}
    assert estimates.keys() == exact.keys() and None in estimates
    for year, (row_count, *distinct_counts) in exact.items():
        assert estimates[year][0] == row_count
        assert estimates[year][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_learned_signal_is_comparable_to_momentum_baseline_out_of_sample(
    spark, damaged_tables
):
    signals = run_sql(MOMENTUM_SIGNAL, damaged_tables).to_pandas()
    signals = signals.dropna(subset=["momentum", "lagged_cap", "ret"])
    train, holdout = (
        signals[(signals["month_end"] > TRAIN_THROUGH) == is_holdout]
        for is_holdout in (False, True)
    )
    baseline_coefs = np.polyfit(train["momentum"], train["ret"], 1)

    predictions = (
        portfolios.learned_return_signal(spark, damaged_tables).toArrow().to_pandas()
    )
    scored = holdout.merge(predictions).assign(
        baseline=lambda df: np.polyval(baseline_coefs, df["momentum"])
    )
    assert len(scored) == len(holdout) == len(predictions) > 2000
    assert np.isfinite(scored["predicted_ret"]).all()

    def mean_information_coefficient(column):
        return np.mean(
            [
                group[column].corr(group["ret"])
                for _, group in scored.groupby("month_end")
            ]
        )

    def mean_squared_error(column):
        return ((scored[column] - scored["ret"]) ** 2).mean()

    assert (
        mean_information_coefficient("predicted_ret")
        >= mean_information_coefficient("baseline") - 0.02
    )
    assert mean_squared_error("predicted_ret") <= 1.02 * mean_squared_error("baseline")


def test_predictions_match_stored_model_and_have_no_target_leakage(
    spark, data_root, store
):
    panel = read_company_months(spark, f"{data_root}/sf0.01").where(
        "month_end <= '2016-01-31'"
    )
    is_holdout = col("month_end") > TRAIN_THROUGH
    perturbed_df = panel.withColumn(
        "ret", when(is_holdout, 0.5).otherwise(col("ret"))
    ).repartition(3)

    def collect_predictions(scored_df):
        return sorted(scored_df.drop("ret").collect())

    expected = collect_predictions(run_learned_signal(panel, store, TRAIN_THROUGH))
    assert len({row["predicted_ret"] for row in expected}) > 100
    assert (
        collect_predictions(
            score_returns(return_features(panel).where(is_holdout), store)
        )
        == expected
    )
    assert (
        collect_predictions(run_learned_signal(perturbed_df, store, TRAIN_THROUGH))
        == expected
    )


@pytest.mark.parametrize("start", [2014, 2016])
def test_predictions_are_finite_with_little_or_no_training_data(spark, store, start):
    rows = [
        {
            "company_id": 1,
            "month_end": month_end(start, m),
            "ret": m % 3 / 9,
            "market_cap": 0.0,
        }
        for m in range(1, 30)
    ]
    predictions = run_learned_signal(
        make_df(spark, COMPANY_MONTHS, rows), store, TRAIN_THROUGH
    ).collect()
    assert predictions and all(
        math.isfinite(row["predicted_ret"]) for row in predictions
    )
