"""Queries that extract a market-forecasting factor with the three-pass regression filter."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import evaluation, three_pass
from factorloom.operators.market import find_missing_months
from factorloom.operators.multi_factor import multi_factor_forecasts
from factorloom.operators.three_pass import (
    EstimationSample,
    FilterRules,
    ThreePassFilter,
)
from factorloom.plans import studies
from factorloom.queries.inputs import STUDY_SAMPLE, load_index_series
from factorloom.sources.store import TableStore
from factorloom.sources.tables import read_company_months, read_table


def prepare_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each month's market return with the next return, which is the forecast target."""
    return studies.run_store_index(
        load_index_series(spark, data_dir), TableStore.scratch(spark)
    )


def index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months within the index series' date range that have no valid record."""
    return find_missing_months(load_index_series(spark, data_dir))


def forecast_inputs(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Join each company's predictor to the next market return.

    The predictor is the lagged cumulative log return minus the three-year moving average.
    """
    return three_pass.build_forecast_inputs(
        *_read_panel_and_index(spark, data_dir), rules
    )


def forecast_calendar(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """List the forecast months with the bounds and row counts of each estimation window."""
    return three_pass.build_forecast_calendar(
        read_company_months(spark, data_dir), rules
    )


def largest_universe(
    spark: SparkSession,
    data_dir: str,
    companies: int = 100,
    rules: FilterRules = STUDY_SAMPLE,
) -> DataFrame:
    """Select the largest companies in each forecast month's trailing five-year window."""
    panel = read_company_months(spark, data_dir)
    return EstimationSample(panel, replace(rules, universe=companies)).universe


def time_series_loadings(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Estimate the loading of each company in the universe for every forecast month.

    The loading is the slope from regressing the company's predictor on the next market return.
    """
    loadings = ThreePassFilter(
        *_read_panel_and_index(spark, data_dir), rules
    ).loadings()
    return loadings.select("target_month", "company_id", "n_obs", "loading")


def cross_section_factors(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Use each forecast month's loadings to estimate the factor in each of its training months."""
    return ThreePassFilter(
        *_read_panel_and_index(spark, data_dir), rules
    ).training_factors()


def three_pass_forecast(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Forecast market returns by running all three passes on each month's estimation window."""
    return ThreePassFilter(*_read_panel_and_index(spark, data_dir), rules).forecasts()


def multi_factor_three_pass(
    spark: SparkSession,
    data_dir: str,
    factors: int = 3,
    rules: FilterRules = STUDY_SAMPLE,
) -> DataFrame:
    """Forecast monthly market returns for each factor count from one to ``factors``."""
    return multi_factor_forecasts(
        *_read_panel_and_index(spark, data_dir), factors, rules
    )


def factor_history(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Build and store the factor series, updating the universe and loadings every month."""
    return _build_factor_history(spark, data_dir, rules).drop("series_id")


def extract_to_factor(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Compute the factor series end to end from the raw security extract and the index file."""
    panel = studies.build_research_panel(read_table(spark, data_dir, "security_months"))
    return ThreePassFilter(
        panel, load_index_series(spark, data_dir), rules
    ).factor_history()


def factor_on_date(
    spark: SparkSession,
    data_dir: str,
    date: dt.date = dt.date(2010, 1, 31),
    years: float = 5,
    companies: int = 100,
) -> DataFrame:
    """Return the companies, loadings and predictors used to estimate one month's factor."""
    return three_pass.explain_factor_on_date(
        *_read_panel_and_index(spark, data_dir), date, years, companies
    )


def factor_universe_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: tuple[int, ...] = (100, 500, 1000),
    rules: FilterRules = STUDY_SAMPLE,
) -> DataFrame:
    """Compute the factor and its market forecast for each universe size."""
    return studies.sweep_universe_sizes(
        *_read_panel_and_index(spark, data_dir), sizes, rules
    )


def forecast_study(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Forecast market returns from the panel's factor and compute out-of-sample R-squared."""
    store = TableStore.scratch(spark)
    return studies.run_forecast_study(
        *_read_panel_and_index(spark, data_dir), store, rules
    ).select(
        *("month_end", "factor", "next_ret", "split_r2"),
        *(
            "rolling_forecast",
            "expanding_forecast",
            "prior_mean",
            "r2_rolling",
            "r2_expanding",
        ),
    )


def panel_timing_study(
    spark: SparkSession, data_dir: str, rules: FilterRules = STUDY_SAMPLE
) -> DataFrame:
    """Backtest market timing against buy-and-hold using the factor estimated from the panel."""
    factor_series = _build_factor_history(spark, data_dir, rules)
    forecasts = evaluation.with_expanding_forecast(
        evaluation.filter_complete_pairs(factor_series)
    )
    performance = evaluation.with_timing_performance(
        evaluation.with_timing_position(forecasts)
    )
    return performance.select(
        "month_end", "position", "strategy_cum", "hold_cum", "excess_cum"
    )


def _build_factor_history(
    spark: SparkSession, data_dir: str, rules: FilterRules
) -> DataFrame:
    store = TableStore.scratch(spark)
    return studies.run_factor_history(
        *_read_panel_and_index(spark, data_dir), store, rules
    )


def _read_panel_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_company_months(spark, data_dir), load_index_series(spark, data_dir)
