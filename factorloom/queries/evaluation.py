"""Out-of-sample evaluation and market timing backtests for stored factor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorloom.operators import evaluation
from factorloom.plans import studies
from factorloom.sources.store import TableStore
from factorloom.sources.tables import read_factor_months

_KEY = ("series_id", "month_end")


def predictive_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an in-sample linear regression of next month's market return on each factor series."""
    return evaluation.predictive_regression(read_factor_months(spark, data_dir))


def split_date_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample R-squared per series and split date for both ``SPLIT_SAMPLES``."""
    scored = evaluation.with_split_r2(
        _read_complete_pairs(spark, data_dir), studies.SPLIT_SAMPLES
    )
    return scored.select(*_KEY, *studies.SPLIT_SAMPLES)


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly market returns using a 40-year rolling regression."""
    forecasts = evaluation.with_rolling_forecast(_read_complete_pairs(spark, data_dir))
    return forecasts.select(
        *_KEY, col("n_rolling").alias("n_train"), "rolling_forecast"
    )


def expanding_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's expanding-window forecast and the mean return of all prior months."""
    return _build_expanding_forecasts(spark, data_dir).select(
        *_KEY, "n_train", "expanding_forecast", "prior_mean"
    )


def forecast_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the three forecasts and the realised return per series."""
    return evaluation.forecast_correlations(
        evaluation.with_forecasts(_read_complete_pairs(spark, data_dir))
    )


def rolling_oos_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' 10-year rolling out-of-sample R-squared against the historical mean."""
    scored = evaluation.with_rolling_r2(
        evaluation.with_forecasts(_read_complete_pairs(spark, data_dir))
    )
    return scored.select(
        *_KEY, "mse_rolling", "mse_expanding", "mse_mean", "r2_rolling", "r2_expanding"
    )


def forecast_decay_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each series' out-of-sample forecast performance by decade."""
    return evaluation.skill_by_decade(_build_expanding_forecasts(spark, data_dir))


def timing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each monthly forecast to a market position between 0 and 2."""
    positions = evaluation.with_timing_position(
        _build_expanding_forecasts(spark, data_dir)
    )
    return positions.select(*_KEY, "next_ret", "risk_aversion", "position")


def timing_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative returns of market timing and buy-and-hold since 1970."""
    backtest = studies.run_timing_study(
        read_factor_months(spark, data_dir), TableStore.scratch(spark)
    )
    return backtest.select(*_KEY, "position", "strategy_cum", "hold_cum", "excess_cum")


def _read_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_complete_pairs(read_factor_months(spark, data_dir))


def _build_expanding_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_expanding_forecast(_read_complete_pairs(spark, data_dir))
