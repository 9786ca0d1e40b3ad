"""Research jobs: factor portfolios, market forecasts, market timing and a learned signal."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from factorloom.functions.series import Timeline
from factorloom.operators import evaluation
from factorloom.operators.learned_signal import (
    ReturnModel,
    fit_return_model,
    return_features,
)
from factorloom.operators.market import audit_index_coverage, find_missing_months
from factorloom.operators.portfolios import (
    STANDARD_SORT,
    SortRules,
    attribute_returns,
    build_portfolios,
    compare_portfolios,
    portfolio_returns,
)
from factorloom.operators.quality import require_unique
from factorloom.operators.securities import clean_securities
from factorloom.operators.selection import filter_dates
from factorloom.operators.signals import (
    with_cumulative_return,
    with_momentum,
    with_sorting_signal,
)
from factorloom.operators.three_pass import (
    STANDARD_FILTER,
    FilterRules,
    ThreePassFilter,
)
from factorloom.operators.windows import forward_fill
from factorloom.plans.reports import report_findings
from factorloom.session import materialize
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.store import TableStore

INDEX = "index"
FACTORS = "factors"
FORECASTS = "forecasts"
TIMING = "timing"
RETURN_MODEL = "return_model"

# Sample end dates for split-date R-squared: all data, and the three-pass filter's published sample.
SPLIT_SAMPLES = {"r2_full": None, "r2_through_2010": dt.date(2010, 12, 31)}


def momentum_study(
    panel: DataFrame,
    signal: str = "momentum",
    rules: SortRules = STANDARD_SORT,
    lag: int | None = None,
) -> DataFrame:
    """Compute the three portfolio schemes' cumulative returns on momentum or a lagged column."""
    stocks = with_sorting_signal(panel, signal, lag)
    return compare_portfolios(portfolio_returns(stocks, "signal", rules))


def run_portfolio_study(
    panel: DataFrame,
    store: TableStore,
    signal: str = "momentum",
    rules: SortRules = STANDARD_SORT,
    lag: int | None = None,
) -> None:
    """Overwrite the ``<signal>_holdings``, ``_returns`` and ``_portfolios`` (cumulative) tables."""
    label_columns = [name for name in panel.columns if name == "company_name"]
    columns = (
        *PANEL_KEY,
        *label_columns,
        "exchange_code",
        "ret",
        "lagged_cap",
        "signal",
    )
    stocks = materialize(with_sorting_signal(panel, signal, lag).select(*columns))
    store.write(
        f"{signal}_holdings", build_portfolios(stocks, "signal", rules, label_columns)
    )
    returns = store.write(
        f"{signal}_returns", portfolio_returns(stocks, "signal", rules)
    )
    store.write(f"{signal}_portfolios", compare_portfolios(returns))


def compute_stored_attribution(
    store: TableStore, signal: str = "momentum"
) -> DataFrame:
    """Attribute a stored portfolio study's monthly returns to the long and short legs."""
    tables = (
        store.read(f"{signal}_{name}") for name in ("holdings", "returns", "portfolios")
    )
    return attribute_returns(*tables)


def build_research_panel(extract: DataFrame) -> DataFrame:
    """Build the merged panel columns the studies need directly from the raw security extract.

    Market caps, exchange codes and cumulative returns are forward-filled to match the full merge.
    """
    columns = (*PANEL_KEY, "exchange_code", "market_cap", "ret")
    panel = materialize(clean_securities(extract).select(*columns))
    require_unique(panel, PANEL_KEY)
    fill_columns = ["market_cap", "exchange_code", "cum_log_ret"]
    return forward_fill(with_cumulative_return(panel), fill_columns)


def extract_to_momentum(
    extract: DataFrame, rules: SortRules = STANDARD_SORT
) -> DataFrame:
    """Compute monthly momentum portfolio returns from the raw security extract."""
    return portfolio_returns(
        with_momentum(build_research_panel(extract)), "momentum", rules
    )


def run_store_index(index: DataFrame, store: TableStore) -> DataFrame:
    """Write the market index series and a report of its missing months."""
    stored = store.write(INDEX, index)
    report_findings(
        store,
        f"{INDEX}_gaps",
        find_missing_months(stored),
        "months are missing from the index",
    )
    return stored


def run_factor_history(
    panel: DataFrame,
    index: DataFrame,
    store: TableStore,
    rules: FilterRules = STANDARD_FILTER,
    series_id: int = 1,
) -> DataFrame:
    """Write the three-pass filter's monthly factor as a series for :func:`run_timing_study`."""
    factors = ThreePassFilter(panel, index, rules).factor_history()
    series = factors.select(lit(series_id).cast("long").alias("series_id"), "*")
    return store.write(FACTORS, series)


def run_forecast_study(
    panel: DataFrame,
    index: DataFrame,
    store: TableStore,
    rules: FilterRules = STANDARD_FILTER,
) -> DataFrame:
    """Extract the factor, forecast market returns, and write the forecasts and their scores.

    Gaps and implausible values in the index are reported, but the affected rows are not dropped.
    """
    index = run_store_index(index, store)
    report_findings(
        store,
        f"{INDEX}_problems",
        audit_index_coverage(panel, index, rules.before),
        "panel rows have a missing or implausible market return",
    )

    pairs = evaluation.filter_complete_pairs(
        run_factor_history(panel, index, store, rules)
    )
    scored = evaluation.with_rolling_r2(evaluation.with_forecasts(pairs))
    forecasts = store.write(
        FORECASTS, evaluation.with_split_r2(scored, {"split_r2": None})
    )
    store.write(
        f"{FORECASTS}_correlations", evaluation.forecast_correlations(forecasts)
    )
    return forecasts


def sweep_universe_sizes(
    panel: DataFrame,
    index: DataFrame,
    sizes: Sequence[int],
    rules: FilterRules = STANDARD_FILTER,
) -> DataFrame:
    """Compute the factor and its expanding-window forecast for each universe size in ``sizes``."""
    model = ThreePassFilter(panel, index, replace(rules, universe=max(sizes)))
    factors = model.factor_history_by_size(sizes)
    forecasts = evaluation.with_expanding_forecast(
        factors, timeline=Timeline(("universe_size",))
    )
    scorable_forecast = when(isnotnull("next_ret"), col("expanding_forecast"))
    return forecasts.select(
        *factors.columns, scorable_forecast.alias("expanding_forecast")
    )


def run_timing_study(
    series: DataFrame, store: TableStore, anchor: dt.date = evaluation.TIMING_ANCHOR
) -> DataFrame:
    """Backtest market timing for every factor series.

    Writes one table of monthly forecasts, split-date and rolling scores, positions and
    cumulative returns, and a second table of forecast correlations.
    """
    forecasts = evaluation.with_forecasts(evaluation.filter_complete_pairs(series))
    backtest = evaluation.with_timing_performance(
        evaluation.with_timing_position(forecasts), anchor
    )
    scored = evaluation.with_split_r2(
        evaluation.with_rolling_r2(backtest), SPLIT_SAMPLES
    )
    stored = store.write(TIMING, scored)
    store.write(f"{TIMING}_correlations", evaluation.forecast_correlations(stored))
    return stored


def run_learned_signal(
    panel: DataFrame, store: TableStore, train_through: dt.date
) -> DataFrame:
    """Fit the return model on months through ``train_through``, save it and score later months."""
    features = materialize(return_features(panel))
    model = fit_return_model(filter_dates(features, end=train_through))
    store.write(RETURN_MODEL, model.to_table(store.spark))
    return score_returns(
        filter_dates(features, start=train_through, closed="neither"), store
    )


def score_returns(features: DataFrame, store: TableStore) -> DataFrame:
    """Predict returns from the output of ``return_features`` using the stored model."""
    model = ReturnModel.from_table(store.read(RETURN_MODEL))
    return features.select(*PANEL_KEY, "ret", model.predict().alias("predicted_ret"))
