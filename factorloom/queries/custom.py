"""Examples of applying custom pandas functions to each company's history."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.grouped import (
    grouped_apply,
    grouped_reduce,
    grouped_transform,
)
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.tables import read_company_months

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPELLS = (
    "company_id bigint, spell_no int, first_month date, last_month date, "
    "n_months bigint, best_ret double"
)


def trading_spells(spark: SparkSession, data_dir: str, max_gap: int = 1) -> DataFrame:
    """Find each company's contiguous trading periods using a function returning multiple rows."""
    returns = read_company_months(spark, data_dir).select(*PANEL_KEY, "ret")
    return grouped_apply(
        returns,
        ["company_id"],
        _find_trading_spells,
        _SPELLS,
        "month_end",
        max_gap=max_gap,
    )


def drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's price and market cap drawdowns using a series transform."""
    columns = ["price", "market_cap"]
    levels = read_company_months(spark, data_dir).select(*PANEL_KEY, *columns)
    drawdown_df = grouped_transform(
        levels, ["company_id"], "month_end", columns, _drawdown, "_drawdown"
    )
    return drawdown_df.drop(*columns)


def longest_losing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's longest streak of negative monthly returns using a scalar reducer."""
    panel = read_company_months(spark, data_dir)
    return grouped_reduce(
        panel,
        ["company_id"],
        "month_end",
        ["ret"],
        _longest_losing_run,
        "longest_losing_run",
        "bigint",
    )


def _find_trading_spells(history: pd.DataFrame, max_gap: int) -> dict[str, np.ndarray]:
    dates = history["month_end"].to_numpy()
    month_diffs = np.diff([12 * date.year + date.month for date in dates])
    starts = np.flatnonzero(np.append(True, month_diffs > max_gap))
    ends = np.append(starts[1:], len(dates))
    return {
        "company_id": history["company_id"].to_numpy()[starts],
        "spell_no": np.arange(1, len(starts) + 1),
        "first_month": dates[starts],
        "last_month": dates[ends - 1],
        "n_months": ends - starts,
        "best_ret": np.fmax.reduceat(history["ret"].to_numpy(), starts),
    }


def _drawdown(levels: pd.Series) -> np.ndarray:
    values = levels.to_numpy()
    running_max = np.fmax.accumulate(values)
    return values / np.where(running_max > 0, running_max, np.nan) - 1


def _longest_losing_run(returns: pd.Series) -> int:
    run_boundaries = np.flatnonzero(np.r_[True, ~(returns.to_numpy() < 0), True])
    return int(np.diff(run_boundaries).max()) - 1
