"""Per-company time-series features and sorting signals, computed without look-ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from factorloom.functions.numeric import log_return, positive_or_null
from factorloom.functions.series import COMPANY
from factorloom.operators.fundamentals import MILLIONS_PER_BILLION

# Lags that bound the momentum lookback window, which skips the most recent months.
MOMENTUM_NEAR = 3
MOMENTUM_FAR = 13

# Maps each anomaly name to its signal column in :func:`with_anomaly_signals`.
ANOMALIES = {
    "momentum": "momentum",
    "size": "smallness",
    "reversal": "reversal",
    "turnover": "lagged_turnover",
}


def with_cumulative_return(panel: DataFrame) -> DataFrame:
    """Add ``cum_log_ret``, the running sum of log returns."""
    return panel.withColumn("cum_log_ret", COMPANY.cumulative_log_return("ret"))


def market_features(
    panel: DataFrame, months: int = 3, dollar_divisor: float = 1e9
) -> DataFrame:
    """Add log returns, dollar volume in billions, and turnover. This operation is idempotent.

    Turnover is mean dollar volume divided by mean market cap, both over the last ``months`` rows.
    """
    mean_volume = f"dollar_volume_{months}m"
    mean_cap = f"market_cap_{months}m"
    return (
        panel.withColumns(
            {
                "dollar_volume": col("price") * col("volume") / dollar_divisor,
                "log_ret": log_return("ret"),
            }
        )
        .withColumns(
            {
                "cum_log_ret": COMPANY.cumulative_log_return("ret"),
                mean_volume: COMPANY.rolling_mean("dollar_volume", months),
                mean_cap: COMPANY.rolling_mean("market_cap", months),
            }
        )
        .withColumn("turnover", try_divide(mean_volume, mean_cap))
    )


def with_lagged_cap(panel: DataFrame) -> DataFrame:
    """Add ``lagged_cap``, the previous row's market cap, used for portfolio weighting."""
    return panel.withColumn("lagged_cap", COMPANY.lag("market_cap"))


def with_momentum(
    panel: DataFrame, near_lag: int = MOMENTUM_NEAR, far_lag: int = MOMENTUM_FAR
) -> DataFrame:
    """Add ``lagged_cap`` and ``momentum``, the log return between the far and near row lags.

    Reuses an existing ``cum_log_ret`` column, such as the filled one in the merged panel.
    """
    momentum = COMPANY.lag("cum_log_ret", near_lag) - COMPANY.lag(
        "cum_log_ret", far_lag
    )
    return with_lagged_cap(_ensure_cumulative_return(panel)).withColumn(
        "momentum", momentum
    )


def with_sorting_signal(
    panel: DataFrame, name: str, lag: int | None = None
) -> DataFrame:
    """Add ``lagged_cap`` and ``signal``: momentum or a panel column, lagged by ``lag`` rows.

    Panel columns hold month-end values, so pairing them with the same month's return would cause
    look-ahead bias. The lag therefore defaults to one row for panel columns and zero for momentum.
    """
    lag_rows = int(name in panel.columns and name != "momentum") if lag is None else lag
    if lag_rows < 0:
        raise ValueError("a signal cannot come from a later month")
    signal = COMPANY.lag(name, lag_rows) if lag_rows else col(name)
    return with_momentum(panel).withColumn("signal", signal)


def with_moving_average_gap(
    panel: DataFrame, window_size: int = 36, lag: int = 1
) -> DataFrame:
    """Add the ``moving_average`` of ``cum_log_ret`` and a ``predictor`` column.

    The predictor is the lagged ``cum_log_ret`` minus the current moving average.
    """
    moving_average = COMPANY.rolling_mean("cum_log_ret", window_size)
    return (
        _ensure_cumulative_return(panel)
        .withColumns(
            {
                "moving_average": moving_average,
                "predictor": COMPANY.lag("cum_log_ret", lag),
            }
        )
        .withColumn("predictor", col("predictor") - col("moving_average"))
    )


def with_book_to_market(merged_panel: DataFrame) -> DataFrame:
    """Add ``lagged_cap`` and ``book_to_market``, both from the company's previous row."""
    market_value = MILLIONS_PER_BILLION * positive_or_null("lagged_cap")
    return with_lagged_cap(merged_panel).withColumn(
        "book_to_market", COMPANY.lag("book_equity") / market_value
    )


def with_anomaly_signals(panel: DataFrame) -> DataFrame:
    """Add the columns in :data:`ANOMALIES`, signed so that high values indicate long positions."""
    return with_momentum(market_features(panel)).withColumns(
        {
            "smallness": -col("lagged_cap"),
            "reversal": -COMPANY.lag("ret"),
            "lagged_turnover": COMPANY.lag("turnover"),
        }
    )


def _ensure_cumulative_return(panel: DataFrame) -> DataFrame:
    return panel if "cum_log_ret" in panel.columns else with_cumulative_return(panel)
