"""Incrementally update results with new months, without reprocessing history.

Each function merges new rows, which may be late or out of order, into its previous result,
``known``. A result has one row per entity, with a fixed-size ``state`` column that holds
everything the next update needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from factorloom.functions.aggregates import sum_or_zero
from factorloom.functions.moments import Moments, merge_moments, pair_moments
from factorloom.functions.series import COMPANY, SERIES
from factorloom.operators.evaluation import MIN_OBS
from factorloom.operators.reshape import union_panels
from factorloom.operators.signals import MOMENTUM_FAR, market_features, with_momentum

_SIGNAL_INPUTS = ("month_end", "price", "volume", "market_cap", "ret")
_TOTALS_SCHEMA = "struct<months: bigint, log_ret: double, total_losses: bigint>"


def update_company_signals(
    months: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Update each company's month count and latest cumulative return, turnover and momentum.

    The state holds the rows in the momentum lookback window, and three totals over older rows.
    """
    rows = months.select(
        "company_id", *_SIGNAL_INPUTS, lit(None).cast(_TOTALS_SCHEMA).alias("older")
    )
    if known is not None:
        rows = rows.unionByName(
            known.select("company_id", "state.older", inline("state.recent"))
        )

    is_evicted = col("_retired")
    evicted_totals = {
        "months": count_if(is_evicted),
        "log_ret": sum_or_zero(when(is_evicted, col("log_ret"))),
        "total_losses": count_if(is_evicted & (col("ret") == -1)),
    }
    prev_totals = {
        name: coalesce(F.max(f"older.{name}"), lit(0)) for name in evicted_totals
    }
    new_totals = struct(
        *((prev_totals[k] + evicted_totals[k]).alias(k) for k in prev_totals)
    )
    recent_rows = collect_list(when(~is_evicted, struct(*_SIGNAL_INPUTS)))

    no_prior_total_loss = prev_totals["total_losses"] == 0
    cum_log_ret = prev_totals["log_ret"] + max_by("cum_log_ret", "month_end")
    return (
        with_momentum(market_features(rows))
        .withColumn("_retired", COMPANY.lead("month_end", MOMENTUM_FAR + 1).isNotNull())
        .groupBy("company_id")
        .agg(
            F.max("month_end").alias("month_end"),
            (prev_totals["months"] + count("*")).alias("n_months"),
            when(no_prior_total_loss, cum_log_ret).alias("cum_log_ret"),
            max_by("turnover", "month_end").alias("turnover"),
            when(no_prior_total_loss, max_by("momentum", "month_end")).alias(
                "momentum"
            ),
            struct(new_totals.alias("older"), recent_rows.alias("recent")).alias(
                "state"
            ),
        )
    )


def update_forecasts(
    observations: DataFrame, known: DataFrame | None = None, min_obs: int = MIN_OBS
) -> DataFrame:
    """Update each series' expanding-window regression and the forecast for its latest factor.

    The latest row's outcome may still be unknown. The state holds the training set's moments and
    that outcome, which only enters the training set once a later row arrives.
    """
    rows = observations.select("series_id", "month_end", "factor", "next_ret")
    moments = col("_earlier")
    window_cols = {
        "_earlier": pair_moments("factor", "next_ret", SERIES.earlier),
        "_next": SERIES.lead("month_end"),
    }
    if known is not None:
        rows = union_panels(
            rows, known.select("series_id", "month_end", "factor", "state.*")
        )
        window_cols["_known"] = SERIES.forward_fill("training")
        moments = when(isnull("_known"), moments).otherwise(
            merge_moments("_known", moments)
        )

    fit = Moments("training")
    estimates = {
        "intercept": fit.intercept,
        "slope": fit.slope,
        "forecast": fit.predict("factor"),
    }
    return (
        rows.dropna(subset="factor")
        .withColumns(window_cols)
        .filter(isnull("_next"))
        .withColumn("training", moments)
        .select(
            "series_id",
            "month_end",
            "factor",
            fit.n.alias("n_train"),
            *(
                when(fit.n + 1 >= min_obs, value).alias(name)
                for name, value in estimates.items()
            ),
            struct("next_ret", "training").alias("state"),
        )
    )
