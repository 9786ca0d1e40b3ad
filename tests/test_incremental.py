"""Tests that incremental updates produce the same result as a full recompute."""

from functools import partial

import numpy as np
import pytest

from factorloom.operators.incremental import update_company_signals, update_forecasts
from factorloom.session import materialize
from factorloom.sources.schemas import COMPANY_MONTHS, FACTOR_MONTHS
from tests.support import assert_same_rows, collect_column, make_df, month_end

ARRIVAL_ORDERS = {
    "in order": [range(1, 21), range(21, 40), [40]],
    "backwards": [range(21, 41), range(2, 21), [1]],
}


def apply_incremental_batches(spark, update_fn, schema, rows, batches):
    state_df = None
    for batch in batches:
        months = {month_end(2000, month) for month in batch}
        batch_df = make_df(
            spark, schema, [row for row in rows if row["month_end"] in months]
        )
        state_df = materialize(update_fn(batch_df, state_df))
    assert_same_rows(
        state_df.drop("state"), update_fn(make_df(spark, schema, rows)).drop("state")
    )
    return state_df


@pytest.mark.parametrize("pieces", ARRIVAL_ORDERS.values(), ids=ARRIVAL_ORDERS)
def test_signals_track_past_total_loss_with_bounded_state(spark, pieces):
    rng = np.random.default_rng(6)
    return_overrides = {(2, 3): -1.0, (3, 3): -1.5, (4, 39): -1.0, (5, 27): None}
    rows = [
        {
            "company_id": company_id,
            "month_end": month_end(2000, month),
            "price": 1.0,
            "volume": 1e9,
        }
        | {
            "market_cap": rng.random(),
            "ret": return_overrides.get((company_id, month), rng.normal(0, 0.1)),
        }
        for company_id in range(1, 6)
        for month in range(1, 41)
    ]
    state_df = apply_incremental_batches(
        spark, update_company_signals, COMPANY_MONTHS, rows, pieces
    )
    assert collect_column(
        state_df.filter("cum_log_ret is null"), "company_id", "company_id"
    ) == [2, 4]
    assert collect_column(
        state_df.filter("momentum is null"), "company_id", "company_id"
    ) == [2, 5]
    assert {len(state["recent"]) for state in collect_column(state_df, "state")} == {14}


@pytest.mark.parametrize("pieces", ARRIVAL_ORDERS.values(), ids=ARRIVAL_ORDERS)
def test_forecast_excludes_latest_row_from_training(spark, pieces):
    rng = np.random.default_rng(6)
    factor_fns = {
        1: lambda month: rng.normal(),
        2: lambda month: 1e12 if month == 40 else 0.1,
        3: lambda month: None if month > 30 else rng.normal(),
    }
    rows = [
        {"series_id": series_id, "month_end": month_end(2000, month)}
        | {
            "factor": factor_fn(month),
            "next_ret": None if month == 20 else rng.normal(),
        }
        for series_id, factor_fn in factor_fns.items()
        for month in range(1, 41)
    ]
    state_df = apply_incremental_batches(
        spark, partial(update_forecasts, min_obs=5), FACTOR_MONTHS, rows, pieces
    )
    assert collect_column(state_df, "n_train", "series_id") == [38, 38, 28]
    assert collect_column(state_df.filter("forecast is null"), "series_id") == [2]
