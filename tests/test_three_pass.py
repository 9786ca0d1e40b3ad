"""Test the three-pass filter against a loop-based reference implementation."""

import datetime as dt
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import add_months, col
from pytest import approx

from factorloom.operators.multi_factor import multi_factor_forecasts
from factorloom.operators.three_pass import (
    FilterRules,
    ThreePassFilter,
    explain_factor_on_date,
    build_forecast_inputs,
)
from factorloom.sources.schemas import COMPANY_MONTHS
from tests.support import assert_same_rows, collect_column, make_df, month_end

RULES = FilterRules(
    universe=8,
    years=2,
    average_rows=4,
    after=dt.date(1999, 1, 1),
    before=dt.date(2005, 1, 1),
)


@pytest.fixture(scope="module")
def panel(spark):
    """A company panel with listings, delistings, missing months, and null or tied market caps."""
    rng = np.random.default_rng(7)
    rows = [
        {
            "company_id": company,
            "month_end": month_end(2000, month),
            "market_cap": (
                None if company == 3 or rng.random() < 0.2 else float(rng.integers(9))
            ),
            "ret": rng.normal(0, 0.1),
        }
        for company in range(14)
        for month in range(1 + company, 30 if company % 5 == 0 else 70)
        if rng.random() < 0.93 and month != 40
    ]
    return make_df(spark, COMPANY_MONTHS, rows)


@pytest.fixture(scope="module")
def index(spark):
    rng = np.random.default_rng(8)
    rows = [
        (month_end(2000, m), 0.0, rng.normal(0, 0.04)) for m in range(1, 70) if m % 17
    ]
    return make_df(spark, "month_end date, market_ret double, next_ret double", rows)


@pytest.fixture(scope="module")
def model(panel, index):
    return ThreePassFilter(panel, index, RULES)


@pytest.fixture(scope="module")
def inputs(panel, index):
    return build_forecast_inputs(panel, index, RULES).orderBy("month_end").collect()


def fit_least_squares(points):
    """Return the intercept and slopes for (regressors, value) pairs, or None if underdetermined."""
    design = np.array([[1, *regressors] for regressors, _ in points])
    if not points or np.linalg.matrix_rank(design, tol=1e-9) < design.shape[1]:
        return None
    return np.linalg.lstsq(design, [value for _, value in points])[0]


def fit_slopes_by_key(rows, group_key, regressors, lookup_key):
    """Return per-group slopes of the predictor on ``regressors``, indexed by ``lookup_key``."""
    points = defaultdict(list)
    for row in rows:
        if row[lookup_key] in regressors:
            points[row[group_key]].append((regressors[row[lookup_key]], row.predictor))
    fits = {group: fit_least_squares(pairs) for group, pairs in points.items()}
    return {group: fit[1:] for group, fit in fits.items() if fit is not None}


def fit_target(inputs, target, n_factors):
    """Return the target month's universe, first factor and forecast (None where not estimable)."""
    window = [row for row in inputs if 0 <= (target - row.month_end).days <= RULES.days]
    caps = {
        row.company_id: row.market_cap for row in window if row.market_cap is not None
    }
    universe = sorted(caps, key=lambda company: (-caps[company], company))[
        : RULES.universe
    ]
    rows = [row for row in window if row.company_id in universe]
    train_end = month_end(target.year, target.month - RULES.gap)
    outcomes = {
        r.month_end: r.next_ret for r in rows if r.month_end <= train_end and r.next_ret
    }

    proxies = {month: [outcome] for month, outcome in outcomes.items()}
    for _ in range(n_factors):
        loadings = fit_slopes_by_key(rows, "company_id", proxies, "month_end")
        factors = fit_slopes_by_key(rows, "month_end", loadings, "company_id")
        coefs = fit_least_squares(
            [(factors[m], y) for m, y in outcomes.items() if m in factors]
        )
        fitted = (
            {} if coefs is None else {m: coefs @ [1, *f] for m, f in factors.items()}
        )
        proxies = {
            m: [*z, outcomes[m] - fitted[m]] for m, z in proxies.items() if m in fitted
        }
    return universe, factors.get(target, [None])[0], fitted.get(target)


def expected(inputs, n_factors=1):
    targets = sorted({row.month_end for row in inputs})
    return zip(*(fit_target(inputs, target, n_factors) for target in targets))


def test_all_passes_match_reference(model, inputs):
    universes, factors, forecasts = expected(inputs)
    assert sum(forecast is not None for forecast in forecasts) > 40
    selected_ids = collect_column(
        model.sample.universe, "company_id", ["target_month", "size_rank"]
    )
    assert selected_ids == [company for universe in universes for company in universe]
    assert collect_column(model.factor_history(), "factor") == approx(factors)
    assert collect_column(model.forecasts(), "forecast") == approx(forecasts)


def test_multi_factor_forecasts_match_reference(panel, index, inputs, model):
    result = multi_factor_forecasts(panel, index, 3, RULES).cache()
    for n_factors in (1, 2, 3):
        *_, forecasts = expected(inputs, n_factors)
        assert sum(forecast is not None for forecast in forecasts) > 35
        actual = collect_column(
            result.filter(col("n_factors") == n_factors), "forecast"
        )
        assert actual == approx(forecasts)
    columns = ["month_end", "n_months", "forecast", "next_ret"]
    assert_same_rows(
        result.filter("n_factors = 1").select(columns),
        model.forecasts().select(columns),
    )


def test_smaller_universe_is_nested_in_larger_universe(panel, index, model):
    standalone = ThreePassFilter(
        panel, index, replace(RULES, universe=4)
    ).factor_history()
    by_size = model.factor_history_by_size([4, 8])
    assert_same_rows(
        by_size.filter("universe_size = 4").drop("universe_size"), standalone
    )
    with pytest.raises(ValueError, match="exceed"):
        model.factor_history_by_size([9])


def test_single_date_factor_matches_full_history(panel, index, inputs):
    date = month_end(2003, 7)
    universe, factor, _ = fit_target(inputs, date, 1)
    rows = explain_factor_on_date(
        panel, index, date, RULES.years, RULES.universe, RULES
    ).collect()
    assert rows and {row["company_id"] for row in rows} <= set(universe)
    assert [row["factor"] for row in rows] == approx([factor] * len(rows))


def test_sample_has_no_end_date_by_default(panel, index):
    shifted_dfs = [
        df.withColumn("month_end", add_months("month_end", 240))
        for df in (panel, index)
    ]
    assert collect_column(ThreePassFilter(*shifted_dfs).factor_history(), "month_end")[
        -1
    ] == month_end(2025, 9)
    assert not explain_factor_on_date(*shifted_dfs, month_end(2025, 9)).isEmpty()
