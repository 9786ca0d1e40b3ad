"""Tests for the built-in queries on small synthetic tables, against hand-calculated results."""

import datetime as dt
from math import expm1, log

import pyarrow.parquet as pq
import pytest
from pytest import approx

from factorloom.operators.three_pass import FilterRules
from factorloom.queries import (
    audits,
    build,
    evaluation,
    explore,
    forecasting,
    portfolios,
    streams,
)
from factorloom.queries.deliveries import refresh_merged_panel
from factorloom.sources.schemas import TABLES
from tests.rows import make_filing, make_update_message, share_class
from tests.support import make_arrow_table, month_end

JAN, FEB, MAR, APR = (month_end(2000, month) for month in range(1, 5))

# With a two-row moving average, the predictor is -0.5 times the month's log return.
SHORT_AVERAGE_RULES = FilterRules(average_rows=2)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables, and return its rows sorted by their leading columns."""

    def run_query(query, *args, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(TABLES[name], rows), tmp_path / f"{name}.parquet"
            )
        result_df = query(spark, str(tmp_path), *args)
        return [
            tuple(row) for row in result_df.orderBy(result_df.columns[:4]).collect()
        ]

    return run_query


def close(*rows):
    return [
        tuple(approx(v) if isinstance(v, float) else v for v in row) for row in rows
    ]


def make_stock_row(company_id, month, ret=0.0, cap=1.0, **overrides):
    """Build a main-exchange panel row; ``month`` 1 is January 2000."""
    keys = {"company_id": company_id, "month_end": month_end(2000, month)}
    return keys | {"ret": ret, "market_cap": cap, "exchange_code": 1} | overrides


def traded(company_id, month, ret=0.0, cap=1, **overrides):
    """Build the equivalent of ``make_stock_row`` in the vendor extract schema."""
    keys = {
        "permco": company_id,
        "trade_date": str(month_end(2000, month)),
        "exchcd": 1,
    }
    return (
        share_class(company_id, price=1, cap=cap, ret=str(ret), volume=10**9)
        | keys
        | overrides
    )


def index(returns):
    """Build raw index lines from a mapping of month to market return."""
    return [
        (month, f"{month_end(2000, month)} {ret}") for month, ret in returns.items()
    ]


def test_forecast_inputs_computes_predictor(answer):
    return_overrides = {(2, 37): -1.0, (3, 1): None}
    panel = [
        make_stock_row(c, m, return_overrides.get((c, m), 0.1))
        for c in (1, 2, 3)
        for m in range(1, 38)
    ]
    actual = answer(
        forecasting.forecast_inputs,
        company_months=panel,
        index_lines=index({36: 0.02, 37: 0.03}),
    )
    # The cumulative log return at row t is t * g, so at row 36 its mean is 18.5 * g and its lag 35 * g.
    g = log(1.1)
    december = month_end(2002, 12)
    january = month_end(2003, 1)
    assert actual == close(
        (1, december, None, 1.0, 18.5 * g, 16.5 * g, 0.02, 0.03),
        (1, january, None, 1.0, 19.5 * g, 16.5 * g, None, None),
        (2, december, None, 1.0, 18.5 * g, 16.5 * g, 0.02, 0.03),
        (3, january, None, 1.0, 18.5 * g, 16.5 * g, None, None),
    )


def test_forecast_calendar_windows_with_one_or_two_leap_days(answer):
    actual = answer(
        forecasting.forecast_calendar,
        company_months=[make_stock_row(1, m) for m in range(122)],
    )
    assert actual[0] == (
        month_end(2002, 11),
        month_end(1997, 11),
        month_end(2002, 9),
        1,
        0,
    )
    assert actual[-13] == (
        month_end(2009, 1),
        month_end(2004, 2),
        month_end(2008, 11),
        60,
        58,
    )
    assert actual[-1] == (
        month_end(2010, 1),
        month_end(2005, 1),
        month_end(2009, 11),
        61,
        59,
    )


@pytest.fixture
def four_stocks():
    """Stocks with momentum 0.1 * id. Sorts go long 4, short 2; linear weights are -1, 0, 1/3, 2/3."""
    holding_returns = {
        14: (0.5, 0.1, 0.3, 0.3),
        15: (0.0, 2.0, 0.0, 0.0),
        16: (1.0, 0.0, 0.0, 0.0),
    }
    return [
        make_stock_row(
            c, m, holding_returns[m][c - 1] if m in holding_returns else expm1(0.01 * c)
        )
        for c in range(1, 5)
        for m in range(1, 17)
    ]


def test_cumulative_returns_skip_loss_over_100_percent_and_stop_at_total_loss(
    answer, four_stocks
):
    actual = answer(
        portfolios.momentum_study, "momentum", 4, company_months=four_stocks
    )
    assert [row[1:] for row in actual[12:]] == close(
        (0.0, 0.0, 0.0),
        (log(1.2), log(1.2), log(0.8)),
        (None, None, log(0.8)),
        (log(1.2), log(1.2), None),
    )


def test_attribution_by_side(answer, four_stocks):
    actual = answer(
        portfolios.momentum_attribution, "momentum", 4, company_months=four_stocks
    )
    assert len(actual) == 18
    assert [row[1:] for row in actual[2:6]] == close(
        ("count_sort", "long", 1, 0.3, 1.0, 4, 1.0, 0.2, log(1.2)),
        ("count_sort", "short", 1, -0.1, 1.0, 2, -1.0, 0.2, log(1.2)),
        ("linear", "long", 2, 0.3, 1.0, 4, 2 / 3, -0.2, log(0.8)),
        ("linear", "short", 1, -0.5, 1.0, 1, -1.0, -0.2, log(0.8)),
    )


def test_panel_column_signal_is_lagged_one_month(answer):
    panel = [
        make_stock_row(c, m, sign * c / 10)
        for c in range(1, 5)
        for m, sign in ((1, 1), (2, -1))
    ]
    actual = answer(portfolios.momentum_study, "ret", 4, company_months=panel)
    assert [row[1] for row in actual] == approx([0, log(1 - 0.4 + 0.2)])


def test_value_portfolios_use_previous_month_signal(answer):
    ids = range(1, 101)
    book_values = [(c, 1, c) for c in ids] + [(c, 2, 101 - c) for c in ids]
    actual = answer(
        portfolios.value_portfolio_returns,
        company_months=[make_stock_row(c, m, c / 1000) for c in ids for m in (1, 2, 3)],
        fund_quarters=[
            make_filing(m, lpermco=c, seqq=b, txditcq=0, pstkrq=0)
            for c, m, b in book_values
        ],
    )
    # Ranks 68 to 100 average 84, and ranks 2 to 33 average 17.5.
    assert [row[2:] for row in actual if row[1] == "count_sort"] == close(
        (0, 0, 0.0), (33, 32, 0.0665), (33, 32, -0.0665)
    )


def test_multi_signal_returns_use_per_signal_direction_and_start_month(answer):
    def cap_weighted_return(first, last):
        return sum(c * c / 1000 for c in range(first, last + 1)) / sum(
            range(first, last + 1)
        )

    keys = [(c, m) for c in range(1, 101) for m in range(1, 5)]
    panel = [
        make_stock_row(c, m, c / 1000, cap=c, price=1, volume=c * c) for c, m in keys
    ]
    actual = answer(portfolios.multi_signal_returns, company_months=panel)
    low_minus_high = cap_weighted_return(1, 33) - cap_weighted_return(68, 99)
    assert [
        (*row[:2], row[5]) for row in actual if row[2] == "count_sort" and row[3]
    ] == close(
        *(
            (name, m, low_minus_high)
            for name in ("reversal", "size")
            for m in (FEB, MAR, APR)
        ),
        ("turnover", APR, cap_weighted_return(68, 100) - cap_weighted_return(2, 33)),
    )


def test_panel_market_return_and_index_coverage_audit(answer):
    panel = [
        make_stock_row(1, 1, cap=1),
        make_stock_row(1, 2, 0.1, cap=2),
        make_stock_row(1, 3, 0.1, cap=9),
    ]
    panel += [make_stock_row(2, 1, cap=6), make_stock_row(2, 3, 0.5, cap=9)]
    lines = index({1: 1.0, 2: 3.1, 3: 0.2})
    assert answer(
        audits.panel_versus_index, company_months=panel, index_lines=lines
    ) == close(
        (JAN, 0, None, 1.0, None), (FEB, 1, 0.1, 3.1, -3.0), (MAR, 2, 0.4, None, None)
    )
    assert answer(audits.audit_index_coverage) == [
        (1, FEB, None, 3.1, "above_one"),
        (1, MAR, None, None, "missing"),
        (2, MAR, None, None, "missing"),
    ]


def test_reconciles_market_cap_across_sources(answer):
    panel = [
        make_stock_row(1, 1, cap=4, ticker="OLD"),
        make_stock_row(1, 2, cap=None),
        make_stock_row(2, 1, ticker="NEW"),
    ]
    panel.append(make_stock_row(1, 3, cap=0, ticker="NEW", company_name="N"))
    filings = [make_filing(2, prccq=20, cshoq=100)]
    actual = answer(
        audits.reconcile_market_cap, company_months=panel, fund_quarters=filings
    )
    assert actual == close(
        (1, JAN, None, "OLD", 4.0, None, None),
        (1, FEB, None, "OLD", 4.0, 2.0, log(2)),
        (1, MAR, "N", "NEW", 0.0, 2.0, None),
        (2, JAN, None, "NEW", 1.0, None, None),
    )
    actual = answer(
        audits.ticker_cap_reconciliation, ticker_requests=[(1, "NEW"), (2, "new")]
    )
    assert actual == close(
        (1, JAN, "N", "NEW", 4.0, None, None),
        (1, FEB, "N", "NEW", 4.0, 2.0, log(2)),
        (1, MAR, "N", "NEW", 0.0, 2.0, None),
    )


def test_extract_row_counts_coercion_failures_and_duplicate_keys(answer):
    extract = [traded(1, 1, ret, permno=i) for i, ret in enumerate([0.1, 0.2, "C"])]
    extract += [
        traded(2, 1, 0.3, cusip="12345E02"),
        traded(2, 1, "", permno=9, cusip="12345E67"),
    ]
    extract.append(traded(3, 1, shrcd=73, trade_date="2001/02/30", cusip=" "))
    filings = [make_filing(1), make_filing(1), make_filing(2, lpermco=None)]
    assert answer(
        audits.stage_row_counts, security_months=extract, fund_quarters=filings
    ) == [
        ("common_shares", 5, 22, 110),
        ("fund_extract", 3, 45, 135),
        ("fundamentals", 1, 44, 44),
        ("merged", 2, 62, 124),
        ("securities", 2, 12, 24),
        ("security_extract", 6, 22, 132),
    ]
    failures = {row[1]: row[2:] for row in answer(audits.coercion_failures)[2:]}
    assert (failures["cusip"], failures["ret"]) == ((6, 3, 1, 2), (6, 1, 4, 1))
    assert failures["trade_date"] == (6, 0, 5, 1)
    assert [row[2:] for row in answer(build.split_repeated_keys)] == [
        *((i, ret, 2, True) for i, ret in enumerate([0.1, 0.2, None])),
        (2, 0.3, 1, False),
        (9, None, 1, False),
    ]


def test_predictive_regression_per_series(answer):
    pairs = {
        1: [(0, 1), (1, 3), (2, 2), (None, 9)],
        2: [(1, 1), (1, 2)],
        3: [(1, None)],
    }
    rows = [
        (s, month_end(2000, m), *p)
        for s, points in pairs.items()
        for m, p in enumerate(points)
    ]
    assert answer(evaluation.predictive_regression, factor_months=rows) == close(
        (1, 3, 1.5, 0.5, 0.25), (2, 2, None, None, None), (3, 0, None, None, None)
    )


def test_delivery_monitor_reports_daily_counts(answer):
    first_day = dt.date(2000, 3, 1)
    second_day = dt.date(2000, 3, 2)
    rows = [traded(1, 1, "C"), traded(1, 2), traded(1, 1, trade_date="soon")]
    messages = [
        make_update_message(i, first_day, row) for i, row in enumerate(rows)
    ] * 2
    messages.append(make_update_message(9, second_day, rows[1]))
    actual = answer(streams.stream_delivery_monitor, security_updates=messages)
    assert actual == [(first_day, 3, 1, 1, 1), (second_day, 1, 0, 0, 0)]


def test_computes_factor_from_extract(answer):
    # Company c's predictor is c times a level, which equals the next market return until May.
    levels = {1: 0.0, 2: 0.01, 3: 0.03, 4: 0.02, 5: 0.04, 6: 0.07}
    extract = [
        traded(c, m, expm1(-2 * c * x)) for c in (1, 2, 3) for m, x in levels.items()
    ]
    lines = index({1: 0} | {m + 1: x for m, x in levels.items()} | {7: 0.5})
    actual = answer(
        forecasting.extract_to_factor,
        SHORT_AVERAGE_RULES,
        security_months=extract,
        index_lines=lines,
    )
    assert [row[1:] for row in actual[2:]] == close(
        (0, None, 0.02, None), (3, 0.04, 0.04, 1.0), (3, 0.07, 0.5, 1.0)
    )


def test_timing_study_with_perfect_foresight_factor(answer):
    # Month -359 is January 1970, the first with 120 prior factor values. Their mean is 0.02.
    levels = {m: 0.01 if m % 2 else 0.03 for m in range(-483, -357)}
    panel = [
        make_stock_row(c, m, expm1(-2 * c * x))
        for c in (1, 2, 3)
        for m, x in levels.items()
    ]
    lines = index({-483: 0} | {m + 1: x for m, x in levels.items()})
    actual = answer(
        forecasting.panel_timing_study,
        SHORT_AVERAGE_RULES,
        company_months=panel,
        index_lines=lines,
    )
    position = 0.03 / (2.41 / 121)
    timing_ret = log(1 + position * 0.03)
    market_ret = log(1.03)
    assert actual[-2:] == close(
        (month_end(1970, 1), 0.5, 0.0, 0.0, 0.0),
        (month_end(1970, 2), position, timing_ret, market_ret, timing_ret - market_ret),
    )


def test_small_firm_share_excludes_cap_one_ulp_above_top_breakpoint(answer):
    panel = [make_stock_row(1, 1, cap=0.1), make_stock_row(2, 1, cap=0.3)]
    panel.append(make_stock_row(3, 1, cap=0.1 + 0.2, exchange_code=2))
    assert answer(explore.small_firm_cap_share, company_months=panel)[-1][1:4] == (
        100,
        0.3,
        2,
    )


def test_explore_built_panel(answer):
    extract = [
        traded(1, 1, 0.1, 1, ticker="A"),
        traded(1, 2, 0.1, 2, ticker="B", comnam="N"),
    ]
    extract += [
        traded(2, 1, cap=2),
        traded(3, 1, cap=3),
        traded(4, 1, cap=10, ticker="B"),
    ]
    filings = [make_filing(1, prccq=10, cshoq=100)]
    actual = answer(
        explore.explore_built_panel, security_months=extract, fund_quarters=filings
    )
    assert actual == close(
        ("A", 1, JAN, None, log(1.1), None, 1.0, 1.0, 0.0, 2.5, 10.0),
        ("A", 1, FEB, None, log(1.21), None, 2.0, 1.0, log(2), 2.5, 10.0),
        ("B", 1, JAN, "N", log(1.1), None, 1.0, 1.0, 0.0, 2.5, 10.0),
        ("B", 1, FEB, "N", log(1.21), None, 2.0, 1.0, log(2), 2.5, 10.0),
    )


def test_correction_reassigns_month_to_another_company_and_unlinks_filing(answer):
    actual = answer(
        refresh_merged_panel,
        security_months=[traded(1, 1, 0.1), traded(1, 2, 0.2)],
        fund_quarters=[make_filing(1, seqq=7, txditcq=0, pstkrq=0)],
        security_updates=[make_update_message(1, MAR, traded(2, 1, 0.5, permno=1))],
    )
    assert actual == close(
        (1, JAN, "removed", *[None] * 5, 0.1, 1.0, log(1.1), None, 7.0),
        (
            1,
            FEB,
            "kept",
            0.2,
            1.0,
            log(1.2),
            None,
            None,
            0.2,
            1.0,
            log(1.32),
            None,
            7.0,
        ),
        (2, JAN, "added", 0.5, 1.0, log(1.5), None, None, *[None] * 5),
    )
