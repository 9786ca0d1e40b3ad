"""Test selection, reshaping, summaries, quality checks and lookups against hand-computed values."""

import datetime as dt

import pytest
from pytest import approx

from factorloom.operators import (
    market,
    quality,
    ranking,
    reshape,
    selection,
    summaries,
    tickers,
)
from factorloom.sources.schemas import (
    COMPANY_MONTHS,
    INDEX_FILE,
    INDEX_LINES,
    TICKER_REQUESTS,
)
from factorloom.sources.text import parse_whitespace
from tests.support import assert_same_rows, collect_column, make_df, month_end

JAN, FEB, MAR, APR, MAY = (month_end(2000, month) for month in range(1, 6))


@pytest.fixture
def panel(spark):
    columns = ("company_id", "month_end", "ticker", "company_name", "market_cap")
    rows = [
        (1, JAN, "AB", "Old", 1.0),
        (1, FEB, "AB", None, None),
        (1, MAY, "XY", "New", 2.0),
        (2, JAN, "AB", "Second", 1.0),
        (3, JAN, None, "Third", None),
        (3, FEB, "AB", "Third", 9.0),
    ]
    return make_df(spark, COMPANY_MONTHS, [dict(zip(columns, row)) for row in rows])


def test_coerce_types_accepts_string_and_numeric_input(spark):
    schema = (
        "a string, b date, c string, d long, e double, f double, g string, h string"
    )
    df = make_df(
        spark, schema, [("2000/1/3", dt.date(2000, 2, 1), "1e2", 3, 4.0, 4.5, "", "")]
    )
    typed = selection.coerce_types(df, ["a", "b"], ["c", "d"], ["e", "f"], ["g"])
    assert tuple(typed.first()) == (JAN, FEB, 100.0, 3.0, 4, None, None, "")
    assert selection.rename_select(df, {"c": "x", "a": "y"}).columns == ["x", "y"]


@pytest.mark.parametrize(
    ("closed", "expected"),
    [
        ("both", {JAN, FEB, MAY}),
        ("left", {JAN, FEB}),
        ("right", {FEB, MAY}),
        ("neither", {FEB}),
    ],
)
def test_date_ranges(panel, closed, expected):
    assert (
        set(
            collect_column(selection.filter_dates(panel, JAN, MAY, closed), "month_end")
        )
        == expected
    )


def test_panel_filters_and_distinct_dates(panel):
    assert selection.slice_panel(panel, company_id=1).count() == 3
    assert selection.slice_panel(panel, company_id=3, month_end=FEB).count() == 1
    assert selection.filter_calendar_month(panel, 2).count() == 2
    assert selection.filter_codes(panel, "ticker", ["XY", "ab"]).count() == 1
    assert collect_column(
        summaries.get_distinct_dates(panel, after=JAN), "month_end"
    ) == [FEB, MAY]


def test_wide_to_long_round_trip(spark):
    wide = make_df(spark, "k int, a double, b double", [(1, 1.0, None), (2, 2.0, 3.0)])
    long = reshape.to_long(wide, ["k"], {"a": "a", "b": "b"}, "name", "value")
    assert long.count() == 4
    assert_same_rows(reshape.to_wide(long, ["k"], "name", "value", ["a", "b"]), wide)


def test_first_and_last_non_null_are_computed_per_column(panel):
    subset = panel.filter("company_id = 1 and ticker = 'AB'")
    last = summaries.get_last_non_null(
        subset, ["company_id"], "month_end", ["company_name", "price"]
    )
    assert tuple(last.first()) == (1, FEB, "Old", None)
    first = summaries.get_first_non_null(
        panel, ["company_id"], "month_end", ["market_cap"]
    )
    assert tuple(first.filter("company_id = 3").first()) == (3, JAN, 9.0)


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    rows = [(1.0, 3.0, 5.0), (2.0, 2.0, 5.0), (3.0, 1.0, 5.0), (9.0, None, 5.0)]
    matrix = summaries.correlation_matrix(
        make_df(spark, "a double, b double, c double", rows), "abc"
    )
    cells = {row[0] + row[1]: row[2:] for row in matrix.collect()}
    assert len(cells) == 9
    assert cells["ab"] == cells["ba"] == approx((3, -1))
    assert (cells["aa"], cells["ac"], cells["cc"]) == ((4, 1.0), (4, None), (4, None))


def test_top_by_size_breaks_ties_by_id_and_ranks_null_caps_last(panel):
    assert collect_column(
        ranking.top_by_size(panel, JAN), "company_id", "size_rank"
    ) == [1, 2, 3]


def test_head_and_tail_overlap_for_short_table(panel):
    result = ranking.head_and_tail(panel.filter("company_id = 3"), 5, ["month_end"])
    assert collect_column(result, "month_end", ["side", "row_no"]) == [
        JAN,
        FEB,
        JAN,
        FEB,
    ]


def test_key_uniqueness_checks(panel):
    assert tuple(quality.check_key_unique(panel, ["ticker"]).first()) == (
        6,
        1,
        2,
        False,
    )
    assert collect_column(
        quality.find_duplicate_keys(panel, ["company_id"]), "n_rows", "company_id"
    ) == [3, 2]
    assert quality.find_duplicate_keys(
        panel, ["company_id"], "market_cap"
    ).collect() == [(1, 2)]
    quality.require_unique(panel, ["company_id", "month_end"])
    with pytest.raises(quality.IntegrityError, match="company_id"):
        quality.require_unique(panel, ["company_id"])


def test_distinct_profile_compares_numbers_by_value(spark, either_route):
    rows = [(1, 0.0, "a"), (1, -0.0, "A"), (1, None, "a"), (2, 1.0, "b")]
    profile = quality.distinct_profile(
        make_df(spark, "k int, x double, t string", rows), ["k"], "xt"
    )
    assert sorted(profile.collect()) == [(1, "t", 2, 3), (1, "x", 1, 3)]


def test_continuity_report_and_missing_share(panel):
    report = quality.continuity_report(panel)
    assert collect_column(report, "max_step", "company_id") == [3, None, 1]
    assert collect_column(report, "is_continuous", "company_id") == [False, True, True]
    null_report = quality.missing_share(
        panel, ["company_id"], "market_cap", max_missing=1 / 3
    )
    assert collect_column(null_report, "passes", "company_id") == [True, True, False]


def test_ticker_resolves_to_latest_holder(spark, panel, either_route):
    requested_tickers = ["AB", "AB", "AB", "ab", " AB", None]
    requests = make_df(spark, TICKER_REQUESTS, list(enumerate(requested_tickers)))
    resolved = tickers.resolve_tickers(panel, requests).orderBy("request_id").collect()
    assert [row[2:] for row in resolved] == [(1, "Old", FEB)] * 3 + [
        (None, None, None)
    ] * 3
    candidates = tickers.ticker_candidates(panel, requests)
    assert collect_column(candidates, "company_id", "recency_rank") == [1, 3, 2]
    history = tickers.get_holder_histories(panel, requests, lambda df: df)
    assert history.select("ticker", "company_name").collect() == [("AB", "Old")] * 3


def test_next_return_is_computed_before_lines_are_dropped(spark, either_route):
    # A synthetic index file with every kind of data quality issue.
    texts = [
        "  caldt vwretd",
        "2000/01/31 .",
        " \t",
        "2000/02/29\t.2 x",
        "caldt",
        "n/a  .3",
    ]
    texts += ["2000/04/28 9", "2000/04/28 .4", "2000/05/31 .5", "2000/06/30"]
    lines = make_df(spark, INDEX_LINES, list(enumerate(texts))[::-1])
    series = market.prepare_index_series(parse_whitespace(lines, INDEX_FILE))
    assert sorted(series.collect()) == [
        (JAN, None, 0.2),
        (FEB, 0.2, 0.3),
        (APR, 0.4, 0.5),
    ]
    assert collect_column(market.find_missing_months(series), "month_end") == [MAR]


def test_company_exactly_at_interpolated_breakpoint_is_small(spark):
    # In double precision, the midpoint of 0.3 and 0.6 is slightly below 0.45.
    caps = [(1, 0.3), (1, 0.6), (2, 0.45), (2, 0.4501), (2, None)]
    rows = [
        {"month_end": JAN, "exchange_code": code, "market_cap": cap}
        for code, cap in caps
    ]
    share = market.small_firm_cap_share(
        make_df(spark, COMPANY_MONTHS, rows), [50]
    ).first()
    assert share[2:] == approx((0.45, 2, 0.5, 0.75 / 1.8001))
