"""Test cleaning and merging against hand-computed results."""

import datetime as dt
import math

import pytest
from pytest import approx

from factorloom.operators import fundamentals, securities
from factorloom.operators.corrections import (
    apply_corrections,
    with_empty_correction_columns,
)
from factorloom.operators.joins import join_panels, merge_mixed_frequency
from factorloom.operators.signals import market_features, with_momentum
from factorloom.sources.schemas import (
    COMPANY_MONTHS,
    FUND_QUARTERS,
    SECURITY_MONTHS,
    SECURITY_UPDATES,
)
from tests.rows import make_filing, make_update_message, share_class
from tests.support import assert_same_rows, collect_column, make_df, month_end

A = share_class(1, price=10, cap=3, ret=".10", volume=100)
B = share_class(2, price=20, cap=1, ret=".02", volume=50)
C = share_class(3, price=5, cap=6, ret="C", volume=40)


def collect_cleaned_rows(spark, *share_classes):
    panel = securities.clean_securities(
        make_df(spark, SECURITY_MONTHS, list(share_classes))
    )
    return [
        (row.security_id, row.market_cap, row.ret, row.volume)
        for row in panel.collect()
    ]


def test_split_adjustment(spark):
    raw_row = A | {
        "prc": -20.0,
        "cfacpr": 2.0,
        "cfacshr": 2.0,
        "shrout": 50_000,
        "vol": 300,
    }
    extract = make_df(
        spark, SECURITY_MONTHS, [raw_row, B | {"cfacpr": 0.0}, C | {"prc": math.nan}]
    )
    adjusted_rows = (
        securities.adjusted_share_classes(extract).orderBy("security_id").collect()
    )
    assert [row[-5:] for row in adjusted_rows] == [
        (True, 10, 100_000, 600, 1),
        (False, None, 50_000, 50, None),
        (False, None, 1_200_000, 40, None),
    ]


@pytest.mark.parametrize(
    ("classes", "expected"),
    [
        pytest.param([A, B], (1, 4, 0.08, 200), id="two returns"),
        pytest.param([A, B, C], (3, 10, 0.08, 440), id="lead without a return"),
        pytest.param([A, C], (1, 3, 0.10, 100), id="one return stands alone"),
        pytest.param([A, A], (1, 6, 0.10, 200), id="repeats count"),
        pytest.param([A | {"permno": 9}, A], (1, 6, 0.10, 200), id="equal caps"),
        pytest.param(
            [A, B | {"shrcd": 73}], (1, 3, 0.10, 100), id="only common shares"
        ),
        pytest.param(
            [B | {"prc": None}, A | {"prc": None}], (1, 0, 0.10, 100), id="no caps"
        ),
        pytest.param(
            [A | {"prc": None}], (1, None, 0.10, 100), id="lone class without a cap"
        ),
    ],
)
def test_aggregates_share_classes_by_company(spark, classes, expected):
    assert collect_cleaned_rows(spark, *classes) == [approx(expected)]


def test_drops_months_with_missing_return_or_key(spark):
    assert (
        collect_cleaned_rows(spark, C, A | {"permco": None}, B | {"trade_date": "n/a"})
        == []
    )
    assert collect_cleaned_rows(spark, C, A | {"prc": None}, B | {"prc": None}) == []


def test_cap_weighted_aggregation(spark):
    zero_cap_rows = [row | {"permco": 2, "shrout": 0} for row in (B, A)]
    extract = make_df(spark, SECURITY_MONTHS, [A, B, *zero_cap_rows, C | {"permco": 3}])
    aggregated_df = securities.collapse_cap_weighted(
        securities.adjusted_share_classes(extract)
    )
    assert collect_column(aggregated_df, "volume", "company_id") == approx(
        [87.5, 100, 40]
    )
    assert collect_column(aggregated_df, "ret", "company_id") == approx(
        [0.08, 0.10, None]
    )


def test_deduplicates_filings_by_completeness_then_lowest_filer_id(spark):
    duplicates = [
        make_filing(3, gvkey=1),
        make_filing(3, gvkey=3, atq=1.0),
        make_filing(3, gvkey=2, ltq=2.0),
    ]
    duplicates.append(make_filing(3, gvkey=0, atq=math.inf, conm=""))
    deduped_rows = fundamentals.clean_fundamentals(
        make_df(spark, FUND_QUARTERS, duplicates)
    ).collect()
    assert [
        (row["filer_id"], row["liabilities"], row["missing_count"])
        for row in deduped_rows
    ] == [(2, 2.0, 38)]


def test_converts_year_to_date_totals_to_quarterly_flows(spark, either_route):
    ytd_totals = zip((3, 6, 9, 12), (10, 25, 45, 70), (10, None, 45, 70))
    rows = [
        make_filing(month, oancfy=cash_flow, capxy=capex)
        for month, cash_flow, capex in ytd_totals
    ]
    rows += [
        make_filing(15, fyearq=2001, oancfy=7),
        make_filing(18, fyearq=None, oancfy=9),
    ]
    flows = fundamentals.clean_fundamentals(make_df(spark, FUND_QUARTERS, rows[::-1]))
    actual = (
        flows.orderBy("month_end")
        .select("operating_cash_flow", "capex", "dividends")
        .collect()
    )
    assert list(zip(*actual)) == [
        (10, 15, 20, 25, 7, None),
        (10, -10, 45, 25, None, None),
        (None,) * 6,
    ]


def test_filer_flows_sort_by_value_within_month_with_nulls_last(spark, either_route):
    rows = [make_filing(3, oancfy=10)] * 2 + [
        make_filing(6, oancfy=40),
        make_filing(6, oancfy=25, atq=1.0),
    ]
    flows = fundamentals.filer_quarterly_flows(make_df(spark, FUND_QUARTERS, rows))
    order_by = ["month_end", "operating_cash_flow"]
    assert collect_column(flows, "operating_cash_flow", order_by) == [0, 10, 15, 15]


def test_book_equity_applies_fallbacks_per_row(spark):
    base_fields = {"ceqq": 80, "pstkrq": 5, "atq": 300, "ltq": 210, "txditcq": 10}
    variants = [{"seqq": 70}, {}, {"ceqq": None}, {"pstkrq": None}]
    rows = [
        make_filing(3 * (i + 1), **base_fields | variant)
        for i, variant in enumerate(variants)
    ]
    parsed_df = fundamentals.parse_filings(make_df(spark, FUND_QUARTERS, rows))
    features = fundamentals.fundamental_features(parsed_df)
    assert collect_column(features, "shareholder_equity") == [70, 85, 90, 90]
    assert collect_column(features, "book_equity") == [75, 90, 95, None]


@pytest.fixture
def monthly(spark):
    prices = {2: 1.0, 3: None, 4: 3.0, 7: None, 9: 5.0}
    rows = [(1, month_end(2000, month), price) for month, price in prices.items()]
    return make_df(spark, "company_id long, month_end date, price double", rows)


@pytest.fixture
def quarterly(spark):
    values = [
        (1, 3, 10.0, 1.0),
        (1, 6, 20.0, 2.0),
        (1, 9, None, 3.0),
        (2, 2, 99.0, 99.0),
    ]
    rows = [
        (company_id, month_end(2000, month), *rest)
        for company_id, month, *rest in values
    ]
    return make_df(
        spark, "company_id long, month_end date, sales double, price double", rows
    )


def test_merge_forward_fills_all_columns_and_drops_unmatched_quarters(
    monthly, quarterly
):
    merged_df = merge_mixed_frequency(monthly, quarterly)
    assert collect_column(merged_df, "sales") == [None, 10, 10, 10, 10]
    assert collect_column(merged_df, "price_fund") == [None, 1, 1, 1, 3]
    assert collect_column(merged_df, "price") == [1, 1, 3, 3, 5]


def test_merge_without_forward_fill_matches_left_join(monthly, quarterly):
    assert_same_rows(
        merge_mixed_frequency(monthly, quarterly, []), join_panels(monthly, quarterly)
    )
    with pytest.raises(ValueError, match="suffixes"):
        join_panels(monthly, quarterly, rsuffix="")


def test_point_in_time_join_uses_only_published_filings(spark):
    publication_dates = {3: "2000/04/30", 6: "2000/11/05", 9: "2000/08/01", 12: "n/a"}
    rows = [
        make_filing(month, rdq=date, saleq=month)
        for month, date in publication_dates.items()
    ]
    quarters = fundamentals.parse_filings(make_df(spark, FUND_QUARTERS, rows))
    months = [(1, month_end(2000, month)) for month in (3, 4, 8, 10, 11, 14)]
    panel = make_df(spark, "company_id long, month_end date", months)
    joined_df = fundamentals.point_in_time_join(panel, quarters, ["sales"])
    assert collect_column(joined_df, "sales") == [None, 3, 3, 9, 9, 9]
    assert collect_column(joined_df, "age_months") == [None, 1, 5, 1, 2, 5]


def test_unmatched_quarters_include_reason(spark, monthly):
    keys = [(1, month_end(2000, month)) for month in (1, 3, 6, 12)] + [
        (2, month_end(2000, 3))
    ]
    quarters = make_df(spark, "company_id long, month_end date", keys)
    unmatched_df = fundamentals.find_unmatched_quarters(monthly, quarters)
    assert collect_column(unmatched_df, "reason") == ["before", "gap", "after"]


def test_momentum_spans_ten_returns_and_turnover_is_a_ratio_of_means(spark):
    rows = [
        {
            "company_id": 1,
            "month_end": month_end(2000, 2 * i),
            "ret": math.expm1(i / 100),
        }
        | {"price": 2.0, "volume": 1e9, "market_cap": float(i)}
        for i in range(1, 15)
    ]
    features = with_momentum(market_features(make_df(spark, COMPANY_MONTHS, rows)))
    assert collect_column(features, "momentum") == approx([None] * 13 + [0.65])
    assert collect_column(features, "turnover")[:4] == approx(
        [None, None, 2 / 2, 2 / 3]
    )


def test_corrections_are_idempotent_and_independent_of_order_and_batching(
    spark, either_route
):
    extract = with_empty_correction_columns(
        make_df(spark, SECURITY_MONTHS, [A, A, A, B, C | {"trade_date": ""}])
    )
    latest = make_update_message(
        1, dt.date(2019, 3, 1), A | {"trade_date": "2000-1-3", "ret": None}
    )
    older = make_update_message(2, dt.date(2019, 2, 1), A | {"ret": ".5"})
    inserted = make_update_message(
        3, dt.date(2019, 2, 1), B | {"trade_date": "2000/02/29"}
    )
    undated = make_update_message(4, dt.date(2019, 4, 1), C | {"trade_date": ""})

    def upsert(df, *messages):
        return apply_corrections(df, make_df(spark, SECURITY_UPDATES, list(messages)))

    single_batch_df = upsert(extract, older, latest, latest, inserted, undated)
    assert collect_column(single_batch_df, "update_id", ["permno", "update_id"]) == [
        1,
        None,
        3,
        None,
    ]
    assert_same_rows(
        upsert(upsert(extract, latest, inserted), older, inserted), single_batch_df
    )
