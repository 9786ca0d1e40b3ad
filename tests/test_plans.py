"""Tests for physical plan properties that matter at scale: shuffle counts and scan pruning."""

import re

import pytest

from factorloom.operators.joins import joined_row_count
from factorloom.operators.quality import continuity_report
from factorloom.queries.catalog import all_queries
from factorloom.session import materialize
from factorloom.sources.tables import read_company_months
from tests.support import physical_plan, setting


@pytest.fixture
def plan_of(spark, data_root):
    def explain(name):
        with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            return physical_plan(all_queries()[name](spark, f"{data_root}/sf0.001"))

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("adjust_for_splits", 0),
        ("largest_companies", 0),
        ("collapse_cap_weighted", 1),
        ("filer_quarterly_flows", 1),
        ("momentum_signal", 1),
        ("size_quantiles_weighted", 1),
        ("split_date_r2", 1),
        ("rolling_oos_r2", 1),
        ("forecast_correlations", 1),
        ("drawdowns", 1),
        ("point_in_time_panel", 2),
        ("reconcile_market_cap", 3),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange", plan_of(name))) == shuffles


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("largest_companies", "EqualTo(month_end,2018-01-31)", 4),
        ("size_quantiles", "EqualTo(exchange_code,1)", 3),
        ("duplicate_company_months", "In(shrcd, [10,11])", 5),
        ("missing_share_screen", "LessThan(month_end,2018-06-30)", 3),
        ("store_and_slice_panel", "EqualTo(company_id,", 12),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    *_, (filters, schema) = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(name)
    )
    assert pushed in filters
    assert schema.count(":") == columns


def test_materialized_table_supports_column_pruning(spark):
    materialized_df = materialize(spark.range(3).selectExpr("id", "id + 1 as other"))
    assert "ReadSchema: struct<id:bigint>" in physical_plan(
        materialized_df.select("id")
    )


def test_filings_are_semi_joined_to_requested_companies_before_shuffle(plan_of):
    plan_above_scan = plan_of("ticker_cap_reconciliation").partition(
        "fund_quarters.parquet"
    )[0]
    assert re.search(
        r"Join \[lpermco.*LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )


def test_gap_and_duplicate_detection_uses_one_shuffle(spark, data_root):
    report_df = continuity_report(
        read_company_months(spark, f"{data_root}/sf0.001"), repeats=True
    )
    assert physical_plan(report_df).count("Exchange") == 1


def test_joined_row_count_avoids_join(spark, data_root):
    panel_df = read_company_months(spark, f"{data_root}/sf0.001")
    assert "Join" not in physical_plan(joined_row_count(panel_df, panel_df))
