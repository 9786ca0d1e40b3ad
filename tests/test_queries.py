"""Test the built-in queries against their reference SQL on dirty and skewed tables."""

import re

import pytest

from factorloom.operators import joins
from factorloom.queries.catalog import all_queries
from factorloom.session import GROUP_ROW_LIMIT
from tests.damage import write_low_cardinality_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    run_sql,
    setting,
    get_reference_sql,
)

QUERIES = all_queries()

# Approximations and fitted models, which are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_extract_coverage",
    "approx_momentum_breakpoints",
    "approx_size_quantiles",
    "learned_return_signal",
    "multi_factor_three_pass",
}

# Together, these queries cover every code path for oversized groups.
REPARTITIONING_QUERIES = [
    "clean_fundamentals",
    "filing_conflicts",
    "forecast_decay_by_decade",
    "momentum_breakpoints",
    "multi_signal_returns",
    "prepare_index_series",
    "prototype_merge",
    "resolve_tickers",
    "size_quantiles",
    "split_repeated_keys",
    "upsert_security_updates",
]

# These queries select among candidate rows, so results depend on tie-breaking and null handling.
ROW_SELECTION_QUERIES = [
    "build_merged_panel",
    "clean_fundamentals",
    "clean_securities",
    "collapse_cap_weighted",
    "filer_quarterly_flows",
    "largest_companies",
    "momentum_holdings",
    "point_in_time_panel",
    "small_firm_cap_share",
    "stream_security_updates",
    "ticker_candidates",
    "value_portfolio_returns",
]


@pytest.fixture(scope="module")
def colliding_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("colliding")
    write_low_cardinality_tables(data_dir)
    return str(data_dir)


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name, query in QUERIES.items() if get_reference_sql(query) is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, damaged_tables, name):
    query = QUERIES[name]
    result = query(spark, damaged_tables)
    expected = run_sql(get_reference_sql(query), damaged_tables)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", physical_plan(result))


@pytest.mark.parametrize("name", REPARTITIONING_QUERIES)
def test_query_matches_reference_sql_with_oversized_groups(
    spark, damaged_tables, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 15)
    query = QUERIES[name]
    with setting(spark, GROUP_ROW_LIMIT, 15):
        assert_matches_sql(
            query(spark, damaged_tables), get_reference_sql(query), damaged_tables
        )


@pytest.mark.parametrize("name", ROW_SELECTION_QUERIES)
def test_query_matches_reference_sql_with_many_ties(spark, colliding_tables, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, colliding_tables), get_reference_sql(query), colliding_tables
    )
