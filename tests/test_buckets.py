"""Test that bucket counts scale with table size to bound per-task sorts. All data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from factorloom.operators import fundamentals, joins, securities
from factorloom.plans import build, deliveries, studies
from factorloom.queries.evaluation import rolling_oos_r2
from factorloom.session import BUCKET_CELL_LIMIT
from factorloom.sources.schemas import FUND_QUARTERS, SECURITY_MONTHS, SECURITY_UPDATES
from tests.rows import make_filing, make_update_message, share_class
from tests.support import assert_same_rows, make_df, month_end, physical_plan, setting


@pytest.fixture
def small_buckets(spark):
    with (
        setting(spark, BUCKET_CELL_LIMIT, 1000),
        setting(spark, "spark.sql.shuffle.partitions", 2),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def traded(company_id, month, ret="0.01"):
    row = share_class(company_id, price=month, cap=company_id, ret=ret, volume=100)
    return row | {"permco": company_id, "trade_date": str(month_end(2000, month))}


def make_extracts(spark, num_companies):
    """Build January to May security rows and March and June filings for each company."""
    ids = range(1, num_companies + 1)
    security_months = [
        traded(company_id, month) for company_id in ids for month in range(1, 6)
    ]
    filings = [
        make_filing(month, lpermco=company_id, atq=1.0)
        for company_id in ids
        for month in (3, 6)
    ]
    return make_df(spark, SECURITY_MONTHS, security_months), make_df(
        spark, FUND_QUARTERS, filings
    )


def delivery(spark, *rows):
    messages = [
        make_update_message(i, month_end(2001, 1), row) for i, row in enumerate(rows)
    ]
    return make_df(spark, SECURITY_UPDATES, messages)


def make_factor_series(spark, num_series):
    """Build ``num_series`` factor series with two monthly rows each."""
    return spark.range(2 * num_series).selectExpr(
        "id div 2 as series_id",
        "last_day(make_date(2000, int(1 + id % 2), 1)) as month_end",
        "sin(id) as factor",
        "cos(id) / 10 as next_ret",
    )


def count_nonempty_partitions(df):
    return len({row[0] for row in df.select(spark_partition_id(), "*").collect()})


def test_build_scales_bucket_count_and_refresh_preserves_it(
    spark, store, small_buckets
):
    security_months, filings = make_extracts(spark, 50)
    deliveries.run_store_extract(security_months, store)
    build.run_build(security_months, filings, store)
    diff_df = build.run_refresh(delivery(spark, traded(1, 6)), store)
    tables = [
        store.read(name)
        for name in (build.SECURITIES, build.FUNDAMENTALS, build.MERGED)
    ]
    assert [
        count_nonempty_partitions(table.groupBy("company_id").count())
        for table in tables
    ] == [6, 6, 6]
    assert "Exchange" not in physical_plan(joins.merge_mixed_frequency(*tables[:2]))
    assert "Exchange" not in physical_plan(diff_df)
    assert dict(diff_df.groupBy("status").count().collect()) == {
        "kept": 250,
        "added": 1,
    }


def test_refresh_cleans_only_months_from_earliest_correction_onward(
    spark, store, monkeypatch
):
    security_months, filings = make_extracts(spark, 5)
    deliveries.run_store_extract(security_months, store)
    build.run_build(security_months, filings, store)
    store.write(deliveries.STALE_COMPANIES, make_df(spark, "permco long", [(4,)]))
    deliveries.run_corrections(delivery(spark, traded(1, 4, ret="C")), store)
    reassigned_row = traded(2, 5) | {"permco": 3}
    captured_dfs = []
    original_clean = securities.clean_securities
    monkeypatch.setattr(
        securities,
        "clean_securities",
        lambda df: captured_dfs.append(df) or original_clean(df),
    )
    build.run_refresh(delivery(spark, traded(1, 6), reassigned_row), store)

    assert dict(captured_dfs[0].groupBy("permco").count().collect()) == {
        1: 3,
        3: 2,
        4: 5,
    }
    rebuilt_df = build.build_merged_panel(
        deliveries.read_corrected_extract(store), filings
    )
    assert_same_rows(store.read(build.MERGED), rebuilt_df)


def test_join_scales_partition_count_when_too_large_to_broadcast(
    spark, small_buckets, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    filtered_df = joins.restrict_to_universe(
        spark.range(6000), spark.range(100), exclude=True
    )
    assert (filtered_df.count(), count_nonempty_partitions(filtered_df)) == (5900, 6)


@pytest.mark.parametrize(("companies", "tasks"), [(45, 6), (135, 16)])
def test_unmatched_quarters_partitions_scale_with_company_count(
    spark, small_buckets, companies, tasks
):
    security_months, filings = make_extracts(spark, companies)
    unmatched_df = fundamentals.find_unmatched_quarters(
        securities.clean_securities(security_months),
        fundamentals.clean_fundamentals(filings),
    )
    assert unmatched_df.groupBy("reason").count().collect() == [("after", companies)]
    assert count_nonempty_partitions(unmatched_df) == tasks


def test_timing_study_writes_multiple_files_for_many_series(
    spark, store, small_buckets
):
    timing_df = studies.run_timing_study(make_factor_series(spark, 60), store)
    assert (timing_df.count(), len(timing_df.inputFiles())) == (120, 6)


@pytest.mark.parametrize(("series", "tasks"), [(40, 4), (120, 12)])
def test_rolling_r2_partitions_scale_with_series_count(
    spark, tmp_path, small_buckets, series, tasks
):
    make_factor_series(spark, series).write.parquet(
        str(tmp_path / "factor_months.parquet")
    )
    scores_df = rolling_oos_r2(spark, str(tmp_path))
    assert physical_plan(scores_df).count("Exchange") == 1
    assert count_nonempty_partitions(scores_df) == tasks
