"""End-to-end tests for the batch jobs: output tables, reports and failure conditions."""

import shutil

import pyarrow.parquet as pq
import pytest

from factorloom import TableStore
from factorloom.cli import main
from factorloom.operators import securities
from factorloom.operators.quality import IntegrityError
from factorloom.plans import build, deliveries, studies
from factorloom.queries import (
    audits_sql,
    build_sql,
    deliveries_sql,
    forecasting_sql,
    streams_sql,
)
from factorloom.sources.schemas import SECURITY_MONTHS, SECURITY_UPDATES
from factorloom.sources.tables import read_company_months, read_table
from tests.rows import make_update_message, share_class
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    make_df,
    month_end,
    only_one_partition_used,
)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def vendor_files(tables, tmp_path_factory):
    """Write the extracts and the index as vendor-format text files and return their directory."""
    vendor_dir = tmp_path_factory.mktemp("vendor")
    for name in ("security_months", "fund_quarters"):
        table = pq.read_table(f"{tables}/{name}.parquet")
        header = [
            column.upper().replace("TRADE_DATE", "date")
            for column in table.column_names
        ]
        rows = (
            ["" if v is None else str(v) for v in row.values()]
            for row in table.to_pylist()
        )
        (vendor_dir / name).write_text(
            "\n".join(map("\t".join, [header, *rows])), encoding="utf-8"
        )
    lines = pq.read_table(f"{tables}/index_lines.parquet").sort_by("line_no")[
        "line_text"
    ]
    (vendor_dir / "index").write_text("\n".join(lines.to_pylist()))
    return vendor_dir


@pytest.fixture(scope="module")
def built(spark, vendor_files):
    store = TableStore(spark, str(vendor_files / "store"))
    monthly_path = vendor_files / "security_months"
    quarterly_path = vendor_files / "fund_quarters"
    run(store, "build", securities=monthly_path, fundamentals=quarterly_path)
    return store


def run(store, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*args, f"--store={store.root}", *flags])


def test_build_from_text_files_matches_reference_sql(built, tables):
    assert_matches_sql(built.read(build.MERGED), build_sql.BUILD_MERGED_PANEL, tables)
    for table_name in (build.SECURITIES, build.FUNDAMENTALS):
        gaps_sql = f"""SELECT * EXCLUDE (history) FROM ({audits_sql.CONTINUITY_REPORT})
            WHERE history = '{table_name}' AND NOT is_continuous"""
        assert_matches_sql(built.read(f"{table_name}_gaps"), gaps_sql, tables)


def test_stores_common_share_input_size(spark, built, store, tables):
    row_count = (
        read_table(spark, tables, "security_months").filter("shrcd in (10, 11)").count()
    )
    assert built.read("securities_input").collect() == [
        ("common_shares", row_count, 22, 22 * row_count)
    ]
    null_key_row = share_class(1, price=1, cap=1, ret="0", volume=1) | {"permco": None}
    build.run_clean_securities(make_df(spark, SECURITY_MONTHS, [null_key_row]), store)
    assert store.read("securities_input").collect() == [("common_shares", 1, 22, 22)]


def test_explore_derives_ticker_history_and_size_quantiles_from_panel(built):
    merged_df = built.read(build.MERGED)
    latest_first_df = merged_df.sort("month_end", "company_id", ascending=[False, True])
    ticker_row = latest_first_df.dropna(subset="ticker").first()
    run(built, "explore", tickers=ticker_row.ticker)
    history_df = built.read("ticker_histories").select(
        "company_id", "month_end", "market_cap"
    )
    company_df = merged_df.filter(merged_df["company_id"] == ticker_row.company_id)
    assert_same_rows(history_df, company_df.select(history_df.columns))
    candidate_ids = collect_column(
        built.read("ticker_candidates"), "company_id", "recency_rank"
    )
    assert candidate_ids[0] == ticker_row.company_id
    assert built.read("largest_companies").count() == 5

    eligible_df = merged_df.filter(
        "month(month_end) = 1 and exchange_code = 1 and market_cap > 0"
    )
    max_cap_df = (
        eligible_df.groupBy("month_end").max("market_cap").toDF("month_end", "p100")
    )
    for name in ("size_quantiles", "size_quantiles_weighted"):
        assert_same_rows(
            built.read(name).filter("p100 > 0").select(max_cap_df.columns), max_cap_df
        )


def test_feature_stages_are_idempotent(built):
    for name, run_stage in [
        (build.SECURITIES, build.run_market_features),
        (build.FUNDAMENTALS, build.run_fundamental_features),
    ]:
        before_df = built.read(name)
        run_stage(before_df, built)
        assert_same_rows(built.read(name), before_df)


def test_studies_run_on_built_panel(built, vendor_files, tables):
    run(built, "momentum", min_count=3)
    assert built.read("momentum_portfolios").filter("linear <> 0").count() > 0
    totals_df = (
        built.read("momentum_holdings").groupBy("month_end").sum("linear_contribution")
    )
    returns_df = (
        built.read("momentum_returns")
        .filter("scheme = 'linear'")
        .select("month_end", "ret")
    )
    assert_same_rows(
        totals_df.toDF("month_end", "ret").filter("ret <> 0"),
        returns_df.filter("ret <> 0"),
    )

    run(built, "forecast", index=vendor_files / "index")
    assert_matches_sql(
        built.read(studies.INDEX), forecasting_sql.PREPARE_INDEX_SERIES, tables
    )
    assert_matches_sql(built.read("index_gaps"), forecasting_sql.INDEX_GAPS, tables)
    assert built.read("index_problems").count() > 0
    assert built.read("forecasts_correlations").count() == 16

    run(built, "timing", anchor="2017-12-31")
    timing_df = built.read(studies.TIMING)
    assert timing_df.count() == built.read(studies.FORECASTS).count() > 0
    assert {"excess_cum", "r2_rolling", "r2_through_2010"} <= set(timing_df.columns)
    assert built.read("timing_correlations").count() == 16


def test_corrections_are_idempotent(store, tables):
    updates_path = f"{tables}/security_updates.parquet"
    run(
        store,
        "correct",
        updates=updates_path,
        securities=f"{tables}/security_months.parquet",
    )
    run(store, "correct", updates=updates_path)
    corrected_df = store.read(deliveries.SECURITY_EXTRACT).drop("received_at")
    assert_matches_sql(corrected_df, deliveries_sql.UPSERT_SECURITY_UPDATES, tables)


def test_correction_uses_only_affected_year_partition(spark, store):
    row = share_class(1, price=1, cap=1, ret="0", volume=1)
    extract = [
        row | {"trade_date": date}
        for date in ("1999/1/29", "2000/1/3", "2001/1/31", "?")
    ]
    deliveries.run_store_extract(make_df(spark, SECURITY_MONTHS, extract), store)
    update = make_update_message(
        1, month_end(2001, 2), row | {"trade_date": " 2000-01-31", "ret": "1"}
    )
    with only_one_partition_used(store, security_extract=2000):
        deliveries.run_corrections(make_df(spark, SECURITY_UPDATES, [update]), store)
    assert collect_column(
        store.read(deliveries.SECURITY_EXTRACT), "ret", "trade_date"
    ) == ["1", "0", "0", "0"]


def test_rebuild_applies_corrections_and_reuses_fundamentals(built, store, tables):
    store.write(build.FUNDAMENTALS, built.read(build.FUNDAMENTALS))
    input_paths = {
        name: f"{tables}/security_{name}.parquet" for name in ("months", "updates")
    }
    run(
        store,
        "correct",
        securities=input_paths["months"],
        updates=input_paths["updates"],
    )
    run(store, "build", "--corrected")
    before_df = built.read(build.MERGED)
    after_df = store.read(build.MERGED)
    assert before_df.columns == after_df.columns
    assert before_df.filter("year(month_end) = 2019").isEmpty()
    assert not after_df.filter("year(month_end) = 2019").isEmpty()


def test_retried_or_repeated_refresh_matches_full_rebuild(
    built, store, tables, monkeypatch
):
    shutil.copytree(built.root, store.root)
    updates_path = f"{tables}/security_updates.parquet"
    with monkeypatch.context() as patch, pytest.raises(IntegrityError):
        patch.setattr(
            build, "merge_mixed_frequency", lambda *_: built.read(build.MERGED).limit(0)
        )
        run(store, "refresh", updates=updates_path)
    assert_same_rows(store.read(build.MERGED), built.read(build.MERGED))

    run(store, "refresh", updates=updates_path)
    assert_matches_sql(
        store.read("refreshed_months"), deliveries_sql.REFRESH_MERGED_PANEL, tables
    )
    run(store, "refresh", updates=updates_path)
    assert store.read("refreshed_months").filter("status <> 'kept'").isEmpty()
    refreshed_df = store.read(build.MERGED)
    run(store, "build", "--corrected")
    assert_same_rows(refreshed_df, store.read(build.MERGED))


def test_cli_runs_queries_and_streams(store, tables, capsys):
    main(["list"])
    assert "largest_companies" in capsys.readouterr().out
    run(store, "query", "largest_companies", data=tables)
    assert store.read("largest_companies").count() == 5
    run(store, "stream", "feed_counts", data=tables)
    assert_matches_sql(
        store.read("feed_counts"), streams_sql.STREAM_DELIVERY_MONITOR, tables
    )


def test_lines_with_extra_fields_are_quarantined_and_logged(
    spark, store, data_root, caplog
):
    lines_df = read_table(spark, f"{data_root}/sf0.01", "security_lines")
    deliveries.run_load_lines(lines_df, store)
    malformed = [
        row for row in lines_df.collect() if row["line_text"].count("\t") >= 22
    ]
    assert malformed and sorted(
        store.read(deliveries.REJECTED_LINES).collect()
    ) == sorted(malformed)
    assert f"{len(malformed)} lines have too many fields" in caplog.text


def test_cleaning_jobs_fail_on_duplicate_key(spark, store, tables, monkeypatch):
    panel_df = read_company_months(spark, tables)
    monkeypatch.setattr(
        securities, "company_months", lambda _: panel_df.union(panel_df.limit(1))
    )
    extract_df = make_df(
        spark, SECURITY_MONTHS, [share_class(1, price=1, cap=1, ret="0", volume=1)]
    )
    with pytest.raises(IntegrityError, match="repeats"):
        build.run_clean_securities(extract_df, store)
    assert not store.exists(build.SECURITIES)
    with pytest.raises(IntegrityError, match="repeats"):
        studies.extract_to_momentum(extract_df)


def test_merge_that_drops_rows_is_not_published(spark, store, tables, monkeypatch):
    panel_df = read_company_months(spark, tables)
    monkeypatch.setattr(
        build, "merge_mixed_frequency", lambda monthly_df, _: monthly_df.limit(1)
    )
    with pytest.raises(IntegrityError, match="market rows"):
        build.run_merge(panel_df, panel_df, store)
    assert not store.exists(build.MERGED)
