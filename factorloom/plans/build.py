"""Build the merged monthly panel from the two vendor extracts.

Each stage overwrites one stored table and can be rerun independently::

    security extract -> clean -> features --+
                                            +-> merge
    filing extract   -> clean -> features --+

Each extract is shuffled by company once. The tables are bucketed by company, so later stages and
checks need no shuffle. A full build writes each table once, including its features.
The bucket count is derived from the size of the extracts and is preserved on refresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from factorloom.buckets import (
    get_bucket_count,
    buckets_needed,
    copartition_tables,
    with_bucket_count,
)
from factorloom.functions.parsing import to_month_end
from factorloom.operators import fundamentals, securities
from factorloom.operators.joins import (
    join_panels,
    joined_row_count,
    join_lookup_table,
    merge_mixed_frequency,
    restrict_to_universe,
)
from factorloom.operators.quality import (
    IntegrityError,
    compare_versions,
    continuity_report,
    table_shape,
)
from factorloom.operators.reshape import union_panels
from factorloom.operators.signals import market_features
from factorloom.plans.deliveries import (
    STALE_COMPANIES,
    read_corrected_extract,
    run_corrections,
)
from factorloom.plans.reports import report_findings
from factorloom.session import materialize
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.store import TableStore

SECURITIES = "securities"
FUNDAMENTALS = "fundamentals"
MERGED = "merged"

# Maximum interval between consecutive rows, in months, that does not count as a gap.
MAX_STEP = {SECURITIES: 1, FUNDAMENTALS: 3}

# Columns compared for each company-month before and after a refresh.
_COMPARED = ("ret", "market_cap", "cum_log_ret", "turnover", "book_equity")

FeatureTransform = Callable[[DataFrame], DataFrame]


def run_build(
    security_extract: DataFrame | None,
    filing_extract: DataFrame | None,
    store: TableStore,
) -> DataFrame:
    """Run the build stages and return the stored merged panel.

    If an extract is None, its stages are skipped and its existing table is merged unchanged.
    """
    extracts = [
        extract for extract in (security_extract, filing_extract) if extract is not None
    ]
    bucket_count = max(map(buckets_needed, extracts), default=None)
    if security_extract is not None:
        security_extract = with_bucket_count(security_extract, "permco", bucket_count)
        run_clean_securities(security_extract, store, market_features)
    if filing_extract is not None:
        filing_extract = with_bucket_count(filing_extract, "lpermco", bucket_count)
        run_clean_fundamentals(filing_extract, store, fundamentals.fundamental_features)
    return run_merge(store.read(SECURITIES), store.read(FUNDAMENTALS), store)


def run_refresh(updates: DataFrame, store: TableStore) -> DataFrame:
    """Incrementally apply updates to an existing build and compare the old and new merged panels.

    The store must contain the extract it was built from. Only companies affected by corrections
    are re-merged with the stored fundamentals, and only months from their earliest correction
    onward are re-cleaned. All other rows are copied without a shuffle. If interrupted, rerun the
    refresh to recover.
    """
    previous_panel = store.read(MERGED)
    run_corrections(updates, store)
    stale_companies = store.read(STALE_COMPANIES)
    stale_ids = stale_companies.select("permco").toDF("company_id")

    def union_with_unchanged(name: str, rebuilt: DataFrame) -> DataFrame:
        unchanged = restrict_to_universe(store.read(name), stale_ids, exclude=True)
        return union_panels(*copartition_tables("company_id", unchanged, rebuilt))

    if not stale_companies.isEmpty():
        rebuilt = market_features(_rebuild_stale_histories(store, stale_companies))
        full_panel = _store_history(
            store, SECURITIES, union_with_unchanged(SECURITIES, rebuilt)
        )
        panel = restrict_to_universe(full_panel, stale_ids)
        quarters = restrict_to_universe(store.read(FUNDAMENTALS), stale_ids)
        _store_merged(
            store,
            union_with_unchanged(MERGED, merge_mixed_frequency(panel, quarters)),
            full_panel,
        )
        store.write(STALE_COMPANIES, stale_companies.limit(0))
    return compare_versions(previous_panel, store.read(MERGED), PANEL_KEY, _COMPARED)


def build_merged_panel(
    security_extract: DataFrame, filing_extract: DataFrame
) -> DataFrame:
    """Build the same panel as :func:`run_build`, skipping its table writes, checks and reports."""
    panel = materialize(securities.clean_securities(security_extract))
    return _add_features_and_merge(
        panel, fundamentals.clean_fundamentals(filing_extract)
    )


def run_clean_securities(
    extract: DataFrame,
    store: TableStore,
    add_features: FeatureTransform = lambda df: df,
) -> DataFrame:
    """Write the cleaned company-month panel, its gap report and its input size metrics."""
    common_shares = securities.common_shares(extract)
    stored = _store_history(
        store, SECURITIES, add_features(securities.clean_securities(common_shares))
    )
    store.write(f"{SECURITIES}_input", table_shape({"common_shares": common_shares}))
    return stored


def run_clean_fundamentals(
    extract: DataFrame,
    store: TableStore,
    add_features: FeatureTransform = lambda df: df,
) -> DataFrame:
    """Write the cleaned company-quarter table and a report of companies with missing quarters."""
    return _store_history(
        store, FUNDAMENTALS, add_features(fundamentals.clean_fundamentals(extract))
    )


def run_market_features(panel: DataFrame, store: TableStore) -> DataFrame:
    """Add return and liquidity features to the panel and write the result."""
    return store.write(SECURITIES, market_features(panel), bucket_by="company_id")


def run_fundamental_features(quarters: DataFrame, store: TableStore) -> DataFrame:
    """Add market cap and book equity to the cleaned fundamentals and write the result."""
    return store.write(FUNDAMENTALS, fundamentals.fundamental_features(quarters))


def run_merge(panel: DataFrame, quarters: DataFrame, store: TableStore) -> DataFrame:
    """Write the merged panel, raising ``IntegrityError`` if the merge changes its row count."""
    return _store_merged(store, merge_mixed_frequency(panel, quarters), panel)


def run_prototype_merge(
    security_extract: DataFrame, filing_extract: DataFrame, store: TableStore
) -> DataFrame:
    """Run the prototype build, a many-to-many join of share classes to same-month filings.

    Duplicate keys on either side cause fan-out, so the join's input and output row counts are
    stored. The cap-weighted company aggregates and per-filer flows are written as separate tables.
    """
    share_classes = securities.adjusted_share_classes(security_extract)
    store.write(
        "cap_weighted_companies", securities.collapse_cap_weighted(share_classes)
    )
    filings = store.write(
        "filer_quarters", fundamentals.filer_quarterly_flows(filing_extract)
    )
    joined = join_panels(share_classes, filings, lsuffix="_market")
    tables = {"share_classes": share_classes, "filings": filings, "pairs": joined}
    table_sizes = table_shape(tables, pairs=joined_row_count(share_classes, filings))
    store.write("class_filing_counts", table_sizes)
    return joined


def compute_stage_sizes(
    security_extract: DataFrame, filing_extract: DataFrame
) -> DataFrame:
    """Return the row, column and cell counts at each stage of the build."""
    panel = materialize(securities.clean_securities(security_extract))
    quarters = fundamentals.clean_fundamentals(filing_extract)
    return table_shape(
        {
            "security_extract": security_extract,
            "common_shares": securities.common_shares(security_extract),
            SECURITIES: panel,
            "fund_extract": filing_extract,
            FUNDAMENTALS: quarters,
            MERGED: _add_features_and_merge(panel, quarters),
        }
    )


def _rebuild_stale_histories(
    store: TableStore, stale_companies: DataFrame
) -> DataFrame:
    """Re-clean stale companies' rows from ``since`` onward, reusing their earlier stored rows."""
    stored = store.read(SECURITIES)
    extract = join_lookup_table(
        read_corrected_extract(store), stale_companies, ["permco"]
    )
    extract = extract.filter(
        isnull("since") | (to_month_end("trade_date") >= col("since"))
    )
    extract = with_bucket_count(
        extract, "permco", get_bucket_count(stored, "company_id")
    )
    cleaned = securities.clean_securities(extract.drop("since"))
    unchanged = join_lookup_table(
        stored,
        stale_companies.withColumnRenamed("permco", "company_id"),
        ["company_id"],
    )
    unchanged = unchanged.filter("month_end < since").select(*cleaned.columns)
    return union_panels(*copartition_tables("company_id", unchanged, cleaned))


def _add_features_and_merge(panel: DataFrame, quarters: DataFrame) -> DataFrame:
    quarterly_features = fundamentals.fundamental_features(quarters)
    return merge_mixed_frequency(market_features(panel), quarterly_features)


def _store_merged(store: TableStore, merged: DataFrame, panel: DataFrame) -> DataFrame:
    def validate_row_count(staged: DataFrame) -> None:
        expected_count = panel.count()
        actual_count = staged.count()
        if expected_count != actual_count:
            raise IntegrityError(
                f"the merge turned {expected_count} market rows into {actual_count}"
            )

    return store.write(MERGED, merged, check=validate_row_count, bucket_by="company_id")


def _store_history(store: TableStore, name: str, history: DataFrame) -> DataFrame:
    """Write a history table, failing on duplicate months and reporting gaps in the same pass."""
    observation = Observation()

    def validate_no_duplicates(findings: DataFrame) -> None:
        if (
            not findings.isEmpty()
            and (company_id := observation.get["company"]) is not None
        ):
            raise IntegrityError(
                f"a month repeats in {name}, for example for company {company_id}"
            )

    def validate_continuity(staged: DataFrame) -> None:
        company_with_duplicates = F.min(
            when(col("n_repeats") > 0, col("company_id"))
        ).alias("company")
        findings = (
            continuity_report(staged, MAX_STEP[name], repeats=True)
            .filter("n_gaps + n_repeats > 0")
            .observe(observation, company_with_duplicates)
            .drop("n_repeats")
        )
        description = f"companies have gaps in their {name}"
        report_findings(
            store, f"{name}_gaps", findings, description, check=validate_no_duplicates
        )

    return store.write(name, history, check=validate_continuity, bucket_by="company_id")
