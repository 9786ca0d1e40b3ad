"""Write panels clustered for filtered reads, and run exploratory queries on the merged panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from factorloom.operators.fundamentals import reconcile_market_cap
from factorloom.operators.joins import join_monthly_series
from factorloom.operators.market import size_quantiles
from factorloom.operators.ranking import top_by_size
from factorloom.operators.reshape import union_labelled
from factorloom.operators.selection import nullify_non_finite, slice_panel
from factorloom.operators.tickers import get_holder_histories, ticker_candidates
from factorloom.plans.build import MERGED
from factorloom.sources.store import TableStore

SNAPSHOT_DATE = dt.date(2018, 1, 31)

# Size quantile table name -> (whether it is value-weighted, median column name).
_SIZE_TABLES = {
    "size_quantiles": (False, "median_cap"),
    "size_quantiles_weighted": (True, "weighted_median_cap"),
}


def write_panel(panel: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Write a panel clustered by year and then by company.

    Each file covers few years and a narrow range of companies, so Parquet min/max statistics
    let a filter on either date or company skip nearly all files.
    """
    cluster_keys = [year("month_end"), col("company_id")]
    return store.write(
        name,
        panel.repartitionByRange(*cluster_keys).sortWithinPartitions(*cluster_keys),
    )


def read_month_and_largest_company(
    store: TableStore, name: str, month_end: dt.date
) -> DataFrame:
    """Read one month of a stored panel and the full history of that month's largest company."""
    panel = store.read(name)
    slices = {"month": slice_panel(panel, month_end=month_end)}
    # Collect the company id first so the filter can be pushed down to the scan.
    largest_company = top_by_size(nullify_non_finite(panel), month_end, k=1).first()
    if largest_company is not None:
        slices["company"] = slice_panel(panel, company_id=largest_company["company_id"])
    return union_labelled("slice_name", slices)


def run_exploration(
    store: TableStore,
    tickers: Sequence[str] | None = None,
    date: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write and return the history of each ticker's latest holder in the merged panel.

    The result includes market caps from both sources and each year's January median market caps.
    Also writes the tickers' candidate companies, the size quantiles and the largest companies on
    ``date``. If ``tickers`` is None, all tickers in the panel are used.
    """
    panel = nullify_non_finite(store.read(MERGED))
    ticker_rows = (
        panel if tickers is None else panel.filter(col("ticker").isin(list(tickers)))
    )
    candidates = store.write(
        "ticker_candidates",
        ticker_candidates(ticker_rows, ticker_rows.select("ticker")),
    )
    store.write("largest_companies", top_by_size(panel, date))

    holder_histories = get_holder_histories(panel, candidates, lambda df: df)
    histories = reconcile_market_cap(holder_histories, keep=["cum_log_ret", "turnover"])
    histories = histories.select("ticker", *histories.drop("ticker").columns)
    histories = histories.withColumn("year", year("month_end"))
    for name, (value_weighted, median_column) in _SIZE_TABLES.items():
        quantiles = store.write(name, size_quantiles(panel, by_value=value_weighted))
        medians = quantiles.select(year("month_end"), "p50").toDF("year", median_column)
        histories = join_monthly_series(histories, medians, on="year")
    return store.write("ticker_histories", histories.drop("year"))
