"""Look up companies by ticker. Tickers are reused, so one may map to several companies over time.

Matching is exact, including case and whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, unix_date

from factorloom.operators.joins import restrict_to_universe
from factorloom.operators.ranking import top_row_per_group
from factorloom.operators.skew import SkewAwareGrouping, salted_join
from factorloom.operators.summaries import get_first_non_null, get_last_non_null
from factorloom.session import materialize

_TICKER_COMPANY_KEY = ("ticker", "company_id")


def get_last_ticker_records(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``last_month`` and each column's last non-null value per ticker and company."""
    records = get_last_non_null(
        panel.filter(isnotnull("ticker")), _TICKER_COMPANY_KEY, "month_end", columns
    )
    return records.withColumnRenamed("month_end", "last_month")


def get_first_ticker_records(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``first_month`` and each column's first non-null value per ticker and company."""
    records = get_first_non_null(
        panel.filter(isnotnull("ticker")), _TICKER_COMPANY_KEY, "month_end", columns
    )
    return records.withColumnRenamed("month_end", "first_month")


def get_latest_holders(records: DataFrame) -> DataFrame:
    """Return each ticker's latest holder from the output of :func:`get_last_ticker_records`.

    Ties are broken by the lowest company id.
    """
    holders = top_row_per_group(
        records, ["ticker"], [-unix_date("last_month"), "company_id"]
    )
    return holders.select(*_TICKER_COMPANY_KEY, "company_name", "last_month")


def build_ticker_directory(panel: DataFrame) -> DataFrame:
    """Build a lookup table from ticker to its latest holder's id, name and last month of use."""
    return get_latest_holders(get_last_ticker_records(panel, ["company_name"]))


def resolve_tickers(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its ticker's latest holder; unmatched tickers get nulls."""
    resolved = salted_join(requests, build_ticker_directory(panel), ["ticker"])
    return resolved.select(
        *requests.columns, "company_id", "company_name", "last_month"
    )


def ticker_candidates(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every company that has used a requested ticker, ranked most recent first."""
    value_columns = [
        name
        for name in panel.columns
        if name not in (*_TICKER_COMPANY_KEY, "month_end")
    ]
    records = salted_join(
        get_last_ticker_records(panel, value_columns),
        _wanted(requests),
        ["ticker"],
        "left_semi",
    )
    records = materialize(records)
    recency_order = [desc("last_month"), "company_id"]
    ranked = SkewAwareGrouping.measure(records, ["ticker"]).with_row_number(
        records, recency_order, "recency_rank"
    )
    return ranked.select(
        *_TICKER_COMPANY_KEY,
        "last_month",
        col("recency_rank").cast("int"),
        *value_columns,
    )


def get_holder_histories(
    panel: DataFrame, requests: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the full history of the company that each requested ticker resolves to.

    ``transform`` adds derived columns and receives only those companies' rows. ``ticker`` and
    ``company_name`` are then overwritten with the requested ticker and the resolved name, even for
    months when the company had a different ticker or name.
    """
    holders = materialize(
        build_ticker_directory(panel).join(_wanted(requests), "ticker", "left_semi")
    )
    histories = transform(restrict_to_universe(panel, holders.select("company_id")))
    return histories.drop("ticker", "company_name").join(
        holders.drop("last_month"), "company_id"
    )


def _wanted(requests: DataFrame) -> DataFrame:
    return requests.select("ticker").distinct()
