"""Transform the raw security extract into one split-adjusted row per company and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from factorloom.functions.aggregates import sum_or_zero, top_row, weighted_mean
from factorloom.functions.numeric import positive_or_null
from factorloom.operators.quality import with_key_count
from factorloom.operators.selection import coerce_types, filter_codes, rename_select
from factorloom.operators.skew import combine_by_key
from factorloom.sources.schemas import (
    COMMON_SHARE_CODES,
    PANEL_KEY,
    SECURITY_MONTHS,
    SECURITY_COLUMN_MAPPING,
    get_columns_of_type,
)

# Shares are counted in thousands, so this divisor gives market caps in billions.
CAP_DIVISOR = 1e6

_LEAD_COLUMNS = (
    "company_name",
    "security_id",
    "ticker",
    "price",
    "bid",
    "ask",
    "exchange_code",
)


def typed_securities(extract: DataFrame) -> DataFrame:
    """Cast the vendor's columns and rename them to the library's schema.

    Non-vendor columns, such as a line or message id, come first and pass through unchanged.
    """
    typed = coerce_types(
        extract,
        dates=["trade_date"],
        floats=["ret", *get_columns_of_type(SECURITY_MONTHS, DoubleType)],
        texts=["ticker", "comnam", "shrcls"],
    )
    passthrough = {
        name: name for name in extract.columns if name not in SECURITY_MONTHS.names
    }
    return rename_select(typed, passthrough | SECURITY_COLUMN_MAPPING)


def common_shares(extract: DataFrame) -> DataFrame:
    """Filter the extract to common stock."""
    return filter_codes(extract, "shrcd", COMMON_SHARE_CODES)


def parse_common_shares(extract: DataFrame) -> DataFrame:
    """Return typed common-stock rows with a non-null company and month."""
    return typed_securities(common_shares(extract)).dropna(subset=PANEL_KEY)


def adjust_for_splits(
    securities: DataFrame, cap_divisor: float = CAP_DIVISOR
) -> DataFrame:
    """Add split-adjusted ``price``, ``shares``, ``volume`` and ``market_cap`` to typed rows.

    The vendor uses a negative sign to flag prices imputed from the bid and ask (``imputed_price``).
    """
    return securities.withColumns(
        {
            "imputed_price": coalesce(col("raw_price") < 0, lit(False)),
            "price": try_divide(F.abs("raw_price"), "price_factor"),
            "shares": col("raw_shares") * col("share_factor"),
            "volume": col("raw_volume") * col("share_factor"),
        }
    ).withColumn("market_cap", col("shares") * col("price") / cap_divisor)


def adjusted_share_classes(extract: DataFrame) -> DataFrame:
    """Cast and split-adjust every row of the extract, dropping the raw value columns."""
    return adjust_for_splits(typed_securities(extract)).select(
        *PANEL_KEY,
        *("security_id", "company_name", "ticker", "share_class", "ret", "bid", "ask"),
        *("imputed_price", "price", "shares", "volume", "market_cap"),
    )


def flag_repeated_keys(classes: DataFrame) -> DataFrame:
    """Flag the rows of company-months in which two or more share classes have a return."""
    counted = with_key_count(classes, PANEL_KEY, "n_returns", count_column="ret")
    return counted.withColumn("needs_collapse", col("n_returns") >= 2)


def collapse_share_classes(classes: DataFrame) -> DataFrame:
    """Aggregate split-adjusted share classes into one row per company-month.

    The lead class (largest cap, then lowest id) supplies the name, id, ticker, prices and exchange.
    Market caps are summed, returns are cap-weighted, and volume is restated in lead-class shares.
    If a divisor is not positive, the result falls back to the lead's value. If only one class has
    a return, only that class is used.

    This is a single aggregation, so it supports streams and companies with very many classes.
    """
    columns = (*_LEAD_COLUMNS, "market_cap", "ret", "volume")
    cap_order = [-col("market_cap"), "security_id"]
    has_return = isnotnull("ret")
    aggregated = classes.groupBy(*PANEL_KEY).agg(
        count("ret").alias("n_returns"),
        top_row(cap_order, columns, where=has_return).alias("with_return"),
        top_row(cap_order, columns, where=~has_return).alias("without_return"),
        sum_or_zero("market_cap").alias("total_cap"),
        weighted_mean("ret", "market_cap").alias("mean_ret"),
        sum_or_zero(col("volume") * col("price")).alias("traded"),
    )
    has_multiple_returns = col("n_returns") > 1
    lead = least("with_return", when(has_multiple_returns, col("without_return")))

    def coalesce_with_lead(name: str, value: Column) -> Column:
        return coalesce(when(has_multiple_returns, value), f"lead.{name}").alias(name)

    return aggregated.withColumn("lead", lead).select(
        *PANEL_KEY,
        *(f"lead.{name}" for name in _LEAD_COLUMNS),
        coalesce_with_lead("market_cap", col("total_cap")),
        coalesce_with_lead("ret", col("mean_ret")),
        coalesce_with_lead("volume", col("traded") / positive_or_null("lead.price")),
    )


def collapse_cap_weighted(classes: DataFrame) -> DataFrame:
    """Aggregate share classes, weighting both volume and return by market cap.

    Months without a return are kept. If no class has a positive cap, the class with the lowest id
    is the lead and supplies both values. A company-month with a single class keeps its values.
    """
    lead_columns = ("company_name", "ticker", "price", "bid", "ask")
    columns = (*lead_columns, "market_cap", "volume", "ret")
    valid_rows = classes.dropna(subset=PANEL_KEY)
    aggregated = valid_rows.groupBy(*PANEL_KEY).agg(
        count("*").alias("n_classes"),
        top_row([-positive_or_null("market_cap"), "security_id"], lead_columns).alias(
            "lead"
        ),
        top_row(["security_id"], columns).alias("first"),
        sum_or_zero("market_cap").alias("market_cap"),
        weighted_mean("volume", "market_cap").alias("volume"),
        weighted_mean("ret", "market_cap").alias("ret"),
    )
    has_multiple_classes = col("n_classes") > 1
    return aggregated.select(
        *PANEL_KEY,
        *(f"lead.{name}" for name in lead_columns),
        *(
            coalesce(when(has_multiple_classes, col(name)), f"first.{name}").alias(name)
            for name in ("market_cap", "volume", "ret")
        ),
    )


def company_months(extract: DataFrame) -> DataFrame:
    """Build all common-stock company-months from the extract, including those without a return."""
    securities = typed_securities(common_shares(extract)).filter(
        isnotnull("company_id")
    )
    panel = combine_by_key(
        adjust_for_splits(securities), ["company_id"], collapse_share_classes
    )
    # Set the return to null for undated rows. A filter on the month would be pushed down to the
    # scan, causing every date to be parsed twice.
    return panel.withColumn("ret", when(isnotnull("month_end"), col("ret")))


def clean_securities(extract: DataFrame) -> DataFrame:
    """Build the panel: one split-adjusted row per company-month with a non-null return."""
    return company_months(extract).filter(isnotnull("ret"))
