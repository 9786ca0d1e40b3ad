"""Market forecasts from the three-pass regression filter (Kelly and Pruitt, 2015).

For every target month, within a trailing window and among its largest companies:

1. each company's predictor is regressed on the next market return, giving its *loading*;
2. each month's predictors are regressed on the loadings, giving that month's *factor*;
3. the next market return is regressed on the factor, giving the forecast.

All targets are fitted in one job. Only predictor calculation and universe selection scan the full
panel. Later steps are bounded by the number of months times the size of the universe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
    year,
)

from factorloom.functions.aggregates import sum_or_zero
from factorloom.functions.dates import (
    gap_days,
    month_from_number,
    month_number,
    window_bounds,
    window_days,
)
from factorloom.functions.moments import Moments, pair_moments
from factorloom.functions.series import COMPANY
from factorloom.operators.joins import join_monthly_series, restrict_to_universe
from factorloom.operators.ranking import top_per_group
from factorloom.operators.reshape import union_panels
from factorloom.operators.selection import filter_dates, slice_panel
from factorloom.operators.signals import with_moving_average_gap
from factorloom.operators.summaries import get_distinct_dates, fit_linear_regressions
from factorloom.operators.windows import with_trailing_moments
from factorloom.session import materialize
from factorloom.sources.schemas import PANEL_KEY


@dataclass(frozen=True)
class FilterRules:
    """Sample selection and window settings for the three-pass filter."""

    universe: int = 1000
    """Number of companies selected per target month, ranked by market cap."""
    years: float = 5
    """Length of the estimation window, in average-length years."""
    gap: int = 2
    """Number of months between the end of training and the target month."""
    average_rows: int = 36
    """Number of rows in the moving average used as the predictor's baseline."""
    after: dt.date = dt.date(1930, 1, 31)
    """Exclusive lower bound on target months."""
    before: dt.date | None = None
    """Exclusive upper bound on the sample, or None to run to the end of the panel."""

    @property
    def days(self) -> int:
        """Lookback period from the target month, in days."""
        return window_days(12 * self.years)


STANDARD_FILTER = FilterRules()


def with_predictor(panel: DataFrame, rules: FilterRules = STANDARD_FILTER) -> DataFrame:
    """Filter to the sample period and add nullable ``moving_average`` and ``predictor`` columns."""
    sample = filter_dates(panel, end=rules.before, closed="neither")
    return with_moving_average_gap(sample, rules.average_rows)


def build_forecast_inputs(
    panel: DataFrame, index: DataFrame, rules: FilterRules = STANDARD_FILTER
) -> DataFrame:
    """Join rows with a non-null predictor to the current and next month's market returns."""
    predictors = with_predictor(panel, rules).dropna(subset="predictor")
    columns = [*PANEL_KEY, "company_name", "market_cap", "moving_average", "predictor"]
    return join_monthly_series(predictors.select(*columns), index)


def explode_target_months(
    df: DataFrame, rules: FilterRules, until: str | None = None
) -> DataFrame:
    """Explode each row into one row per ``target_month`` whose window contains it.

    ``until`` names a column whose month, where non-null, is an exclusive upper bound on targets.
    """
    expiry_date = date_add("month_end", rules.days + 1)
    first_target = month_number("month_end")
    last_target = (
        month_number(expiry_date if until is None else least(expiry_date, until)) - 1
    )
    exploded = df.withColumn(
        "target_month", explode(sequence(first_target, last_target))
    )
    return exploded.withColumn("target_month", month_from_number("target_month"))


def build_forecast_calendar(
    panel: DataFrame, rules: FilterRules = STANDARD_FILTER
) -> DataFrame:
    """Return each target month with its window bounds and its window and training row counts."""
    monthly_counts = (
        with_predictor(panel, rules)
        .dropna(subset="predictor")
        .groupBy("month_end")
        .count()
    )
    window_start, train_end = window_bounds("target_month", rules.years, rules.gap)
    month = col("month_end")
    return (
        explode_target_months(monthly_counts, rules)
        .groupBy(
            "target_month",
            window_start.alias("window_start"),
            train_end.alias("train_end"),
        )
        .agg(
            F.sum("count").alias("n_window_rows"),
            sum_or_zero(when(month <= train_end, col("count"))).alias("n_train_rows"),
            bool_or(month == col("target_month")).alias("occurs"),
        )
        .filter(col("occurs") & (col("target_month") > rules.after))
        .drop("occurs")
    )


class EstimationSample:
    """The panel's predictors, target months and company universe for each target.

    Reused intermediate results are materialized to the shared directory on first access.
    """

    def __init__(self, panel: DataFrame, rules: FilterRules = STANDARD_FILTER) -> None:
        self.panel = panel
        self.rules = rules

    @cached_property
    def targets(self) -> DataFrame:
        """One ``target_month`` row for each month with at least one non-null predictor."""
        return materialize(
            get_distinct_dates(self._rows, self.rules.after).toDF("target_month")
        )

    @cached_property
    def universe(self) -> DataFrame:
        """The top companies by latest market cap in each target's window, including delisted ones.

        Each market cap is exploded only to the targets for which it is the company's latest. That
        is one target for most rows; exploding to every window would multiply the row count by 61.
        """
        market_caps = self._rows.dropna(subset="market_cap")
        candidates = (
            explode_target_months(market_caps, self.rules, until="next_cap_month")
            .join(broadcast(self.targets), "target_month", "left_semi")
            .select("target_month", "company_id", "market_cap", "month_end")
        )
        size_order = [desc("market_cap"), "company_id"]
        n = self.rules.universe
        constituents = top_per_group(
            candidates, ["target_month"], size_order, n, "size_rank"
        )
        return materialize(
            constituents.select(
                "target_month",
                "company_id",
                "size_rank",
                col("market_cap").alias("last_cap"),
                col("month_end").alias("cap_month"),
            )
        )

    @cached_property
    def histories(self) -> DataFrame:
        """Predictor histories for the companies in any target's universe."""
        predictors = self._rows.select(*PANEL_KEY, "predictor")
        return restrict_to_universe(predictors, self.universe.select("company_id"))

    def training_rows(self, constituents: DataFrame) -> DataFrame:
        """Return the training-window predictors for each target and company in ``constituents``.

        Including the year in the join key avoids range-checking a company's entire history.
        """
        start, end = window_bounds("target_month", self.rules.years, self.rules.gap)
        training_ranges = constituents.withColumns(
            {"_start": start, "_end": end}
        ).withColumn("_year", explode(sequence(year("_start"), year("_end"))))
        predictors = self.histories.withColumn("_year", year("month_end"))
        return (
            training_ranges.join(predictors, ["company_id", "_year"])
            .filter(col("month_end").between(col("_start"), col("_end")))
            .drop("_start", "_end", "_year")
        )

    @cached_property
    def _rows(self) -> DataFrame:
        next_cap_month = expr(
            "lead(if(market_cap is null, null, month_end)) ignore nulls "
            "over (partition by company_id order by month_end)"
        )
        predictors = with_predictor(self.panel, self.rules).dropna(subset="predictor")
        within_lookback = predictors.filter(
            date_add("month_end", self.rules.days) > self.rules.after
        )
        return materialize(
            within_lookback.select(
                *PANEL_KEY,
                "market_cap",
                "predictor",
                next_cap_month.alias("next_cap_month"),
            )
        )


class ThreePassFilter:
    """Runs the three regression passes for all targets of an :class:`EstimationSample` at once."""

    def __init__(
        self, panel: DataFrame, index: DataFrame, rules: FilterRules = STANDARD_FILTER
    ) -> None:
        self.sample = EstimationSample(panel, rules)
        self.rules = rules
        self.next_returns = index.select("month_end", "next_ret")

    def loadings(self) -> DataFrame:
        """Pass 1: return ``size_rank``, ``n_obs``, ``loading`` and the target month's ``predictor``
        (null if missing) for each target and each company in its universe.

        Each regression uses a window frame over the company's history to avoid per-target copies.
        """
        constituents = self.sample.universe.select(
            "company_id", col("target_month").alias("month_end"), "size_rank"
        )
        company_months = (
            union_panels(self.sample.histories, constituents)
            .repartition("company_id")
            .groupBy(*PANEL_KEY)
            .agg(
                F.max("predictor").alias("predictor"),
                F.max("size_rank").alias("size_rank"),
            )
        )
        observations = join_monthly_series(company_months, self.next_returns)
        max_lag_days = self.rules.days
        min_lag_days = gap_days(self.rules.gap)
        fit = Moments("_moments")
        return (
            with_trailing_moments(
                observations,
                "next_ret",
                "predictor",
                "_moments",
                COMPANY,
                max_lag_days,
                min_lag_days,
            )
            .dropna(subset="size_rank")
            .select(
                col("month_end").alias("target_month"),
                "company_id",
                "size_rank",
                fit.n.alias("n_obs"),
                fit.slope.alias("loading"),
                "predictor",
            )
        )

    def factor_history(self) -> DataFrame:
        """Pass 2: estimate the point-in-time factor for each target month."""
        return self._current_factors(self.loadings(), self.sample.targets)

    def factor_history_by_size(self, sizes: Sequence[int]) -> DataFrame:
        """Compute :meth:`factor_history` for each ``universe_size``, running pass 1 only once.

        A loading does not depend on the other companies, and smaller universes are nested.
        """
        if max(sizes) > self.rules.universe:
            raise ValueError(
                f"sizes must not exceed the universe of {self.rules.universe}"
            )
        size = explode(lit(sorted(set(sizes))))
        loadings = self.loadings().withColumn("universe_size", size)
        return self._current_factors(
            loadings.filter("size_rank <= universe_size"),
            self.sample.targets.select(size.alias("universe_size"), "target_month"),
        )

    def training_factors(self) -> DataFrame:
        """Pass 2: estimate factors for each target's training months using its loadings."""
        return self._training_factors(self.loadings())

    def forecasts(self) -> DataFrame:
        """Pass 3: return each target's regression coefficients and next market return forecast."""
        loadings = materialize(self.loadings())
        fits = fit_linear_regressions(
            self._training_factors(loadings), ["target_month"], "factor", "next_ret"
        )
        current_factors = self._current_factors(loadings, self.sample.targets)
        return join_monthly_series(
            current_factors, fits.withColumnRenamed("target_month", "month_end")
        ).select(
            "month_end",
            coalesce("n_obs", lit(0)).alias("n_months"),
            "intercept",
            "slope",
            "factor",
            (col("intercept") + col("slope") * col("factor")).alias("forecast"),
            "next_ret",
        )

    def _current_factors(self, loadings: DataFrame, targets: DataFrame) -> DataFrame:
        """Estimate one factor per row of ``targets``. The union retains targets without loadings."""
        fits = fit_linear_regressions(
            union_panels(loadings, targets), targets.columns, "loading", "predictor"
        )
        monthly_fits = fits.withColumnRenamed("target_month", "month_end")
        return join_monthly_series(monthly_fits, self.next_returns).select(
            *targets.drop("target_month").columns,
            "month_end",
            col("n_obs").alias("n_companies"),
            col("slope").alias("factor"),
            "next_ret",
            col("correlation").alias("loading_corr"),
        )

    def _training_factors(self, loadings: DataFrame) -> DataFrame:
        valid_loadings = loadings.select(
            "target_month", "company_id", "loading"
        ).dropna()
        training_df = self.sample.training_rows(valid_loadings)
        factors = fit_linear_regressions(
            training_df, ["target_month", "month_end"], "loading", "predictor"
        ).select(
            "target_month",
            "month_end",
            col("n_obs").alias("n_companies"),
            col("slope").alias("factor"),
        )
        return join_monthly_series(factors, self.next_returns)


def explain_factor_on_date(
    panel: DataFrame,
    index: DataFrame,
    date: dt.date,
    years: float = 5,
    universe_size: int = 100,
    rules: FilterRules = STANDARD_FILTER,
) -> DataFrame:
    """Return one row per company contributing to a month's factor, each with the factor value."""
    one_day = dt.timedelta(days=1)
    before = min(rules.before or dt.date.max, date + one_day)
    single_date_rules = replace(
        rules, universe=universe_size, years=years, after=date - one_day, before=before
    )
    model = ThreePassFilter(panel, index, single_date_rules)

    # Safe to broadcast: a single target has at most `universe_size` rows.
    valid_loadings = broadcast(model.loadings().dropna(subset=["loading", "predictor"]))
    company_names = slice_panel(panel, month_end=date).select(
        *PANEL_KEY, "company_name"
    )
    moments = pair_moments("loading", "predictor", Window.partitionBy("month_end"))
    fit = Moments("_moments")
    return (
        join_monthly_series(
            company_names.join(valid_loadings, "company_id"), model.next_returns
        )
        .withColumn("_moments", moments)
        .select(
            *company_names.columns,
            "loading",
            "predictor",
            fit.slope.alias("factor"),
            fit.correlation.alias("loading_corr"),
            "next_ret",
        )
    )
