"""A portfolio sorting signal learned from momentum, recent return, size and liquidity.

Monthly returns are mostly noise, so the model is a small lasso regression on standardized,
clipped features. It is stored as a plain table and scored as a column expression.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
)

from factorloom.functions.numeric import winsorize
from factorloom.functions.series import COMPANY
from factorloom.operators.signals import MOMENTUM_NEAR, market_features, with_momentum
from factorloom.sources.schemas import PANEL_KEY

FEATURES = ("momentum", "recent_return", "log_cap", "log_turnover")

_MAX_DEVIATIONS = 5.0
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class Term:
    """A feature's training mean, standard deviation and coefficient on the standardized scale."""

    feature: str
    center: float
    scale: float
    weight: float = 0.0

    def standardized(self) -> Column:
        """Return the clipped z-score, or 0 if the feature is null or constant."""
        z_score = try_divide(col(self.feature) - self.center, lit(self.scale))
        return coalesce(winsorize(z_score, -_MAX_DEVIATIONS, _MAX_DEVIATIONS), lit(0.0))


@dataclass(frozen=True)
class ReturnModel:
    """A linear model that predicts monthly returns from :func:`return_features`."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self) -> Column:
        """Build the predicted return column, which is finite for every row."""
        return sum(
            (t.weight * t.standardized() for t in self.terms), lit(self.intercept)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term and one for the intercept."""
        terms = (Term(_INTERCEPT, 0.0, 0.0, self.intercept), *self.terms)
        rows = array(*(struct(*map(lit, astuple(term))) for term in terms))
        table = spark.range(0, 1, 1, 1).select(inline(rows))
        return table.toDF("feature", "center", "scale", "weight")

    @classmethod
    def from_table(cls, table: DataFrame) -> ReturnModel:
        """Load a model from the output of :meth:`to_table`."""
        terms = {
            row["feature"]: Term(**row.asDict())
            for row in table.take(len(FEATURES) + 1)
        }
        return cls(terms[_INTERCEPT].weight, tuple(terms[name] for name in FEATURES))


def return_features(panel: DataFrame) -> DataFrame:
    """Build features from prior months only; drop rows missing momentum, lagged cap or return."""
    features = {
        "recent_return": COMPANY.lag("cum_log_ret")
        - COMPANY.lag("cum_log_ret", MOMENTUM_NEAR),
        "log_cap": log("lagged_cap"),
        "log_turnover": log(COMPANY.lag("turnover")),
    }
    return (
        with_momentum(market_features(panel))
        .withColumns(features)
        .dropna(subset=["momentum", "lagged_cap", "ret"])
        .select(*PANEL_KEY, "ret", *FEATURES)
    )


def fit_return_model(training: DataFrame) -> ReturnModel:
    """Fit the model to the output of :func:`return_features`.

    The L1 penalty is one standard error, so features with a smaller effect get a zero coefficient.
    """
    moments = (
        array(avg(name), stddev_pop(name)).alias(name) for name in (*FEATURES, "ret")
    )
    summary = training.agg(count("*").alias("n"), *moments).first()
    terms = [Term(name, *map(_round_estimate, summary[name])) for name in FEATURES]
    mean_ret, stddev_ret = map(_round_estimate, summary["ret"])
    if stddev_ret == 0:
        return ReturnModel(mean_ret, tuple(terms))

    standardized = training.select(
        "ret", *(t.standardized().alias(t.feature) for t in terms)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lasso = LinearRegression(
        labelCol="ret",
        solver="normal",
        elasticNetParam=1.0,
        regParam=stddev_ret / math.sqrt(summary["n"]),
        tol=1e-12,
    ).fit(assembler.transform(standardized))
    fitted = (
        replace(t, weight=_round_estimate(w)) for t, w in zip(terms, lasso.coefficients)
    )
    return ReturnModel(_round_estimate(lasso.intercept), tuple(fitted))


def _round_estimate(estimate: float | None) -> float:
    """Round to six significant digits to remove noise that varies with task completion order."""
    return float(f"{estimate or 0.0:.6g}")
