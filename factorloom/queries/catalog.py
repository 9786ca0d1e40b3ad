"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorloom.queries import (
    audits,
    build,
    custom,
    deliveries,
    evaluation,
    explore,
    forecasting,
    portfolios,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    deliveries,
    build,
    audits,
    explore,
    custom,
    portfolios,
    forecasting,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
