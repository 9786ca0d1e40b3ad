"""Equity panels, factor portfolios and market forecasts on Apache Spark."""

from factorloom.session import build_session, tune
from factorloom.sources.store import TableStore

__all__ = ["TableStore", "build_session", "tune"]
