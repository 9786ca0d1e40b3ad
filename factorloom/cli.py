"""Run the library's jobs from the command line."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.evaluation import TIMING_ANCHOR
from factorloom.operators.market import prepare_index_series
from factorloom.operators.portfolios import STANDARD_SORT, SortRules
from factorloom.operators.selection import nullify_non_finite
from factorloom.operators.three_pass import STANDARD_FILTER, FilterRules
from factorloom.plans import build, deliveries, panels, studies
from factorloom.plans.reports import log
from factorloom.queries.catalog import all_queries
from factorloom.session import build_session
from factorloom.sources import schemas
from factorloom.sources.store import TableStore
from factorloom.sources.tables import stream_table
from factorloom.sources.text import read_whitespace
from factorloom.streaming import cleaning, feed, research

# Maps each target table to its source table and the streaming job that maintains it.
_STREAMS = {
    feed.LATEST_CORRECTIONS: ("security_updates", feed.maintain_latest_corrections),
    feed.FEED_COUNTS: ("security_updates", feed.maintain_feed_counts),
    cleaning.LIVE_SECURITIES: ("security_months", cleaning.maintain_securities),
    cleaning.LIVE_FUNDAMENTALS: ("fund_quarters", cleaning.maintain_fundamentals),
    research.COMPANY_SIGNALS: ("company_months", research.maintain_company_signals),
    research.TICKER_HOLDERS: ("company_months", research.maintain_ticker_holders),
    research.LATEST_FORECASTS: ("factor_months", research.maintain_latest_forecasts),
}

_EXTRACT_HELP = (
    "tab-separated files with a header, or a table whose path ends in .parquet"
)
_PANEL_HELP = "a Parquet panel to use in place of the store's merged panel"
_DATA_HELP = "the folder with the input tables"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "".join(
                f"{name:30} {query.__doc__}\n" for name, query in all_queries().items()
            ),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"factorloom {options.command}"
    )
    options.run(options, TableStore(spark, options.store))


def _run_build(options: argparse.Namespace, store: TableStore) -> None:
    """Clean and merge the vendor extracts, reusing the previous build for any omitted extract."""
    securities_df = filings_df = None
    _run_store_extract(options, store)
    if options.corrected or options.securities is not None:
        securities_df = deliveries.read_corrected_extract(store)
    if options.fundamentals is not None:
        filings_df = deliveries.read_extract(
            store, "fund_quarters", options.fundamentals
        )
    build.run_build(securities_df, filings_df, store)


def _run_correct(options: argparse.Namespace, store: TableStore) -> None:
    """Merge the vendor's correction messages into the stored security extract."""
    _run_store_extract(options, store)
    deliveries.run_corrections(_read_security_updates(options, store), store)


def _run_refresh(options: argparse.Namespace, store: TableStore) -> None:
    """Apply corrections to an existing build and compare the panel before and after."""
    store.write(
        "refreshed_months",
        build.run_refresh(_read_security_updates(options, store), store),
    )


def _run_explore(options: argparse.Namespace, store: TableStore) -> None:
    """Look up tickers in the built panel and summarize company sizes."""
    panels.run_exploration(store, options.tickers, options.date).show()


def _run_momentum(options: argparse.Namespace, store: TableStore) -> None:
    """Write the holdings and returns of three long/short portfolios formed on a signal."""
    panel_df = _read_table(store, options.panel, build.MERGED)
    signal = options.signal
    studies.run_portfolio_study(
        panel_df, store, signal, SortRules(options.min_count), options.lag
    )
    store.write(
        f"{signal}_attribution", studies.compute_stored_attribution(store, signal)
    )


def _run_forecast(options: argparse.Namespace, store: TableStore) -> None:
    """Extract the market factor from the panel and evaluate its forecasts."""
    index_df = prepare_index_series(
        read_whitespace(store.spark, options.index, schemas.INDEX_FILE)
    )
    rules = FilterRules(
        universe=options.companies, years=options.years, before=options.before
    )
    studies.run_forecast_study(
        _read_table(store, options.panel, build.MERGED), index_df, store, rules
    )


def _run_timing(options: argparse.Namespace, store: TableStore) -> None:
    """Backtest market timing on factor series."""
    studies.run_timing_study(
        _read_table(store, options.series, studies.FACTORS), store, options.anchor
    )


def _run_stream(options: argparse.Namespace, store: TableStore) -> None:
    """Update a table incrementally as input files arrive. A restart resumes where it stopped."""
    source_table, start_stream = _STREAMS[options.table]
    stream_df = stream_table(store.spark, options.data, source_table)
    start_stream(stream_df, store, options.every).awaitTermination()


def _run_query(options: argparse.Namespace, store: TableStore) -> None:
    """Run a predefined query and write the result to a table of the same name."""
    store.write(
        options.name, all_queries()[options.name](store.spark, options.data)
    ).show()


def _run_store_extract(options: argparse.Namespace, store: TableStore) -> None:
    if options.securities is not None:
        extract_df = deliveries.read_extract(
            store, "security_months", options.securities
        )
        deliveries.run_store_extract(extract_df, store)


def _read_security_updates(options: argparse.Namespace, store: TableStore) -> DataFrame:
    return store.spark.read.schema(schemas.SECURITY_UPDATES).parquet(options.updates)


def _read_table(store: TableStore, path: str | None, default_table: str) -> DataFrame:
    return nullify_non_finite(
        store.read(default_table) if path is None else store.spark.read.parquet(path)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="factorloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[..., None]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=True, help="the folder of stored tables"
        )
        return subparser.add_argument

    parse_date = dt.date.fromisoformat

    add_arg = add_command("build", _run_build)
    add_arg("--securities", help=_EXTRACT_HELP)
    add_arg(
        "--corrected",
        action="store_true",
        help="use the extract that 'correct' has stored",
    )
    add_arg("--fundamentals", help=_EXTRACT_HELP)

    add_arg = add_command("correct", _run_correct)
    add_arg("--updates", required=True, help="a Parquet table of messages")
    add_arg("--securities", help=f"an extract to start from: {_EXTRACT_HELP}")

    add_arg = add_command("refresh", _run_refresh)
    add_arg("--updates", required=True, help="a Parquet table of messages")

    add_arg = add_command("explore", _run_explore)
    add_arg("--tickers", nargs="+", help="the tickers to look up; without it, all")
    add_arg(
        "--date",
        type=parse_date,
        default=panels.SNAPSHOT_DATE,
        help="month of the largest companies",
    )

    add_arg = add_command("momentum", _run_momentum)
    add_arg("--panel", help=_PANEL_HELP)
    add_arg("--signal", default="momentum", help="momentum, or any column of the panel")
    add_arg(
        "--lag",
        type=int,
        help="rows to lag the signal: 1 for a panel column, 0 for momentum",
    )
    add_arg(
        "--min-count",
        type=int,
        default=STANDARD_SORT.min_count,
        help="stocks a month needs",
    )

    add_arg = add_command("forecast", _run_forecast)
    add_arg("--index", required=True, help="the whitespace-separated market index file")
    add_arg("--panel", help=_PANEL_HELP)
    add_arg(
        "--companies",
        type=int,
        default=STANDARD_FILTER.universe,
        help="size of the universe",
    )
    add_arg(
        "--years",
        type=float,
        default=STANDARD_FILTER.years,
        help="length of the window",
    )
    add_arg(
        "--before",
        type=parse_date,
        help="where the sample ends; without it, with the panel",
    )

    add_arg = add_command("timing", _run_timing)
    add_arg("--series", help="Parquet factor series to use in place of the store's own")
    add_arg(
        "--anchor",
        type=parse_date,
        default=TIMING_ANCHOR,
        help="where cumulative returns are zero",
    )

    add_arg = add_command("stream", _run_stream)
    add_arg("table", choices=_STREAMS)
    add_arg("--data", required=True, help=_DATA_HELP)
    add_arg(
        "--every", help="an interval such as '5 minutes'; without it, catch up and stop"
    )

    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names from 'list'",
    )
    add_arg("--data", required=True, help=_DATA_HELP)
    return parser
