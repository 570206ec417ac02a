"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.months import checked_month
from stayledger.jobs import chat, close, load, publish
from stayledger.operators.close import (
    DEFAULT_REGION,
    filter_last_month,
    filter_negative_margin,
)
from stayledger.plans.catalog import QUERY_REGISTRY
from stayledger.session import build_session
from stayledger.sources.close_exports import has_close_export
from stayledger.sources.dropped_files import FileDrop
from stayledger.sources.jdbc import Database
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.store import Store
from stayledger.sources.tables import read_table, table_path
from stayledger.streaming.alerts import LossAlerts
from stayledger.streaming.chat import ChatSessions, HourlyGuardCounts
from stayledger.streaming.feed import FeedUpsert
from stayledger.streaming.job import read_stream
from stayledger.streaming.load import CloseExportLoad, DropFolderLoad
from stayledger.streaming.totals import (
    DEFAULT_BUCKETS,
    BookingTotals,
    RunningClose,
    RunningTotals,
)
from stayledger.workspace import cleanup_working_files

_MAX_DISPLAY_ROWS = 40

_STREAM_JOBS = {
    "running-close": RunningClose,
    "booking-totals": BookingTotals,
    "feed-upsert": FeedUpsert,
    "loss-alerts": LossAlerts,
    "guard-hourly": HourlyGuardCounts,
    "chat-sessions": ChatSessions,
}

_ARGUMENTS = {
    "data": {"help": "folder of the input tables"},
    "exports": {"help": "folder of the close's CSV exports and reports"},
    "drop": {"help": "folder of the files that offices dropped"},
    "store": {"help": "folder of the stored tables"},
    "progress": {"help": "folder in which the stream keeps its progress and results"},
    "url": {"help": "JDBC URL of the database"},
    "statement": {"help": "one SELECT on monthly_consolidated, in Spark SQL"},
    "name": {
        "choices": sorted(QUERY_REGISTRY),
        "metavar": "name",
        "help": "see the list command",
    },
    "job": {"choices": list(_STREAM_JOBS)},
    "month": {"type": checked_month, "help": "yyyy-MM"},
    "--month": {
        "type": checked_month,
        "help": "only this yyyy-MM month (default: all)",
    },
    "--region": {"default": DEFAULT_REGION, "help": "default: %(default)s"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "take the month before this day (default: the last stored)",
    },
    "--database": {
        "help": "also keep the tables and the view in the catalog under this name"
    },
    "--interval": {
        "help": "keep running with a batch every so often, e.g. '5 minutes' (default: catch up and stop)"
    },
    "--every": {
        "type": float,
        "help": "keep running and look again after so many seconds (default: look once)",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "for totals, about one per thousand properties",
    },
    "--late-since": {
        "type": datetime.fromisoformat,
        "help": "only the months with deliveries from this time on",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "skip rows that had arrived by this time of an earlier run",
    },
    "--connection": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "--save": {
        "help": f"write the whole result to this new Parquet folder (default: show {_MAX_DISPLAY_ROWS} rows)"
    },
}


def _run_close_command(spark: SparkSession, args: Namespace) -> None:
    """Run the monthly close and write its CSV exports and reports."""
    portfolio = Portfolio(spark, args.data).for_month(args.month)
    if args.late_since:
        close.close_late_months(
            portfolio, args.exports, datetime.now(UTC), args.late_since
        )
    else:
        close.run_close(portfolio, args.exports, datetime.now(UTC))


def _run_workflow_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Close the months in the bookings feed and list a region's negative margins."""
    payloads = read_table(spark, args.data, "feed_payloads")
    return close.run_workflow(
        Portfolio(spark, args.data),
        payloads,
        args.exports,
        datetime.now(UTC),
        args.region,
    )


def _run_fill_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the store if it does not exist and populate it from the input tables."""
    store = Store(spark, args.store, args.database)
    portfolio = Portfolio(spark, args.data)
    load.populate_store(store, portfolio)
    return load.summarize_store_load(store, portfolio)


def _run_load_month_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one month's close and office exports, and report the load status of the office exports."""
    store = Store(spark, args.store, args.database)
    if has_close_export(spark, args.drop, args.month):
        load.load_close_exports(store, args.drop, datetime.now(UTC), args.month)
    return load.load_month(
        store, FileDrop.read(spark, args.drop), args.month, datetime.now(UTC)
    )


def _run_backfill_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all exports in the drop folder. Safe to rerun after a failure."""
    return load.backfill(
        Store(spark, args.store, args.database),
        FileDrop.read(spark, args.drop),
        datetime.now(UTC),
    )


def _run_load_close_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the close command's exports and list the rejected rows."""
    store = Store(spark, args.store, args.database)
    return load.load_close_exports(store, args.exports, datetime.now(UTC), args.month)


def _run_watch_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Poll for new or replaced close and office exports, load them, and report the status of each file version."""
    store = Store(spark, args.store, args.database)
    close_loader = CloseExportLoad(store, f"{args.progress}/closes", args.drop)
    office_loader = DropFolderLoad(store, f"{args.progress}/offices", args.drop)
    while True:
        close_loader.poll()
        office_loader.poll()
        if args.every is None:
            return office_loader.ledger()
        time.sleep(args.every)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the stored tables by merging in the changes from previous loads."""
    Store(spark, args.store, args.database).create_tables().compact()


def _run_stream_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates its result as new files arrive in the input table folders."""
    job_class = _STREAM_JOBS[args.job]
    static_tables = (
        read_table(spark, args.data, name) for name in job_class.static_tables
    )
    streams = (
        read_stream(spark, table_path(args.data, name), name)
        for name in job_class.tables
    )
    options = {"buckets": args.buckets} if issubclass(job_class, RunningTotals) else {}
    job = job_class(spark, args.progress, *static_tables, **options)
    job.start(*streams, interval=args.interval).awaitTermination()
    return job.result()


def _run_publish_command(spark: SparkSession, args: Namespace) -> None:
    """Upsert properties and financials into a relational database."""
    options = (
        json.loads(args.connection.read_text(encoding="utf-8"))
        if args.connection
        else {}
    )
    publish.publish_portfolio(
        Portfolio(spark, args.data), Database(spark, args.url, options), args.since
    )


def _run_ask_command(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only statement on the store's view and print the chat reply."""
    print(chat.reply_to_statement(Store(spark, args.store).view(), args.statement))


def _run_negative_margins_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a region's stored properties with a negative margin last month."""
    return filter_negative_margin(
        filter_last_month(Store(spark, args.store).view(), args.run_date), args.region
    )


def _run_query_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on the input tables."""
    return QUERY_REGISTRY[args.name](spark, args.data)


_COMMANDS = {
    "close": (_run_close_command, "data", "exports", "--month", "--late-since"),
    "workflow": (_run_workflow_command, "data", "exports", "--region", "--save"),
    "fill": (_run_fill_command, "data", "store", "--database", "--save"),
    "load-month": (
        _run_load_month_command,
        "drop",
        "store",
        "month",
        "--database",
        "--save",
    ),
    "backfill": (_run_backfill_command, "drop", "store", "--database", "--save"),
    "load-close": (
        _run_load_close_command,
        "exports",
        "store",
        "--month",
        "--database",
        "--save",
    ),
    "watch": (
        _run_watch_command,
        "drop",
        "store",
        "progress",
        "--every",
        "--database",
        "--save",
    ),
    "compact": (_compact, "store", "--database"),
    "stream": (
        _run_stream_command,
        "job",
        "data",
        "progress",
        "--interval",
        "--buckets",
        "--save",
    ),
    "publish": (_run_publish_command, "data", "url", "--connection", "--since"),
    "ask": (_run_ask_command, "store", "statement"),
    "negative-margins": (
        _run_negative_margins_command,
        "store",
        "--region",
        "--run-date",
        "--save",
    ),
    "query": (_run_query_command, "name", "data", "--save"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stayledger",
        description="Close, load and query a rental portfolio's books.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, e.g. local[8] (default: as given to spark-submit)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERY_REGISTRY.items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stayledger").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session(args.master)
    try:
        result = args.run(spark, args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
    finally:
        # Only clean up a session created here; a caller-owned session may have other results still in use.
        if not active_session:
            cleanup_working_files(spark)
            spark.stop()
    return 0


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]
