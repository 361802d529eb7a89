"""Command-line interface. Master, memory and other Spark settings come from `spark-submit`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from cardscope.catalog import discover_queries, run_query
from cardscope.domain import EARLY_SPEND_DAYS, HISTORY_START, SITES
from cardscope.jobs.refresh import FailedMartError, refresh
from cardscope.jobs.report import publish_report
from cardscope.jobs.rolling import RollingMarts
from cardscope.operators.filters import Slice
from cardscope.periods import ReportWindow
from cardscope.plans.marts import MartSettings
from cardscope.session import spark_session
from cardscope.sources.readers import BYTES_PER_BATCH, Portfolio, Source
from cardscope.storage.store import Store
from cardscope.streaming.live_jobs import LIVE_JOBS, start_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardscope").setLevel(logging.INFO)
    return arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardscope", description="Credit-card portfolio analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser(
        "refresh", help="recompute and publish the five marts"
    )
    _add_table_options(command)
    command.add_argument(
        "--out", required=True, help="folder in which the marts are published"
    )
    command.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    command.add_argument(
        "--months", type=int, default=12, help="complete months in the window"
    )
    command.add_argument(
        "--history-start", type=date.fromisoformat, default=HISTORY_START
    )
    command.add_argument(
        "--days", type=int, default=EARLY_SPEND_DAYS, help="last day of early spend"
    )
    command.set_defaults(run=_run_refresh)

    command = commands.add_parser(
        "update", help="bring the five marts up to date from new loads alone"
    )
    _add_table_options(command)
    command.add_argument(
        "--out", required=True, help="folder for the marts and the state behind them"
    )
    command.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="loads before it must be complete; default: today",
    )
    command.set_defaults(run=_run_update)

    command = commands.add_parser(
        "report", help="build the report for one slice from published marts"
    )
    command.add_argument("--marts", required=True, help="output folder of a refresh")
    command.add_argument(
        "--out", required=True, help="folder in which the report is published"
    )
    command.add_argument("--sites", nargs="*", default=SITES)
    command.add_argument("--month-from", metavar="YYYY-MM")
    command.add_argument("--month-to", metavar="YYYY-MM")
    command.add_argument("--product")
    command.add_argument("--card-type")
    command.add_argument("--show", type=int, default=300, help="rows to print")
    command.set_defaults(run=_run_report)

    command = commands.add_parser("query", help="run a ready-made query")
    command.add_argument("name", choices=discover_queries(), metavar="name")
    _add_table_options(command)
    command.add_argument(
        "--out", help="folder for the query's state and for its result"
    )
    command.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    command.add_argument("--show", type=int, default=20, help="rows to print")
    command.set_defaults(run=_run_query)

    command = commands.add_parser(
        "stream", help="keep a table live from folders in which files arrive"
    )
    command.add_argument("job", choices=LIVE_JOBS)
    _add_table_options(command)
    command.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoint"
    )
    command.add_argument(
        "--run-date", type=date.fromisoformat, help="default: follow the date in UTC"
    )
    command.add_argument(
        "--every", help='such as "10 minutes"; default: stop once caught up'
    )
    command.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="most input per table and batch",
    )
    command.set_defaults(run=_run_stream)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _add_table_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder with one <table>.parquet per table"
    )
    source_group.add_argument(
        "--sources", type=Path, help="JSON file that describes each table's source"
    )


def _load_portfolio(arguments: argparse.Namespace) -> Portfolio:
    if arguments.sources is None:
        return Portfolio.in_folder(spark_session(), arguments.data)
    source_configs = json.loads(arguments.sources.read_text(encoding="utf-8"))
    return Portfolio(
        spark_session(),
        {table: Source(**config) for table, config in source_configs.items()},
    )


def _run_date(arguments: argparse.Namespace) -> date:
    return arguments.run_date or datetime.now(timezone.utc).date()


def _run_refresh(arguments: argparse.Namespace) -> int:
    """Refresh the marts. Return exit code 1 if any failed, so a scheduler can detect the failure."""
    run_date = _run_date(arguments)
    window = ReportWindow.trailing(run_date, arguments.months)
    settings = MartSettings(window, arguments.history_start, arguments.days)
    status = refresh(_load_portfolio(arguments), run_date, arguments.out, settings)
    status.show(truncate=80)
    return 0 if status.filter("failed").isEmpty() else 1


def _run_update(arguments: argparse.Namespace) -> int:
    portfolio = _load_portfolio(arguments)
    run_date = _run_date(arguments)
    RollingMarts(Store(portfolio.spark, arguments.out), lambda: run_date).follow_loads(
        portfolio, before=run_date
    )
    return 0


def _run_report(arguments: argparse.Namespace) -> int:
    report_slice = Slice(
        arguments.sites,
        arguments.month_from,
        arguments.month_to,
        arguments.product,
        arguments.card_type,
    )
    try:
        publish_report(
            spark_session(), arguments.marts, report_slice, arguments.out
        ).show(arguments.show, False)
    except FailedMartError as error:
        logging.getLogger(__name__).error("no report was published: %s", error)
        return 1
    return 0


def _run_query(arguments: argparse.Namespace) -> int:
    result = run_query(
        arguments.name,
        _load_portfolio(arguments),
        run_date=_run_date(arguments),
        out_dir=arguments.out,
    )
    if arguments.out is not None:
        result = Store(spark_session(), f"{arguments.out}/result").publish(
            arguments.name, result
        )
    result.show(arguments.show, truncate=40)
    return 0


def _run_stream(arguments: argparse.Namespace) -> int:
    portfolio = _load_portfolio(arguments)
    job = LIVE_JOBS[arguments.job](
        Store(portfolio.spark, arguments.out), lambda: _run_date(arguments)
    )
    if isinstance(job, RollingMarts):
        job.roll()
    start_stream(
        job, portfolio, arguments.every, arguments.batch_bytes
    ).awaitTermination()
    return 0


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:29} {inspect.getdoc(query).splitlines()[0]}")
    return 0
