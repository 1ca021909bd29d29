"""The command line: run the daily loads, or write out the result of a ready-made job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from adtally.accounts.managers import create_managers_df
from adtally.audits.lookups import require_unique_lookups
from adtally.days import DayRange, yesterday
from adtally.jobs import discover_jobs, get_job_summary
from adtally.plans.daily import MODES, DailyRun
from adtally.plans.deliveries import apply_deliveries
from adtally.plans.report_files import with_report_files
from adtally.plans.search import load_search_folder
from adtally.session import build_session
from adtally.sources.feeds import Feeds
from adtally.sources.search_reports import read_report_tree
from adtally.sources.social_insights import read_insights_json
from adtally.sources.story_responses import read_response_files
from adtally.storage.warehouse import Warehouse

# Modes whose metrics get restated, so they default to a lookback window.
_LOOKBACK_MODES = ("all", "events", "retention", "subtotals")

_PROVIDER_FEEDS = ("attribution_reports", "retention_reports")
_NETWORK_READERS = {
    "search_report_lines": read_report_tree,
    "social_insights": read_insights_json,
    "story_responses": read_response_files,
}


def _parse_raw_source(text: str) -> tuple[str, str]:
    feed, _, folder = text.partition("=")
    supported_feeds = (*_PROVIDER_FEEDS, *_NETWORK_READERS)
    if feed not in supported_feeds or not folder:
        raise argparse.ArgumentTypeError(
            f"expected FEED=FOLDER with one of {', '.join(supported_feeds)}"
        )
    return feed, folder


def _add_warehouse_options(
    parser: argparse.ArgumentParser, needs_managers: bool
) -> None:
    parser.add_argument(
        "--feeds", required=True, help="folder of the Parquet feeds and lookups"
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--managers",
        nargs="+",
        required=needs_managers,
        metavar="ID",
        help="the search network's configured managers, whose own files are skipped",
    )


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--raw",
        type=_parse_raw_source,
        action="append",
        default=[],
        metavar="FEED=FOLDER",
        help="read a feed from files as delivered instead of from Parquet",
    )
    parser.add_argument(
        "--unique-lookups",
        action="store_true",
        help="refuse to run if a lookup repeats a key",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="bring a warehouse up to date for a range of days"
    )
    load_parser.set_defaults(run=_run_load)
    _add_warehouse_options(load_parser, needs_managers=False)
    _add_source_options(load_parser)
    load_parser.add_argument("--mode", choices=MODES, default="all")
    load_parser.add_argument(
        "--last", type=date.fromisoformat, help="last day; by default yesterday"
    )
    load_parser.add_argument("--first", type=date.fromisoformat, help="first day")
    load_parser.add_argument(
        "--name", help="lets a restart of this run skip its finished steps"
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="add new deliveries, whatever days they touch"
    )
    ingest_parser.set_defaults(run=_run_ingest)
    _add_warehouse_options(ingest_parser, needs_managers=True)
    _add_source_options(ingest_parser)
    ingest_parser.add_argument(
        "--season",
        type=date.fromisoformat,
        nargs=2,
        required=True,
        metavar=("FIRST", "LAST"),
        help="the days for which social records are kept and the roster is consulted",
    )
    ingest_parser.add_argument(
        "--fetched-since",
        type=date.fromisoformat,
        metavar="DAY",
        help="take only the deliveries from this UTC day on; the stored ones stay",
    )

    folder_parser = subparsers.add_parser(
        "search-folder", help="load one day folder of search reports"
    )
    folder_parser.set_defaults(run=_run_search_folder)
    folder_parser.add_argument("folder", help="a folder named yyyyMMdd")
    _add_warehouse_options(folder_parser, needs_managers=True)

    report_parser = subparsers.add_parser(
        "report", help="write the result of a ready-made job as Parquet"
    )
    report_parser.set_defaults(run=_run_report)
    report_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    report_parser.add_argument(
        "--feeds", required=True, help="folder of the Parquet feeds and lookups"
    )
    report_parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )

    subparsers.add_parser("list", help="name the ready-made jobs").set_defaults(
        run=_list_jobs
    )
    return parser


def resolve_date_range(mode: str, first: date | None, last: date | None) -> DayRange:
    """Return the range to load. Without `first`, use one day or the mode's lookback window."""
    last = last or yesterday()
    if first is None and mode in _LOOKBACK_MODES:
        return DayRange.lookback(last)
    return DayRange(first or last, last)


def _open_feeds_and_warehouse(options: argparse.Namespace) -> tuple[Feeds, Warehouse]:
    spark = build_session()
    feeds = Feeds(spark, options.feeds)
    warehouse = Warehouse(spark, options.warehouse)
    if options.unique_lookups:
        require_unique_lookups(feeds)
    for feed, folder in options.raw:
        if feed in _PROVIDER_FEEDS:
            feeds = with_report_files(feeds, warehouse, feed, folder)
        else:
            feeds = feeds.using(**{feed: _NETWORK_READERS[feed](spark, folder)})
    return feeds, warehouse


def _run_load(options: argparse.Namespace) -> None:
    days = resolve_date_range(options.mode, options.first, options.last)
    feeds, warehouse = _open_feeds_and_warehouse(options)
    managers_df = options.managers and create_managers_df(feeds.spark, options.managers)
    DailyRun(
        feeds, warehouse, options.mode, days, name=options.name, managers=managers_df
    ).start()


def _run_ingest(options: argparse.Namespace) -> None:
    reporting_period = DayRange(*options.season)
    feeds, warehouse = _open_feeds_and_warehouse(options)
    if options.fetched_since:
        feeds = feeds.since(datetime.combine(options.fetched_since, time(), UTC))
    apply_deliveries(
        feeds,
        warehouse,
        create_managers_df(feeds.spark, options.managers),
        reporting_period,
    )


def _run_search_folder(options: argparse.Namespace) -> None:
    spark = build_session()
    lookups = Feeds(spark, options.feeds)
    warehouse = Warehouse(spark, options.warehouse)
    load_search_folder(
        options.folder, create_managers_df(spark, options.managers), lookups, warehouse
    )


def _run_report(options: argparse.Namespace) -> None:
    discover_jobs()[options.job](build_session(), options.feeds).write.parquet(
        options.output
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32} {get_job_summary(job)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default the process arguments) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)
