"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from matledger import commands
from matledger.jobs.marts import DASHBOARD_TABLES
from matledger.jobs.weekly import OPERATIONS, TIERS
from matledger.plans.index import discover_queries
from matledger.schemas import SKILL_TYPES
from matledger.sources.database import Database
from matledger.sources.export_files import LOG_WORKSHEET
from matledger.streaming.index import STREAM_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matledger").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    args.command(args)


def _build_parser() -> ArgumentParser:
    data_arg = _shared_argument_parser(
        "--data", required=True, help="folder of <table>.parquet, or a tier's folder"
    )
    warehouse_arg = _shared_argument_parser(
        "--warehouse", required=True, help="folder that holds the tiers"
    )
    tier_arg = _shared_argument_parser("--tier", choices=TIERS, default="dev")
    load_time_arg = _shared_argument_parser(
        "--load-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="default: now",
    )
    query_name_arg = _shared_argument_parser(
        "name", choices=sorted(discover_queries()), metavar="name"
    )

    parser = ArgumentParser(prog="matledger")
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log row counts and timings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[Namespace], None], *parents: ArgumentParser
    ):
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        return subparser

    seed = add_command(
        "seed", commands.seed, data_arg, warehouse_arg, tier_arg, load_time_arg
    )
    seed.add_argument(
        "--unique-names", action="store_true", help="refuse a name listed twice"
    )

    extend = add_command(
        "extend", commands.extend, warehouse_arg, tier_arg, load_time_arg
    )
    extend.add_argument(
        "--additions", type=Path, required=True, help="JSON file of new entries"
    )

    weekly = add_command(
        "weekly", commands.weekly, data_arg, warehouse_arg, tier_arg, load_time_arg
    )
    weekly.add_argument("--operation", choices=OPERATIONS, default="all")

    catch_up = add_command(
        "catch-up", commands.catch_up, data_arg, warehouse_arg, tier_arg
    )
    catch_up.add_argument(
        "--first-day", type=date.fromisoformat, required=True, help="a Sunday"
    )

    ingest = add_command(
        "ingest", commands.ingest, warehouse_arg, tier_arg, load_time_arg
    )
    ingest.add_argument(
        "--exports", required=True, help="folder of exported worksheets"
    )
    ingest.add_argument("--worksheet", default=LOG_WORKSHEET)

    add_command(
        "append", commands.append, data_arg, warehouse_arg, tier_arg, load_time_arg
    )
    add_command("quarantine", commands.quarantine, data_arg, warehouse_arg, tier_arg)

    merge = add_command("merge", commands.merge, data_arg, warehouse_arg, tier_arg)
    merge.add_argument("--output", help="new folder for a copy of the edited log")

    stream = add_command("stream", commands.stream, data_arg)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each table"
    )
    stream.add_argument(
        "--output", required=True, help="a warehouse folder for this job alone"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch every "1 minute", say'
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    add_command("check", commands.check, warehouse_arg, tier_arg)

    repair = add_command("repair", commands.repair, warehouse_arg, tier_arg)
    repair.add_argument("--skill-type", choices=SKILL_TYPES, default="move")

    add_command("set-aside", commands.set_aside, warehouse_arg, tier_arg)

    sample = add_command("sample", commands.sample, warehouse_arg)
    sample.add_argument("--one-in", type=int, default=10)
    sample.add_argument("--seed", type=int, default=0)

    sheet_arg = _shared_argument_parser("--sheet", type=int, required=True)
    view_arg = _shared_argument_parser(
        "--view", default="Overall", help="Overall or a year"
    )
    add_command(
        "dashboard", commands.dashboard, warehouse_arg, tier_arg, sheet_arg, view_arg
    )
    add_command("page", commands.page, warehouse_arg, tier_arg, sheet_arg, view_arg)

    publish = add_command("publish", commands.publish, warehouse_arg, tier_arg)
    publish.add_argument("--url", required=True, help="JDBC URL of the database")
    publish.add_argument(
        "--tables", nargs="+", default=DASHBOARD_TABLES, help="default: the marts"
    )
    publish.add_argument("--connections", type=int, default=Database.max_connections)

    add_command("register", commands.register, warehouse_arg, tier_arg)

    restore = add_command("restore", commands.restore, warehouse_arg, tier_arg)
    restore.add_argument("--version", type=int, required=True)

    superseded = add_command("superseded", commands.superseded, warehouse_arg, tier_arg)
    superseded.add_argument(
        "--keep", type=int, default=10, help="versions to keep readable"
    )

    add_command("teardown", commands.teardown, warehouse_arg, tier_arg)

    query = add_command("query", commands.query, query_name_arg, data_arg)
    query.add_argument(
        "--output", help="new folder for the result; default: show the first rows"
    )

    add_command("list", commands.list_queries)
    add_command("describe", commands.describe, query_name_arg)
    return parser


def _shared_argument_parser(name: str, **kwargs) -> ArgumentParser:
    """Build a parent parser for an argument shared by several subcommands."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
