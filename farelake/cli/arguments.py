"""The commands' arguments and options."""

from __future__ import annotations

import typing
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

import farelake
from farelake.catalog import discover_queries, get_query_options
from farelake.cli import commands
from farelake.functions.periods import Period
from farelake.profiling.folders import LAKE_VIEWS, SOURCE_VIEWS
from farelake.serving.gateway import MAX_ROWS
from farelake.trips.schema import SCHEMA_VERSION_COLUMNS, FIRST_PERIOD, LAST_PERIOD

_PARSERS = {Period: Period.parse, date: date.fromisoformat}
_MONTH_ARG_KWARGS = {"type": Period.parse, "metavar": "YYYY-MM"}


def build_parser() -> ArgumentParser:
    """A parser whose result names the function to call as `run`."""
    parser = ArgumentParser(prog="farelake", description=farelake.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit has set"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="result rows to print"
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *folders: str) -> ArgumentParser:
        sub = choices.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for folder in folders:
            sub.add_argument(folder, help=f"the {folder} folder")
        return sub

    _add_ingest_options(command(commands.ingest, "source", "lake"))
    command(commands.reconcile, "source", "lake")
    command(commands.history, "lake")
    command(commands.roll_back, "lake").add_argument(
        "periods", nargs="+", **_MONTH_ARG_KWARGS
    )
    command(commands.sync, "lake", "serving")
    command(commands.profile, "source").add_argument(
        "--view", choices=SOURCE_VIEWS, default="columns"
    )
    _add_explore_options(command(commands.explore, "source"))
    command(commands.layout, "lake").add_argument(
        "--view", choices=LAKE_VIEWS, default="months"
    )
    command(commands.inventory, "archive", "output")
    _add_periods_option(
        command(commands.compact, "lake"), default="the fragmented ones"
    )
    _add_limit_options(command(commands.reflag, "lake"))
    _add_periods_option(
        command(commands.rollup, "lake"), default="those whose trips have changed"
    )
    _add_periods_option(command(commands.export, "data", "output"), default="all")
    _add_sql_options(command(commands.sql, "data"))
    _add_stream_options(command(commands.stream, "landing", "output"))
    _add_query_subcommands(command(commands.query))
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_limit_options(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--max-distance",
        type=float,
        metavar="MILES",
        help="by default the lake's present limit",
    )
    sub.add_argument(
        "--max-total",
        type=float,
        metavar="DOLLARS",
        help="by default the lake's present limit",
    )


def _add_periods_option(sub: ArgumentParser, default: str) -> None:
    sub.add_argument(
        "--periods", nargs="+", help=f"by default {default}", **_MONTH_ARG_KWARGS
    )


def _add_ingest_options(sub: ArgumentParser) -> None:
    sub.add_argument("--first", default=FIRST_PERIOD, **_MONTH_ARG_KWARGS)
    sub.add_argument("--last", default=LAST_PERIOD, **_MONTH_ARG_KWARGS)
    sub.add_argument(
        "--rebuild",
        action="store_true",
        help="also reload all months that the lake has",
    )
    sub.add_argument(
        "--reload-changed",
        action="store_true",
        help="also reload the months whose source has changed",
    )
    sub.add_argument(
        "--dry-run",
        action="store_true",
        help="only show what would be done with each month",
    )
    sub.add_argument(
        "--zone-list", metavar="CSV", help="by default the one in the source folder"
    )
    _add_limit_options(sub)


def _add_explore_options(sub: ArgumentParser) -> None:
    _add_periods_option(sub, default="all readable files")
    sub.add_argument(
        "--schemas-only",
        action="store_true",
        help="compare the columns without reading any rows",
    )


def _add_sql_options(sub: ArgumentParser) -> None:
    sub.add_argument("statement", help="the SQL text")
    sub.add_argument(
        "-f",
        "--file",
        action="store_true",
        help="the statement names a file that holds the text",
    )
    sub.add_argument("--max-rows", type=int, default=MAX_ROWS)
    sub.add_argument(
        "--timeout",
        type=float,
        metavar="SECONDS",
        help="stop the statement after this long",
    )
    sub.add_argument(
        "--portuguese",
        action="store_true",
        help="use the Portuguese names of views and columns",
    )


def _add_stream_options(sub: ArgumentParser) -> None:
    sub.add_argument("--job", choices=commands.STREAM_JOBS, default="ingest")
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else catch up and end",
    )
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--pause",
        choices=SCHEMA_VERSION_COLUMNS,
        nargs="+",
        default=(),
        help="eras to leave for a later start",
    )
    sub.add_argument(
        "--limits-of",
        metavar="LAKE",
        help="let a monitor judge trips by this lake's present limits",
    )


def _add_query_subcommands(parent: ArgumentParser) -> None:
    """One subcommand per named query, with an option for each of its parameters."""
    names = parent.add_subparsers(required=True, metavar="NAME")
    for name, query in sorted(discover_queries().items()):
        sub = names.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        sub.set_defaults(query=query)
        sub.add_argument("data", help="the data folder")
        sub.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result as Parquet instead of printing it",
        )
        sub.add_argument(
            "--cache",
            metavar="FOLDER",
            help="reuse results stored here while the lake is unchanged",
        )
        hints = typing.get_type_hints(query)
        for option, default in get_query_options(query).items():
            element = typing.get_args(hints[option])
            kind = element[0] if element else hints[option]
            sub.add_argument(
                f"--{option.replace('_', '-')}",
                type=_PARSERS.get(kind, kind),
                nargs="+" if element else None,
                default=default,
                help=f"default: {default}",
            )
