"""Run a corpus operator on a directory of tables and write the full result as Parquet.

python -m farelake.llm similar_documents TABLE_FOLDER OUTPUT_FOLDER --threshold 0.9
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from farelake.catalog import get_query_options, get_module_queries
from farelake.llm import queries
from farelake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each corpus query and a flag for each of its optional parameters."""
    parser = argparse.ArgumentParser(
        "python -m farelake.llm", description="Apply a corpus operator to its table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables", help="the folder that holds each table as NAME.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        for option, default in get_query_options(query).items():
            flag = f"--{option.replace('_', '-')}"
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    options = {
        option: getattr(args, option) for option in get_query_options(args.query)
    }
    args.query(build_session(), args.tables, **options).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
