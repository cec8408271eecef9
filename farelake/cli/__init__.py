"""Command-line interface: `arguments` defines the parser and `commands` implements the handlers."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.logger import PySparkLogger

from farelake.cli.arguments import build_parser
from farelake.session import build_session

USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    _set_up_logging()
    try:
        return args.run(build_session(args.master, dict(args.conf)), args) or 0
    except (FileNotFoundError, FileExistsError) as error:
        print(f"farelake: {error}", file=sys.stderr)
        return USAGE_ERROR


def _set_up_logging() -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    # Suppress PySpark's stack traces for invalid SQL; the `sql` command already prints the error message.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
