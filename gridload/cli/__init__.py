"""Command-line interface: `python -m gridload {ingest,audit,load,stream,verify,report,query} ...`.

Each command is a module with `add_options(parser)` and `run(spark, args)`, which returns True on success.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridload.cli import audit, ingest, load, query, report, stream, verify
from gridload.session import build_session

COMMANDS = {
    "ingest": ingest,
    "audit": audit,
    "load": load,
    "stream": stream,
    "verify": verify,
    "report": report,
    "query": query,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridload", description="Load, rate and audit utility billing data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        command.add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if a load aborted or a check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridload").setLevel(logging.INFO)
    return 0 if COMMANDS[args.command].run(spark or build_session(), args) else 1
