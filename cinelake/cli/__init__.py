"""Command-line interface: one subcommand per batch job, ``query`` for jobs on raw tables, and ``stream``."""

import argparse
import logging
from collections.abc import Sequence

from cinelake.cli.batch import add_batch_commands
from cinelake.cli.queries import add_query_command
from cinelake.cli.streams import add_stream_command
from cinelake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsing stores the selected subcommand's handler in ``run``."""
    parser = argparse.ArgumentParser(prog="cinelake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_batch_commands(subparsers)
    add_query_command(subparsers)
    add_stream_command(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    args.run(build_session(), args)
