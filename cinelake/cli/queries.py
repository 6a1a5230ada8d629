"""The ``query`` subcommand."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from cinelake.cli.options import add_command, show
from cinelake.queries import discover_queries
from cinelake.sources.sinks import overwrite_folder


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, history job or model on a folder of raw tables."""
    query_kwargs = {"destination": args.destination} if "destination" in args else {}
    result = args.query(spark, args.data_dir, **query_kwargs)
    if args.output:
        overwrite_folder(result, args.output)
    else:
        show(result)


def add_query_command(subparsers) -> None:
    """Add the ``query`` subcommand, with one nested subcommand per query."""
    query_subparsers = add_command(subparsers, "query", _run_query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in discover_queries().items():
        parser = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        parser.set_defaults(query=query)
        parser.add_argument(
            "data_dir", help="folder of raw tables, as the archive command writes it"
        )
        parser.add_argument(
            "--output",
            help="Parquet folder to replace with the result, instead of printing it",
        )
        if "destination" in inspect.signature(query).parameters:
            parser.add_argument(
                "--destination",
                help="where the job keeps its tables (default: scratch)",
            )
