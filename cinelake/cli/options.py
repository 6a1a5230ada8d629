"""Command-line arguments shared by several subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.ingest import IngestOptions
from cinelake.plans.cleaning import TITLE_LINK_PREFIX
from cinelake.sources.sinks import DEFAULT_NUM_FILES, Warehouse

MAX_DISPLAY_ROWS = 200


def show(df: DataFrame) -> None:
    """Print up to ``MAX_DISPLAY_ROWS`` rows without truncating values."""
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def add_command(
    subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    **positional_args: str
) -> ArgumentParser:
    """Add a subcommand with the handler's docstring as its help. ``positional_args`` maps names to help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for arg_name, help_text in positional_args.items():
        parser.add_argument(arg_name, help=help_text)
    return parser


def add_quoting_option(parser: ArgumentParser) -> None:
    """Add the ``--verbatim`` flag, which sets ``quoted`` to false."""
    parser.add_argument(
        "--verbatim",
        dest="quoted",
        action="store_false",
        help="read double quotes as ordinary text",
    )


def add_file_count_options(parser: ArgumentParser) -> None:
    """Add the mutually exclusive options that set the output file count, ``files``."""
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--files",
        type=int,
        default=DEFAULT_NUM_FILES,
        help="files per folder (default: %(default)s)",
    )
    group.add_argument(
        "--file-per-task",
        dest="files",
        action="store_const",
        const=None,
        help="for large inputs: write unshuffled",
    )


def add_ingest_options(parser: ArgumentParser) -> None:
    """Add the options that :func:`get_ingest_options` reads."""
    add_quoting_option(parser)
    add_file_count_options(parser)
    parser.add_argument(
        "--link-prefix",
        default=TITLE_LINK_PREFIX,
        help="what precedes the id in a title's link",
    )


def get_ingest_options(args: Namespace) -> IngestOptions:
    """Build the ingest options from the parsed arguments."""
    return IngestOptions(args.quoted, args.files, args.link_prefix)


def add_warehouse_options(parser: ArgumentParser) -> None:
    """Add the options that :func:`warehouse` reads."""
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--warehouse-format",
        default="parquet",
        help="data source that writes the tables",
    )
    group.add_argument(
        "--warehouse-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a writer option",
    )
    group.add_argument(
        "--warehouse-location", help="folder for the files of catalog tables"
    )
    group.add_argument(
        "--table-option", help="option through which a connector takes the table's name"
    )


def warehouse(args: Namespace) -> Warehouse:
    """Build the warehouse sink from the parsed arguments."""
    return Warehouse(
        args.warehouse_format,
        dict(args.warehouse_option),
        args.warehouse_location,
        args.table_option,
    )
