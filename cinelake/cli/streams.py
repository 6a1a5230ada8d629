"""The ``stream`` subcommand."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cinelake.cli.options import add_command, add_quoting_option
from cinelake.sources.datasets import DATASET_NAMES
from cinelake.streaming import marts, ratings
from cinelake.streaming.runner import StreamJob, read_landing_stream

STREAMS = (
    "facts",
    "genre-counts",
    "distinct-ratings",
    "current-facts",
    "load-windows",
    "vote-surges",
)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the landing folder."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job = StreamJob(args.folder, trigger, args.state_partitions)

    def read_stream(table_name: str) -> DataFrame:
        landing_path = f"{args.landing}/{table_name}"
        return read_landing_stream(
            spark,
            table_name,
            landing_path,
            args.format,
            args.files_per_batch,
            quoted=args.quoted,
        )

    def read_titles() -> DataFrame:
        if not args.titles:
            raise SystemExit(f"The stream {args.name} needs --titles")
        return spark.read.parquet(args.titles)

    match args.name:
        case "facts":
            query = marts.start_facts(
                job, read_stream("title_basics"), read_stream("title_ratings")
            )
        case "genre-counts":
            query = marts.start_genre_counts(
                job, read_titles(), read_stream("title_ratings")
            )
        case "distinct-ratings":
            query = ratings.start_distinct_ratings(
                job, read_stream("rating_history"), args.keep_days
            )
        case "current-facts":
            query = ratings.start_current_facts(
                job, read_titles(), read_stream("rating_history")
            )
        case "load-windows":
            query = ratings.start_load_windows(job, read_stream("rating_history"))
        case "vote-surges":
            query = ratings.start_vote_surges(
                job, read_stream("rating_history"), args.keep_days
            )
        case dataset:
            query = marts.start_ingest(job, dataset, read_stream(dataset))
    query.awaitTermination()


def add_stream_command(subparsers) -> None:
    """Add the ``stream`` subcommand."""
    parser = add_command(subparsers, "stream", _run_stream)
    name_help = f"{', '.join(STREAMS)}, or the name of a dataset to ingest"
    parser.add_argument(
        "name", choices=STREAMS + DATASET_NAMES, metavar="name", help=name_help
    )
    parser.add_argument(
        "landing",
        help="folder in which the files of each raw table land, under the table's name",
    )
    parser.add_argument(
        "folder", help="the stream's output and progress; give it again to resume"
    )
    parser.add_argument(
        "--titles", help="folder of cleaned titles, for genre-counts and current-facts"
    )
    parser.add_argument(
        "--keep-days",
        type=int,
        help="forget older dumps, for distinct-ratings and vote-surges",
    )
    parser.add_argument("--format", default="dump", help="dump, or a Spark file format")
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the state; fixed by the first run",
    )
    add_quoting_option(parser)
