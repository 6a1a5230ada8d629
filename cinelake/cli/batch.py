"""Subcommands for the batch jobs that process deliveries and lake tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from cinelake.cli import options
from cinelake.cli.options import add_command, show
from cinelake.history.titles import (
    genre_count_changes,
    genre_counts_table,
    merge_titles,
    merged_titles_table,
    rebuild_genre_counts,
    update_genre_counts,
)
from cinelake.history.warehouse import (
    count_distinct_facts,
    sync_facts,
    synced_facts_table,
)
from cinelake.jobs.archive import (
    archive_delivery,
    archive_lines,
    archive_ratings,
    read_lines,
)
from cinelake.jobs.explore import describe_table, read_people
from cinelake.jobs.ingest import ingest
from cinelake.jobs.marts import FACTS, GENRES, MartTargets, build_marts
from cinelake.jobs.refresh import MART_INPUTS, RefreshJob
from cinelake.plans.marts import count_genres, add_unit_counts
from cinelake.quality.lines import check_files, quarantine
from cinelake.reports.dashboard import (
    film_totals,
    films_per_year,
    longest_movie,
    share_per_type,
)
from cinelake.sources.datasets import DATASET_NAMES
from cinelake.sources.dumps import read_dump

_DUMP_HELP = "a dump file, a folder of its parts or a wildcard path"
_DELIVERY_HELP = "folder with one dump per dataset, named like title.akas.tsv.gz"
_LAKE_HELP = "folder with one Parquet folder per table"
_TITLES_HELP = "folder of cleaned titles"
_DUMP_DATE_HELP = "day of the delivery, as YYYY-MM-DD"


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest a full delivery and publish the marts. Step failures are raised at the end of the run."""
    report = RefreshJob(
        spark,
        args.delivery,
        args.lake,
        datasets=args.datasets,
        options=options.get_ingest_options(args),
        warehouse=options.warehouse(args),
        database=args.database,
        journal=args.journal,
    ).run()
    show(report.summary())
    report.raise_for_failures()


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Clean one dump and write it to a Parquet folder."""
    ingest(
        spark,
        args.source,
        args.dataset,
        args.destination,
        options.get_ingest_options(args),
    )


def _run_marts(spark: SparkSession, args: Namespace) -> None:
    """Publish the fact table and the genre table from cleaned titles and ratings."""
    targets = MartTargets(
        args.facts_folder, args.genres_folder, args.facts_table, args.genres_table
    )
    build_marts(
        spark, args.titles, args.ratings, targets, options.warehouse(args), args.files
    )


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard metrics from a published facts folder."""
    facts = add_unit_counts(spark.read.parquet(args.facts))
    for metric_fn in (
        film_totals,
        longest_movie,
        share_per_type,
        films_per_year,
        count_genres,
    ):
        show(metric_fn(facts).orderBy(1))


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Print the schema, first rows and row count of a dump."""
    read_fn = read_people if args.people else read_dump
    print(describe_table(read_fn(spark, args.source, quoted=args.quoted)))


def _run_check(spark: SparkSession, args: Namespace) -> None:
    """List the files in a delivery that fail validation, and optionally quarantine malformed lines."""
    lines = read_lines(spark, args.delivery)
    show(check_files(lines).filter("status <> 'ok'"))
    if args.quarantine:
        show(
            quarantine(lines, args.quarantine).groupBy("source_name", "reason").count()
        )


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a delivery as the raw tables that queries read."""
    archive_delivery(
        spark, args.delivery, args.data_dir, args.previous_delivery, quoted=args.quoted
    )
    archive_ratings(
        spark, args.delivery, args.data_dir, args.dump_date, quoted=args.quoted
    )
    if args.lines:
        archive_lines(spark, args.delivery, args.data_dir)


def _run_merge_titles(spark: SparkSession, args: Namespace) -> None:
    """Merge a day's cleaned titles into a persistent table, soft-deleting withdrawn titles."""
    table = merged_titles_table(spark, args.table)
    merge_titles(table, spark.read.parquet(args.titles), str(args.dump_date))
    show(table.read().groupBy("merge_state").count())


def _run_update_genres(spark: SparkSession, args: Namespace) -> None:
    """Update a persistent genre table incrementally from an earlier lake snapshot, or rebuild it if none is given."""
    table = genre_counts_table(spark, args.table)
    label = str(args.dump_date)
    titles, ratings = (
        spark.read.parquet(f"{args.lake}/{name}") for name in MART_INPUTS
    )
    if args.since:
        old_titles, old_ratings = (
            spark.read.parquet(f"{args.since}/{name}") for name in MART_INPUTS
        )
        update_genre_counts(
            table, genre_count_changes(old_titles, titles, ratings, old_ratings), label
        )
    else:
        rebuild_genre_counts(table, titles, ratings, label)
    show(table.read().orderBy("genres_name"))


def _run_sync_facts(spark: SparkSession, args: Namespace) -> None:
    """Apply the day's inserts and deletes to a persistent fact table, and store the change set alongside it."""
    facts = count_distinct_facts(
        *(spark.read.parquet(f"{args.lake}/{name}") for name in MART_INPUTS)
    )
    changes = sync_facts(
        synced_facts_table(spark, args.table),
        facts,
        f"{args.table}/changes",
        str(args.dump_date),
    )
    show(changes.groupBy("copies_before", "copies_after").count())


def _add_lake_commands(subparsers) -> None:
    refresh_parser = add_command(
        subparsers, "refresh", _run_refresh, delivery=_DELIVERY_HELP, lake=_LAKE_HELP
    )
    refresh_parser.add_argument(
        "--datasets",
        nargs="+",
        choices=DATASET_NAMES,
        default=DATASET_NAMES,
        metavar="DATASET",
    )
    refresh_parser.add_argument("--database", help="database of the warehouse tables")
    refresh_parser.add_argument(
        "--journal",
        help="folder for this delivery's record of finished steps, for resuming",
    )
    options.add_ingest_options(refresh_parser)
    options.add_warehouse_options(refresh_parser)

    dataset_help = f"one of {', '.join(DATASET_NAMES)}"
    ingest_parser = add_command(
        subparsers,
        "ingest",
        _run_ingest,
        source=_DUMP_HELP,
        dataset=dataset_help,
        destination="folder to replace",
    )
    options.add_ingest_options(ingest_parser)

    marts_parser = add_command(
        subparsers,
        "marts",
        _run_marts,
        titles=_TITLES_HELP,
        ratings="folder of cleaned ratings",
    )
    for mart, table in (("facts", FACTS), ("genres", GENRES)):
        marts_parser.add_argument(
            f"{mart}_folder", help=f"folder to replace with the {mart}"
        )
        marts_parser.add_argument(
            f"--{mart}-table", default=table, help=f"warehouse table (default: {table})"
        )
    options.add_file_count_options(marts_parser)
    options.add_warehouse_options(marts_parser)

    add_command(
        subparsers, "dashboard", _run_dashboard, facts="folder of the published facts"
    )


def _add_delivery_commands(subparsers) -> None:
    explore_parser = add_command(subparsers, "explore", _run_explore, source=_DUMP_HELP)
    explore_parser.add_argument(
        "--people",
        action="store_true",
        help="read the people dump typed, not as plain text",
    )
    options.add_quoting_option(explore_parser)

    check_parser = add_command(subparsers, "check", _run_check, delivery=_DELIVERY_HELP)
    check_parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="where to sort the lines into good and bad",
    )

    archive_parser = add_command(
        subparsers,
        "archive",
        _run_archive,
        delivery=_DELIVERY_HELP,
        data_dir="folder of raw tables",
    )
    archive_parser.add_argument(
        "dump_date", type=date.fromisoformat, help=_DUMP_DATE_HELP
    )
    archive_parser.add_argument(
        "--previous-delivery", help="the delivery of the day before"
    )
    archive_parser.add_argument(
        "--lines", action="store_true", help="keep the unparsed lines too"
    )
    options.add_quoting_option(archive_parser)


def _add_incremental_commands(subparsers) -> None:
    merge_parser = add_command(
        subparsers, "merge-titles", _run_merge_titles, titles=_TITLES_HELP
    )
    genres_parser = add_command(
        subparsers, "update-genres", _run_update_genres, lake=_LAKE_HELP
    )
    genres_parser.add_argument(
        "--since", metavar="LAKE", help="the lake from which the table was last updated"
    )
    for parser in (
        merge_parser,
        genres_parser,
        add_command(subparsers, "sync-facts", _run_sync_facts, lake=_LAKE_HELP),
    ):
        parser.add_argument("table", help="folder of the lasting table")
        parser.add_argument(
            "dump_date",
            type=date.fromisoformat,
            help=f"{_DUMP_DATE_HELP}; each is applied once",
        )


def add_batch_commands(subparsers) -> None:
    """Add one subcommand per batch job."""
    _add_lake_commands(subparsers)
    _add_delivery_commands(subparsers)
    _add_incremental_commands(subparsers)
