"""Command-line interface: `python -m reelrank <command>`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from reelrank.operators.als import AlsSettings
from reelrank.plans.compaction import compact
from reelrank.plans.ingest import load_clean_files, load_delivery
from reelrank.plans.maintenance import remove_copied_ratings, upsert_movies
from reelrank.plans.recommend import Recommender, recommend
from reelrank.plans.sync import load_into_database, sync_database
from reelrank.session import build_session
from reelrank.sources.database import DocumentDatabase
from reelrank.sources.delimited import read_movies
from reelrank.sources.store import Store
from reelrank.streaming.batches import FileStreamSource
from reelrank.streaming.ingest import ingest_ratings
from reelrank.streaming.recommend import retrain_on_schedule

Command = Callable[[SparkSession, argparse.Namespace], None]


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.store_format)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load movie and rating files and advance the counters."""
    load_delivery(
        _open_store(spark, args),
        args.movies,
        args.ratings,
        mode=args.mode,
        strict=args.strict,
        encoding=args.encoding,
        load_id=args.load_id,
    )


def _load_valid_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the rating files that have no malformed line and were not loaded before."""
    load_clean_files(_open_store(spark, args), args.ratings)


def _upsert_movies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge movie files into the catalog by id."""
    with read_movies(spark, args.movies, encoding=args.encoding) as movie_batch:
        upsert_movies(_open_store(spark, args), movie_batch)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the ratings that repeated loads have copied, and recount."""
    remove_copied_ratings(_open_store(spark, args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold pending counter changes into their tables and merge small files."""
    compact(_open_store(spark, args))


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the stored ratings and append each user's best movies."""
    als_settings = AlsSettings(
        args.rank, args.iterations, args.regularization, args.seed
    )
    recommender = Recommender(args.k, args.train_share, als_settings)
    recommend(_open_store(spark, args), recommender, args.run_id, args.archive)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load rating files as they arrive in a folder, and optionally keep retraining."""
    store = _open_store(spark, args)
    source = FileStreamSource(args.folder, interval=args.interval)
    ingest_query = ingest_ratings(store, source, args.file_format)
    if args.retrain_every is not None:
        retrain_on_schedule(store, ingest_query, args.retrain_every)
    ingest_query.awaitTermination()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a table."""
    _open_store(spark, args).read(args.table).show(args.rows, truncate=False)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count and recommend inside a document database, through its Spark connector."""
    options = dict(option.split("=", 1) for option in args.option)
    database = DocumentDatabase(spark, args.connector, options)
    if args.load:
        load_into_database(database, *args.load)
    sync_database(database)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query, such as reports.audit_ratings, over a folder of input tables."""
    module, _, name = args.name.partition(".")
    result = getattr(import_module(f"reelrank.queries.{module}"), name)(
        spark, args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Movie ratings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positionals:
            subparser.add_argument(argument)
        if "store" in positionals:
            subparser.add_argument("--store-format", default="parquet")
        return subparser

    load = add_command("load", _load, "store", "movies", "ratings")
    load.add_argument("--mode", choices=["append", "overwrite"], default="append")
    load.add_argument("--strict", action="store_true", help="fail on a malformed line")
    load.add_argument("--encoding", help="of the movie files")
    load.add_argument("--load-id", help="a named load takes effect only once")

    add_command("load-clean", _load_valid_files, "store", "ratings")
    add_command("upsert-movies", _upsert_movies, "store", "movies").add_argument(
        "--encoding"
    )
    add_command("repair", _repair, "store")
    add_command("compact", _compact, "store")

    train = add_command("recommend", _recommend, "store")
    train.add_argument("-k", type=int, default=Recommender.k, help="movies per user")
    train.add_argument("--train-share", type=float, default=Recommender.train_share)
    train.add_argument("--rank", type=int, default=AlsSettings.rank)
    train.add_argument("--iterations", type=int, default=AlsSettings.iterations)
    train.add_argument(
        "--regularization", type=float, default=AlsSettings.regularization
    )
    train.add_argument("--seed", type=int, default=AlsSettings.seed)
    train.add_argument("--run-id", help="a named run takes effect only once")
    train.add_argument(
        "--archive", action="store_true", help="keep its model and predictions"
    )

    watch = add_command("watch", _watch, "store", "folder")
    watch.add_argument("--file-format", choices=["csv", "dat"], default="csv")
    watch.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    watch.add_argument("--retrain-every", type=float, metavar="SECONDS")

    add_command("show", _show, "store", "table").add_argument(
        "--rows", type=int, default=20
    )

    sync = add_command("sync", _sync, "connector")
    sync.add_argument(
        "option", nargs="+", help="KEY=VALUE; {collection} stands for its name"
    )
    sync.add_argument("--load", nargs=3, metavar=("MOVIES", "RATINGS", "LOAD_ID"))

    query = add_command("query", _query, "name", "data_dir")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
