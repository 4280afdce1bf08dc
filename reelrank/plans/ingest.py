"""Ingestion of source files into the `movies`, `ratings`, `users` and `genres` tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from reelrank import schemas
from reelrank.functions.utc import in_year, utc_year
from reelrank.operators.catalog import build_genre_dimension
from reelrank.operators.counters import (
    add_movie_totals,
    movie_totals,
    count_ratings_per_user,
    with_counters,
)
from reelrank.operators.joins import Lookup
from reelrank.runtime import (
    run_concurrently,
    create_empty_df,
    map_concurrently,
    releasing_scratch,
)
from reelrank.sources.delimited import (
    Delivery,
    detect_format,
    read_movies,
    read_new_ratings,
    read_ratings,
)
from reelrank.sources.store import Store, Update, is_overwrite, job_label

FILE_LOG_SCHEMA = (
    "folder string, format string, file_name string, status string, data_lines bigint,"
    " malformed bigint, first_bad_line bigint, stored bigint, total_rating double"
)


@releasing_scratch
def load_delivery(
    store: Store,
    movies_path: str,
    ratings_path: str,
    *,
    mode: str = "append",
    strict: bool = False,
    encoding: str | None = None,
    load_id: str | None = None,
) -> None:
    """Load movie and rating files, both CSV or both `.dat`, without deduplication.

    Args:
        movies_path, ratings_path: A file, folder or glob. The extension determines the format.
        mode: `append` adds to the store; `overwrite` replaces the four tables and clears the
            file log used by `load_clean_files`.
        strict: Fail on a malformed line without writing anything, instead of quarantining it.
        encoding: Encoding of the movie files, if different from the format's default.
        load_id: Idempotency key. Rerunning a load with the same id is a no-op.
    """
    spark, overwrite = store.spark, is_overwrite(mode)
    if store.has_applied(label := job_label("load", load_id)):
        return
    if (file_format := detect_format(spark, movies_path)) != detect_format(
        spark, ratings_path
    ):
        raise ValueError(f"{movies_path} and {ratings_path} are not in the same format")
    movies, ratings = run_concurrently(
        spark,
        lambda: read_movies(spark, movies_path, format=file_format, encoding=encoding),
        lambda: read_ratings(spark, ratings_path, format=file_format),
    )
    with movies, ratings, store.update(label) as update:
        if strict:
            movies.require_well_formed()
            ratings.require_well_formed()
        update.append("quarantine", movies.rejects.union(ratings.rejects))
        if movies.rows.isEmpty() and ratings.rows.isEmpty():
            return
        if overwrite:
            update.clear("movies", "ratings", "users", "genres", "file_log")
        append_movies_and_ratings(update, movies.rows, ratings.rows)


@releasing_scratch
def load_catalog(
    store: Store, movies_path: str, *, encoding: str | None = None
) -> None:
    """Append movie files only, for stores whose ratings are ingested separately."""
    movies = read_movies(store.spark, movies_path, encoding=encoding)
    with movies, store.update() as update:
        update.append("quarantine", movies.rejects)
        update.append("movies", with_counters(movies.rows))
        update.replace("genres", build_genre_dimension(update.read("movies")))


def append_movies_and_ratings(
    update: Update, movies: DataFrame, ratings: DataFrame
) -> None:
    """Append movies and then ratings, updating counters for both new and existing movies."""
    catalog = update.read("movies", schemas.MOVIES_WITH_COUNTERS)
    catalog = with_counters(catalog).unionByName(with_counters(movies))
    update.replace("movies", add_movie_totals(catalog, movie_totals(ratings)))
    _append_ratings(update, ratings)
    update.replace("genres", build_genre_dimension(catalog))


def add_ratings(update: Update, ratings: DataFrame) -> None:
    """Append ratings and increment counters for the affected users and movies only."""
    _append_ratings(update, ratings)
    if update.has_table("movies"):
        advance_movies(update, ratings)


def _append_ratings(update: Update, ratings: DataFrame) -> None:
    update.append("ratings", ratings.select("userid", "movieid", "rating", "ts"))
    advance_users(update, ratings)


def advance_users(update: Update, ratings: DataFrame) -> None:
    """Add a batch's rating counts to `users`, inserting any new users."""
    update.amend("users", count_ratings_per_user(ratings), "add", "userid")


def advance_movies(update: Update, ratings: DataFrame) -> None:
    """Add a batch's rating counts and sums to `movies` without inserting new rows."""
    update_catalog(update, movie_totals(ratings))


def update_catalog(update: Update, changes: DataFrame) -> None:
    """Insert new entries into `movies` or increment the counters of existing ones."""
    empty_catalog = create_empty_df(changes.sparkSession, schemas.MOVIES_WITH_COUNTERS)
    aligned_changes = empty_catalog.unionByName(changes, allowMissingColumns=True)
    update.amend("movies", aligned_changes, "count", "movieid")


def split_into_yearly_batches(history: DataFrame) -> list[DataFrame]:
    """Split a rating history into backfill batches by UTC year of `loaded_at`, oldest first."""
    years = sorted(
        year for (year,) in history.select(utc_year("loaded_at")).distinct().collect()
    )
    return [
        history.filter(in_year("loaded_at", year)).drop("loaded_at") for year in years
    ]


@releasing_scratch
def load_clean_files(store: Store, *ratings_paths: str) -> None:
    """Load each rating file atomically, rejecting the entire file if any line is malformed.

    The paths may differ in format but must not overlap. Each file's status is recorded in
    `file_log`. Later runs skip loaded files but retry rejected ones, which may have been fixed.
    If a run is interrupted, completed files remain committed.
    """
    committed_steps = store.version().steps
    loaded_files = store.read("file_log", FILE_LOG_SCHEMA).filter("status = 'loaded'")

    def load_path(path: str) -> None:
        # If two runs start on the same path concurrently, only one can commit each step.
        label = job_label("files", path)
        deliveries = read_new_ratings(store.spark, path, loaded_files)
        for step, delivery in enumerate(deliveries, committed_steps.get(label, -1) + 1):
            with delivery, store.update(label, step) as update:
                file_statuses = Lookup(_get_file_statuses(delivery), "file_id")
                log_entries = file_statuses.table.drop("file_id")
                update.amend("file_log", log_entries, "replace", "folder", "file_name")
                lines = file_statuses.join(
                    delivery.lines.select("file_id", *delivery.layout.columns)
                )
                add_ratings(update, lines.filter("status = 'loaded'"))

    map_concurrently(store.spark, load_path, ratings_paths)


def _get_file_statuses(delivery: Delivery) -> DataFrame:
    file_stats = delivery.lines.groupBy("file_id").agg(
        count("*").alias("data_lines"),
        count("reason").alias("malformed"),
        expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
        F.sum("rating").alias("total"),
    )
    return (
        delivery.files.join(file_stats, "file_id", "left")
        .fillna(0, ["data_lines", "malformed", "total"])
        .withColumn("format", lit(delivery.layout.format))
        .selectExpr(
            "file_id",
            "folder",
            "format",
            "file_name",
            "if(malformed = 0, 'loaded', 'refused') AS status",
            "data_lines",
            "malformed",
            "first_bad_line",
            "if(malformed = 0, data_lines, 0) AS stored",
            "if(malformed = 0, total, 0) AS total_rating",
        )
    )
