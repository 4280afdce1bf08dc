"""Loading movie and rating files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reelrank import schemas
from reelrank.operators.catalog import assign_genre_ids, explode_genres
from reelrank.operators.counters import merge_totals
from reelrank.plans.ingest import add_ratings, update_catalog
from reelrank.sources.delimited import Delivery
from reelrank.sources.layouts import MOVIE_LAYOUTS, RATING_LAYOUTS
from reelrank.sources.store import Store, Update
from reelrank.streaming.batches import FileStreamSource, start_job


def ingest_ratings(
    store: Store, source: FileStreamSource, format: str = "csv"
) -> StreamingQuery:
    """Append incoming ratings to `ratings` and increment the counters in `users` and `movies`."""

    def write_batch(update: Update, batch: Delivery) -> None:
        update.append("quarantine", batch.rejects)
        add_ratings(update, batch.rows)

    parse_batch = partial(Delivery.from_scan, layout=RATING_LAYOUTS[format])
    lines = source.lines(store.spark)
    return start_job(
        f"ratings_{format}", store, lines, source.interval, parse_batch, write_batch
    )


def ingest_movies(
    store: Store,
    source: FileStreamSource,
    format: str = "dat",
    encoding: str | None = None,
) -> StreamingQuery:
    """Append incoming records to `movies` and refresh `genres`, including distinct movie counts."""

    def write_batch(update: Update, batch: Delivery) -> None:
        update.append("quarantine", batch.rejects)
        genre_stats = _compute_updated_genre_stats(update, batch.rows)
        update_catalog(update, batch.rows)
        update.replace("genres", assign_genre_ids(genre_stats))

    parse_batch = partial(
        Delivery.from_scan, layout=MOVIE_LAYOUTS[format], encoding=encoding
    )
    lines = source.lines(store.spark)
    return start_job(
        f"movies_{format}", store, lines, source.interval, parse_batch, write_batch
    )


def _compute_updated_genre_stats(
    update: Update, incoming_movies: DataFrame
) -> DataFrame:
    """Return the stored genre statistics merged with the counts from the incoming movies.

    Only a re-ingested movie can already have genres, so the catalog scan is limited to the batch's
    ID range. As long as IDs keep increasing, this skips the entire catalog.
    """
    catalog = update.read("movies", schemas.MOVIES)
    stored_stats = update.read("genres", schemas.GENRES)
    if "movies" not in stored_stats.columns:
        stored_stats = _build_genre_deltas(
            explode_genres(catalog), explode_genres(catalog)
        )
    min_id, max_id = incoming_movies.agg(F.min("movieid"), F.max("movieid")).first()
    existing_pairs = explode_genres(
        catalog.filter(col("movieid").between(min_id, max_id))
    )
    incoming_pairs = explode_genres(incoming_movies)
    deltas = _build_genre_deltas(
        incoming_pairs,
        incoming_pairs.join(existing_pairs, ["movieid", "genre"], "anti"),
    )
    return merge_totals(stored_stats.drop("_id"), deltas, "name")


def _build_genre_deltas(all_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return genre deltas: +1 `count` per row of `all_pairs`, +1 `movies` per distinct new pair."""
    count_deltas = all_pairs.selectExpr("genre AS name", "1L AS count", "0L AS movies")
    return count_deltas.union(new_pairs.distinct().selectExpr("genre", "0L", "1L"))
