"""Maintenance jobs that upsert into and repair stored tables."""

from pyspark.sql import DataFrame

from reelrank import schemas
from reelrank.operators.catalog import build_genre_dimension, upsert_catalog
from reelrank.operators.counters import (
    MOVIE_COUNTER_COLUMNS,
    add_movie_totals,
    movie_totals,
    count_ratings_per_user,
)
from reelrank.operators.revisions import upsert_latest_ratings, deduplicate_ratings
from reelrank.runtime import checkpoint, releasing_scratch
from reelrank.sources.delimited import Delivery
from reelrank.sources.store import Store


def upsert_movies(store: Store, delivery: Delivery) -> DataFrame:
    """Upsert incoming movies into the catalog by id and rebuild `genres`.

    Returns the merged catalog with the `action` applied to each row.
    """
    with store.update() as update:
        update.append("quarantine", delivery.rejects)
        stored = update.read("movies", schemas.MOVIES_WITH_COUNTERS)
        incoming = delivery.lines.filter("reason IS NULL")
        merged = checkpoint(upsert_catalog(stored, incoming, delivery.arrival))
        update.replace("movies", merged.drop("action"))
        update.replace("genres", build_genre_dimension(merged))
    return merged


def upsert_current_ratings(
    store: Store, ratings: DataFrame, rejects: DataFrame | None = None
) -> None:
    """Upsert ratings into `current_ratings`, which holds the latest rating per user-movie pair."""
    with store.update() as update:
        if rejects is not None:
            update.append("quarantine", rejects)
        current = update.read("current_ratings", schemas.RATINGS)
        update.replace("current_ratings", upsert_latest_ratings(current, ratings))


@releasing_scratch
def remove_copied_ratings(store: Store) -> None:
    """Deduplicate `ratings` after repeated loads and recompute the counters.

    Rewrites `users` and `movie_totals`, plus the catalog's counters if a catalog exists.
    """
    with store.update() as update:
        update.replace("ratings", deduplicate_ratings(update.read("ratings")))
        deduplicated = update.read("ratings")
        update.replace("users", count_ratings_per_user(deduplicated))
        update.replace("movie_totals", movie_totals(deduplicated))
        if update.has_table("movies"):
            catalog = update.read("movies").drop(*MOVIE_COUNTER_COLUMNS)
            update.replace(
                "movies", add_movie_totals(catalog, update.read("movie_totals"))
            )
