"""Ingestion, aggregation and recommendation jobs for a document database."""

import time

from pyspark.sql import Window
from pyspark.sql.functions import lit, row_number, sha2

from reelrank.operators.catalog import build_genre_dimension
from reelrank.operators.counters import movie_totals, count_ratings_per_user
from reelrank.operators.joins import Lookup
from reelrank.plans.recommend import Recommender
from reelrank.runtime import checkpoint, releasing_scratch
from reelrank.sources.database import DocumentDatabase
from reelrank.sources.delimited import read_movies, read_ratings
from reelrank.sources.documents import Collections

_RANKED_RECOMMENDATIONS_SCHEMA = (
    "userid bigint, place int, movieid bigint, rating float"
)
# Collections written by a sync, mapped to the fields it sets in addition to `_id` and `sync`.
OUTPUT_COLLECTION_SCHEMAS = {
    "genres": "name string, count bigint",
    "users": "userid bigint, ratings bigint",
    "movies": "movieid bigint, ratings bigint, total_rating double",
    "recommendations": _RANKED_RECOMMENDATIONS_SCHEMA,
    "recommendationstitle": f"{_RANKED_RECOMMENDATIONS_SCHEMA}, genres array<string>, title string",
}


@releasing_scratch
def load_into_database(
    database: DocumentDatabase, movies_path: str, ratings_path: str, load_id: str
) -> None:
    """Upsert input files into `movies` and `ratings`, leaving aggregation to `sync_database`.

    Each document's `_id` is derived from its load, file and line, so reruns add no duplicates.
    """
    sync_id = time.time_ns() // 1000
    key_columns = ["load_id", "file_id", "line_no"]
    readers = {
        "movies": (read_movies, movies_path),
        "ratings": (read_ratings, ratings_path),
    }
    for collection, (reader, path) in readers.items():
        with reader(database.spark, path) as delivery:
            lines = delivery.lines.withColumn("load_id", lit(load_id))
            valid_df = lines.filter("reason IS NULL").select(
                *key_columns, *delivery.layout.columns
            )
            rejected_df = lines.filter("reason IS NOT NULL").drop(
                *delivery.layout.columns
            )
            database.upsert(collection, valid_df, key_columns, sync_id)
            database.upsert("quarantined_lines", rejected_df, key_columns, sync_id)


@releasing_scratch
def sync_database(
    database: DocumentDatabase, recommender: Recommender = Recommender()
) -> None:
    """Read `movies` and `ratings`, and write back genres, counters and recommendations.

    Both collections are read once, so all outputs reflect the same documents despite concurrent
    writes. Counters are written as totals because a retried task would apply increments twice.
    Movie counters are set on the existing movie documents. Each sync appends a recommendation run
    and preserves earlier runs. Rejected documents are written to `quarantine`.
    """
    sync_id = time.time_ns() // 1000
    documents = database.documents("movies").union(database.documents("ratings"))
    with Collections(documents) as collections:
        recommendations = checkpoint(recommender.picks(collections.ratings))
        entry_number = row_number().over(
            Window.partitionBy("movieid").orderBy("title", "genres")
        )
        titled_df = Lookup(
            collections.movies.withColumn("entry", entry_number), "movieid"
        ).join(recommendations)
        rejected_df = collections.rejects.withColumn("digest", sha2("doc", 256))
        database.upsert(
            "genres", build_genre_dimension(collections.movies), ["_id"], sync_id
        )
        database.upsert(
            "users", count_ratings_per_user(collections.ratings), ["userid"], sync_id
        )
        database.set_fields(
            "movies", movie_totals(collections.ratings), "movieid", sync_id
        )
        database.upsert(
            "recommendations", recommendations, ["sync", "userid", "place"], sync_id
        )
        database.upsert(
            "recommendationstitle",
            titled_df,
            ["sync", "userid", "place", "entry"],
            sync_id,
        )
        database.upsert(
            "quarantine", rejected_df, ["collection_name", "digest"], sync_id
        )
    database.finish(sync_id)
