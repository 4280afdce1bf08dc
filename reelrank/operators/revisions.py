"""Upserts and deduplication for revised or duplicate ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when

from reelrank.functions.ratings import is_finite

RATING_KEY_COLUMNS = ["userid", "movieid"]


def get_latest_revisions(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating per user and movie as `revision`, a `(ts, rating)` struct.

    Revisions use struct ordering: null timestamps sort first and ties go to the higher rating.
    The result is therefore unaffected by arrival order and duplicates.
    """
    revision = F.max(struct("ts", "rating")).alias("revision")
    return (
        ratings.filter(is_finite("rating")).groupBy(*RATING_KEY_COLUMNS).agg(revision)
    )


def upsert_latest_ratings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ratings into a table with one current rating per user-movie pair.

    Each row also records the merge outcome: `previous_rating`, and an `action` of
    `inserted`, `updated` or `kept`.
    """
    stored = current.select(*RATING_KEY_COLUMNS, struct("ts", "rating").alias("stored"))
    action = (
        when(isnull("stored"), "inserted")
        .when(col("revision") > col("stored"), "updated")
        .otherwise("kept")
    )
    return (
        stored.join(get_latest_revisions(incoming), RATING_KEY_COLUMNS, "full")
        .withColumn("winner", greatest("stored", "revision"))
        .withColumns({"previous_rating": col("stored.rating"), "action": action})
        .select(
            *RATING_KEY_COLUMNS,
            "winner.rating",
            "winner.ts",
            "previous_rating",
            "action"
        )
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate on user, movie, rating and timestamp, keeping the earliest `loaded_at` if any."""
    if "loaded_at" not in ratings.columns:
        return ratings.dropDuplicates([*RATING_KEY_COLUMNS, "rating", "ts"])
    return ratings.groupBy(*RATING_KEY_COLUMNS, "rating", "ts").agg(
        F.min("loaded_at").alias("loaded_at")
    )
