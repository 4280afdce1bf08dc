"""Operations on the movie catalog, which may contain duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from reelrank.operators.counters import with_counters
from reelrank.operators.joins import Lookup
from reelrank.operators.ordering import with_running_totals


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one `(movieid, genre)` row per non-null element of each entry's genre list."""
    return movies.select("movieid", explode("genres").alias("genre")).filter(
        "genre IS NOT NULL"
    )


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre `name` by exact match, including duplicates."""
    return explode_genres(movies).groupBy(col("genre").alias("name")).count()


def assign_genre_ids(genres: DataFrame) -> DataFrame:
    """Prepend a zero-based `_id` column, assigned by `name` in code point order."""
    numbered = with_running_totals(genres, ["name"], number=lit(1))
    return numbered.select(expr("int(number - 1) AS _id"), *genres.columns)


def build_genre_dimension(movies: DataFrame) -> DataFrame:
    return assign_genre_ids(genre_counts(movies))


def get_catalog_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movieid").distinct()


def get_movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct `(movieid, genre)` pairs across all entries."""
    return explode_genres(movies).distinct()


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Return the minimum title per id, so that duplicate entries do not fan out joins."""
    return movies.groupBy("movieid").agg(F.min("title").alias("title"))


def with_title(
    df: DataFrame, movies: DataFrame, movie_col: str = "movieid"
) -> DataFrame:
    """Add the `title` for the movie id in `movie_col`, or null if the catalog has none."""
    titles = Lookup(
        get_movie_titles(movies).withColumnRenamed("movieid", movie_col), movie_col
    )
    return titles.join(df, "left").select(*df.columns, "title")


def join_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each row to every `genre` of its movie, dropping unknown or genreless movies."""
    return Lookup(get_movie_genres(movies), "movieid").join(df)


def with_catalog_flag(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a `listed` flag indicating whether the row's movie is in the catalog."""
    catalog_ids = Lookup(
        get_catalog_ids(movies).withColumn("listed", lit(True)), "movieid"
    )
    return catalog_ids.join(df, "left").withColumn("listed", isnotnull("listed"))


def upsert_catalog(
    existing: DataFrame, updates: DataFrame, order_cols: list[str]
) -> DataFrame:
    """Upsert the latest update per id, by `order_cols`, replacing all existing entries for that id.

    The new entry inherits the counters of the id's most-rated existing entry. `action` is
    `inserted`, `updated` or `unchanged` for ids in `updates`, and `kept` for all other ids.
    """
    existing = with_counters(existing)
    latest_updates = updates.groupBy("movieid").agg(
        max_by(struct("title", "genres"), struct(*order_cols)).alias("sent")
    )
    existing_by_id = existing.groupBy("movieid").agg(
        F.min(struct("title", "genres")).alias("lowest"),
        F.max(struct("title", "genres")).alias("highest"),
        F.max(struct("ratings", "total_rating")).alias("counters"),
    )
    action = (
        when(isnull("lowest"), "inserted")
        .when(expr("sent = lowest AND sent = highest"), "unchanged")
        .otherwise("updated")
    )
    upserted = latest_updates.join(existing_by_id, "movieid", "left").select(
        "movieid", "sent.*", "counters.*", action.alias("action")
    )
    unmatched = existing.join(latest_updates, "movieid", "anti").withColumn(
        "action", lit("kept")
    )
    return unmatched.unionByName(upserted)
