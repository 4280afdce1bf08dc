"""Jobs that generate recommendations from newly trained models or the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelrank.functions.movies import format_genres
from reelrank.functions.ratings import is_finite
from reelrank.operators import serving
from reelrank.operators.als import AlsSettings, fit
from reelrank.operators.approximate import find_ivf_matches, find_shortlist_matches
from reelrank.operators.catalog import with_title
from reelrank.operators.factors import (
    DEFAULT_LIST_LENGTH,
    cast_score_to_rating,
    normalize_vectors,
)
from reelrank.operators.segments import cluster_users
from reelrank.operators.stacking import union_with_label
from reelrank.plans.models import load_archived_model, load_archived_predictions
from reelrank.plans.recommend import (
    load_and_recommend,
    recommend,
    recommend_from_collections,
    get_stored_recommendations,
)
from reelrank.plans.sync import OUTPUT_COLLECTION_SCHEMAS, sync_database
from reelrank.queries.inputs import (
    restore_archives,
    restore_database,
    load_saved_model,
    create_store_from_inputs,
)
from reelrank.runtime import ScratchScope
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table, read_tables

IMPLICIT_ALS_SETTINGS = AlsSettings(regularization=0.1, confidence=10.0)
AUDIENCE_SIZE = 20


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender once and return each user's five stored recommendations, with titles."""
    store = create_store_from_inputs(spark, data_dir, "movies", "ratings")
    recommend(store, run_id="first run")
    return get_stored_recommendations(store)


def archive_recommender_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one run and return its factors, predictions, recommendations and RMSE by `part`."""
    store = create_store_from_inputs(spark, data_dir, "movies", "ratings")
    run_id = "first run"
    recommend(store, run_id=run_id, archive=True)
    factors = load_archived_model(store, run_id).coordinates()
    predictions = load_archived_predictions(store, run_id)
    parts = {
        "prediction": predictions.selectExpr(
            "userid", "movieid", "rating", "prediction AS value"
        ),
        "pick": get_stored_recommendations(store).selectExpr(
            "userid",
            "place AS position",
            "movieid AS picked_movieid",
            "rating AS value",
        ),
        "rmse": predictions.selectExpr(
            "sqrt(avg(pow(rating - prediction, 2))) AS value"
        ),
    }
    for side in ("user", "movie"):
        side_factors = factors.filter(col("side") == side)
        parts[side] = side_factors.selectExpr(
            f"id AS {side}id", "dim AS position", "value"
        )
    columns = (
        "part",
        "userid",
        "movieid",
        "position",
        "rating",
        "picked_movieid",
        "value",
    )
    return union_with_label("part", parts).select(*columns)


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `::`-delimited delivery, run the recommender and return its stored output."""
    store = Store.temporary(spark)
    with ScratchScope():
        source_dirs = restore_archives(
            spark, data_dir, "movie_dat_lines", "rating_dat_lines"
        )
        load_and_recommend(store, *source_dirs)
    return get_stored_recommendations(store)


def recommend_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from the schemaless collections, store the results as JSON and read them back."""
    store = Store.temporary(spark, format="json")
    recommend_from_collections(store, read_table(spark, data_dir, "store_docs"))
    return get_stored_recommendations(store)


def sync_document_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a database restored from the document dump and return the documents written to it.

    The dump is restored as directories of JSON Lines files, so no database server is required.
    """
    database = restore_database(spark, data_dir)
    sync_database(database)
    outputs = {
        name: database.latest(name, schema)
        for name, schema in OUTPUT_COLLECTION_SCHEMAS.items()
    }
    return union_with_label("collection_name", outputs).withColumn(
        "genres", format_genres()
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings and recommend five unrated catalog movies per user."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return with_title(
        fit(ratings).limited_to(movies).recommend(exclude=ratings), movies
    )


def recommend_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated movies per user from implicit feedback rather than rating values."""
    ratings = read_table(spark, data_dir, "ratings")
    recommendations = fit(ratings, IMPLICIT_ALS_SETTINGS).recommend(exclude=ratings)
    return recommendations.withColumnRenamed("rating", "score")


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact top five movies from the saved model."""
    return load_saved_model(spark, data_dir).recommend()


def approx_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top five movies by scoring a shortlist of candidates."""
    model = load_saved_model(spark, data_dir)
    return cast_score_to_rating(
        find_shortlist_matches(model.users, model.movies, DEFAULT_LIST_LENGTH)
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predictions and residuals for ratings whose user and movie are in the saved model."""
    predictions = load_saved_model(spark, data_dir).score(
        read_table(spark, data_dir, "ratings")
    )
    residual = when(is_finite("rating"), col("rating") - col("prediction"))
    return predictions.select(
        "userid",
        "movieid",
        "ts",
        col("prediction").cast("float"),
        residual.alias("residual"),
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated catalog movies per rater by saved model or popularity fallback."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return serving.with_fallback(load_saved_model(spark, data_dir), *tables)


def recommend_genre_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unrated movies in each of a user's three favourite genres."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return serving.recommend_by_genre(load_saved_model(spark, data_dir), *tables)


def top_audience_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 highest-scoring users, excluding those who have already rated it."""
    ratings = read_table(spark, data_dir, "ratings")
    return load_saved_model(spark, data_dir).audience(AUDIENCE_SIZE, exclude=ratings)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five nearest catalog neighbours in the saved model, with titles."""
    return serving.find_similar_movies(
        *read_tables(spark, data_dir, "movie_factors", "movies")
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per user, using IVF to avoid comparing all pairs."""
    user_vectors = normalize_vectors(read_table(spark, data_dir, "user_factors"))
    candidates = user_vectors.withColumnRenamed("userid", "neighbour_id")
    neighbours = find_ivf_matches(
        user_vectors, candidates, DEFAULT_LIST_LENGTH, exclude_self=True
    )
    return neighbours.withColumnRenamed("score", "similarity")


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their factor vectors."""
    return cluster_users(read_table(spark, data_dir, "user_factors"))
