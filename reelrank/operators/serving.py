"""Serving outputs from a factor model: recommendations, similar movies and explanations."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, max_by

from reelrank.functions.ratings import is_liked
from reelrank.functions.vectors import quantize_score, dot
from reelrank.operators.catalog import get_movie_genres, join_genres, with_title
from reelrank.operators.counters import count_raters_from_pairs, get_rated_pairs
from reelrank.operators.factors import (
    DEFAULT_LIST_LENGTH,
    DEFAULT_RANK,
    SIMILARITY_DECIMALS,
    FactorModel,
    cast_score_to_rating,
    normalize_vectors,
)
from reelrank.operators.joins import Lookup
from reelrank.operators.lists import get_recommended_movie_ids
from reelrank.operators.matching import find_top_k_matches
from reelrank.operators.ordering import get_top_k_per_group
from reelrank.operators.popularity import recommend_popular_movies
from reelrank.runtime import checkpoint


def with_fallback(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Recommend `k` unrated catalog movies per rater, using popularity for cold-start users."""
    rated_pairs = checkpoint(get_rated_pairs(ratings))
    raters = checkpoint(rated_pairs.select("userid").distinct())
    known_users = model.users.join(raters, "userid", "semi")
    personalized = find_top_k_matches(
        known_users, model.limited_to(movies).movies, k, exclude=rated_pairs
    )
    rater_counts = count_raters_from_pairs(rated_pairs).join(movies, "movieid", "semi")
    popular = recommend_popular_movies(
        raters.join(model.users, "userid", "anti"), rater_counts, rated_pairs, k
    )
    return (
        personalized.withColumn("source", lit("model"))
        .unionByName(popular.withColumn("source", lit("popular")))
        .select("userid", "place", "movieid", "source", "score")
    )


def recommend_by_genre(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    num_genres: int = 3,
    k: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Recommend the top `k` unrated movies in each of a user's most-rated genres."""
    rated_pairs = checkpoint(get_rated_pairs(ratings))
    genre_counts = join_genres(rated_pairs, movies).groupBy("userid", "genre").count()
    top_genres = checkpoint(
        get_top_k_per_group(
            genre_counts,
            ["userid"],
            [desc("count"), "genre"],
            num_genres,
            place="shelf",
        ).join(model.users, "userid")
    )
    candidates = model.movies.join(get_movie_genres(movies), "movieid")
    top_k = cast_score_to_rating(
        find_top_k_matches(
            top_genres, candidates, k, exclude=rated_pairs, within="genre"
        )
    )
    return top_k.join(top_genres, ["userid", "genre"]).select(
        "userid", "shelf", "genre", "place", "movieid", "rating"
    )


def find_similar_movies(
    movie_factors: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_LIST_LENGTH,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Return each movie's `k` nearest catalog movies by cosine similarity, with their titles."""
    unit_vectors = normalize_vectors(movie_factors, rank)
    candidates = unit_vectors.join(movies, "movieid", "semi").withColumnRenamed(
        "movieid", "neighbour_id"
    )
    nearest = find_top_k_matches(
        unit_vectors, candidates, k, exclude_self=True, decimals=SIMILARITY_DECIMALS
    )
    return with_title(
        nearest.withColumnRenamed("score", "similarity"), movies, "neighbour_id"
    )


def explain_picks(
    recommendations: DataFrame,
    ratings: DataFrame,
    movie_factors: DataFrame,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Match each user's latest recommendations to the most similar movie liked before that run."""
    latest = recommendations.groupBy("userid").agg(
        F.max("run_at").alias("run_at"),
        max_by(get_recommended_movie_ids(), "run_at").alias("picks"),
    )
    latest = Lookup(latest, "userid")
    liked_pairs = (
        latest.join(ratings.filter(is_liked()).select("userid", "movieid", "ts"))
        .filter("ts < run_at")
        .selectExpr("userid", "movieid", "explode(picks) AS pick")
        .filter("movieid <> pick")
    )
    unit_vectors = Lookup(normalize_vectors(movie_factors, rank), "movieid")
    liked_vectors = unit_vectors.join(liked_pairs).selectExpr(
        "userid", "pick AS movieid", "movieid AS because_movieid", "features AS liked"
    )
    similarities = unit_vectors.join(liked_vectors).select(
        "userid",
        "movieid",
        "because_movieid",
        dot("features", "liked", rank).alias("similarity"),
    )
    recommended_pairs = latest.table.select("userid", explode("picks").alias("movieid"))
    candidates = similarities.unionByName(recommended_pairs, allowMissingColumns=True)
    # Pack similarity and id into one exact decimal so Spark can find the best match without a sort.
    cosine = (
        quantize_score("similarity", SIMILARITY_DECIMALS)
        .cast("bigint")
        .cast("decimal(12, 0)")
    )
    ranking_key = cosine * lit(Decimal(2**64)) - col("because_movieid")
    best_match_aggs = (
        max_by(name, "merit").alias(name) for name in ("because_movieid", "similarity")
    )
    return (
        candidates.withColumn("merit", ranking_key)
        .groupBy("userid", "movieid")
        .agg(*best_match_aggs)
    )
