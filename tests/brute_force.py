"""Brute-force, single-machine reference implementations of logic that SQL cannot express."""

import hashlib

import numpy as np
import pandas as pd

from reelrank.sources.tables import get_table_path

Vectors = dict[int, np.ndarray]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(get_table_path(data_dir, name))


def compute_split_hashes(ratings: pd.DataFrame) -> pd.Series:
    hash_keys = (
        f"42:{user}:{movie}" for user, movie in zip(ratings.userid, ratings.movieid)
    )
    return pd.Series(
        [hashlib.md5(key.encode()).hexdigest() for key in hash_keys], ratings.index
    )


def filter_finite(ratings: pd.DataFrame) -> pd.DataFrame:
    return ratings[np.isfinite(ratings.rating)]


def split(ratings: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings = filter_finite(ratings)
    is_train = compute_split_hashes(ratings) < "cccccccc"
    return ratings[is_train], ratings[~is_train]


def build_adjacency_sets(
    ratings: pd.DataFrame, key: str = "userid"
) -> dict[int, set[int]]:
    """Map each user to the movies they rated, or each movie to its raters, depending on `key`."""
    other_key = "movieid" if key == "userid" else "userid"
    return {
        entity_id: set(neighbors)
        for entity_id, neighbors in ratings.groupby(key)[other_key]
    }


def load_saved_factors(data_dir: str, side: str) -> Vectors:
    factors = table(data_dir, f"{side}_factors")
    return {
        key: vector.astype(float)
        for key, vector in zip(factors[f"{side}id"], factors.features)
        if len(vector) == 10 and np.isfinite(vector).all()
    }


def factors_from_coordinates(coordinates: pd.DataFrame, side: str) -> Vectors:
    """Build the user or movie factor vectors from `(side, id, dim, value)` rows."""
    side_coordinates = coordinates[coordinates.side == side].sort_values("dim")
    return {
        key: values.to_numpy(float)
        for key, values in side_coordinates.groupby("id").value
    }


def solve_als_half_step(
    ratings: pd.DataFrame,
    key: str,
    fixed_factors: Vectors,
    weight: float = 0.5,
    implicit: bool = False,
) -> Vectors:
    other_key = "movieid" if key == "userid" else "userid"
    matched_ratings = ratings[ratings[other_key].isin(list(fixed_factors))]
    factor_matrix = np.array(list(fixed_factors.values()))
    rating_values = matched_ratings.rating.values
    vectors = factor_matrix[
        pd.Index(list(fixed_factors)).get_indexer(matched_ratings[other_key])
    ]
    gram_matrix = factor_matrix.T @ factor_matrix
    solved_factors = {}
    for entity_id, row_indices in matched_ratings.groupby(key).indices.items():
        x = vectors[row_indices]
        ridge = weight * len(x) * np.eye(x.shape[1])
        if implicit:
            solved_factors[entity_id] = np.linalg.solve(
                gram_matrix + 9 * x.T @ x + ridge, 10 * x.sum(axis=0)
            )
        else:
            solved_factors[entity_id] = np.linalg.solve(
                x.T @ x + ridge, x.T @ rating_values[row_indices]
            )
    return solved_factors


def fit(
    ratings: pd.DataFrame, rank: int = 10, weight: float = 0.5, implicit: bool = False
) -> tuple[Vectors, Vectors]:
    rng = np.random.default_rng(7)
    users = {
        user: rng.normal(size=rank) / rank**0.5 for user in ratings.userid.unique()
    }
    for _ in range(10):
        movies = solve_als_half_step(ratings, "movieid", users, weight, implicit)
        users = solve_als_half_step(ratings, "userid", movies, weight, implicit)
    return users, movies


def predict_ratings(
    ratings: pd.DataFrame, users: Vectors, movies: Vectors
) -> pd.DataFrame:
    """Drop cold-start rows and add `prediction` and `lengths`, the sum of squared factor norms."""
    matched_ratings = ratings[
        ratings.userid.isin(list(users)) & ratings.movieid.isin(list(movies))
    ]
    factor_pairs = [
        (users[user], movies[movie])
        for user, movie in zip(matched_ratings.userid, matched_ratings.movieid)
    ]
    return matched_ratings.assign(
        prediction=[u @ v for u, v in factor_pairs],
        lengths=[u @ u + v @ v for u, v in factor_pairs],
    )


def rmse(predictions: pd.DataFrame) -> float:
    return np.sqrt(np.mean((predictions.rating - predictions.prediction) ** 2))


def objective(ratings: pd.DataFrame, users: Vectors, movies: Vectors) -> float:
    predictions = predict_ratings(ratings, users, movies)
    return rmse(predictions) ** 2 + 0.5 * predictions.lengths.mean()


def recommend_top_k(
    users: Vectors, movies: Vectors, seen: dict[int, set[int]] | None = None, k: int = 5
) -> pd.DataFrame:
    movie_ids = np.array(sorted(movies))
    factor_matrix = np.array([movies[movie] for movie in movie_ids])
    recommendations = []
    for user, vector in users.items():
        is_unseen = ~np.isin(
            movie_ids, np.array(list((seen or {}).get(user, ())), dtype=np.int64)
        )
        candidate_ids, scores = movie_ids[is_unseen], factor_matrix[is_unseen] @ vector
        top_indices = np.argsort(-scores.round(9), kind="stable")[:k]
        recommendations += [
            (user, rank, candidate_ids[i], scores[i])
            for rank, i in enumerate(top_indices, start=1)
        ]
    return pd.DataFrame(
        recommendations, columns=["userid", "place", "movieid", "rating"]
    )
