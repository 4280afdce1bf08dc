"""Latent factor model that predicts a rating as the dot product of user and movie vectors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, sqrt

from reelrank import schemas
from reelrank.functions.vectors import divide_vector, dot, is_vector, squared_norm
from reelrank.operators.joins import Lookup
from reelrank.operators.lists import explode_lists
from reelrank.operators.matching import find_top_k_lists, find_top_k_matches
from reelrank.operators.stacking import union_users_and_movies
from reelrank.runtime import run_concurrently

DEFAULT_RANK = 10
DEFAULT_LIST_LENGTH = 5

# Decimal places for comparing cosine similarities, so vectors with the same direction tie exactly.
SIMILARITY_DECIMALS = 9


def filter_valid_vectors(factors: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Keep the rows whose `features` are exactly `rank` finite numbers."""
    return factors.filter(is_vector("features", rank))


def normalize_vectors(factors: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Return the valid, non-zero vectors, L2-normalized so dot products are cosine similarities."""
    return (
        filter_valid_vectors(factors, rank)
        .withColumn("length", sqrt(squared_norm("features", rank)))
        .filter("length > 0")
        .withColumn("features", divide_vector("features", "length", rank))
        .drop("length")
    )


@dataclass(frozen=True)
class FactorModel:
    """Factor tables `(userid, features)` and `(movieid, features)` with vector length `rank`."""

    users: DataFrame
    movies: DataFrame
    rank: int = DEFAULT_RANK

    @classmethod
    def from_saved(
        cls, users: DataFrame, movies: DataFrame, rank: int = DEFAULT_RANK
    ) -> "FactorModel":
        """Build a model from existing factor tables, treating invalid vectors as missing."""
        return cls(
            filter_valid_vectors(users.select("userid", "features"), rank),
            filter_valid_vectors(movies.select("movieid", "features"), rank),
            rank,
        )

    @cached_property
    def _user_lookup(self) -> Lookup:
        return Lookup(self.users.withColumnRenamed("features", "user_vector"), "userid")

    @cached_property
    def _movie_lookup(self) -> Lookup:
        return Lookup(
            self.movies.withColumnRenamed("features", "movie_vector"), "movieid"
        )

    def prepared(self) -> "FactorModel":
        """Eagerly initialize both lookups so that they outlive the first batch that is scored."""
        run_concurrently(
            self.users.sparkSession,
            lambda: self._user_lookup,
            lambda: self._movie_lookup,
        )
        return self

    def with_vectors(self, df: DataFrame, *, keep_cold: bool = False) -> DataFrame:
        """Add the `user_vector` and `movie_vector` columns.

        Cold-start rows, whose user or movie has no vector, are dropped unless `keep_cold` is set,
        in which case the missing vectors are null.
        """
        how = "left" if keep_cold else "inner"
        return self._movie_lookup.join(self._user_lookup.join(df, how), how)

    def score(self, df: DataFrame, *, keep_cold: bool = False) -> DataFrame:
        """Apply `with_vectors` and add the dot product as a double-precision `prediction`."""
        prediction = dot("user_vector", "movie_vector", self.rank)
        return self.with_vectors(df, keep_cold=keep_cold).withColumn(
            "prediction", prediction
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped single-precision `prediction`, dropping cold-start rows."""
        return self.score(df).select(*df.columns, col("prediction").cast("float"))

    def lists(
        self, k: int = DEFAULT_LIST_LENGTH, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top `k` `(movieid, rating)` not in `exclude`, as `recommendations`."""
        top_k = find_top_k_lists(self.users, self.movies, k, exclude=exclude)
        recommendations = arrays_zip("candidates", "scores").cast(
            schemas.RECOMMENDATION_LIST
        )
        return top_k.select("userid", recommendations.alias("recommendations"))

    def recommend(
        self, k: int = DEFAULT_LIST_LENGTH, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return the output of `lists` exploded into `(userid, place, movieid, rating)` rows."""
        return explode_lists(self.lists(k, exclude)).select("userid", "place", "pick.*")

    def audience(self, k: int, exclude: DataFrame | None = None) -> DataFrame:
        """Return each movie's top `k` users not in `exclude`: `(movieid, place, userid, rating)`."""
        matches = find_top_k_matches(
            self.movies, self.users, k, exclude=exclude, many_candidates=True
        )
        return cast_score_to_rating(matches)

    def limited_to(self, movies: DataFrame) -> "FactorModel":
        """Return a copy of the model restricted to the movie ids in `movies`."""
        return FactorModel(
            self.users, self.movies.join(movies, "movieid", "semi"), self.rank
        )

    def coordinates(self) -> DataFrame:
        """Explode vectors to `(side, id, dim, value)` plus any extra columns; `dim` is 1-based."""
        vectors = union_users_and_movies(self.users, self.movies)
        extra_cols = [
            name for name in vectors.columns if name not in ("side", "id", "features")
        ]
        return vectors.select(
            "side", "id", posexplode("features").alias("dim", "value"), *extra_cols
        ).withColumn("dim", col("dim") + 1)


def cast_score_to_rating(matches: DataFrame) -> DataFrame:
    """Replace `score` with a float `rating` column to match the recommendation table schema."""
    return matches.withColumn("rating", col("score").cast("float")).drop("score")
