"""Iterative algorithms that alternate between the user and movie sides of the rating matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from reelrank.operators.counters import get_rated_pairs, aggregate_rating_totals
from reelrank.operators.joins import Lookup
from reelrank.operators.splits import filter_finite_ratings
from reelrank.operators.stacking import union_users_and_movies
from reelrank.runtime import checkpoint, checkpoint_with_metrics, get_task_count

# Maximum catalog size for broadcasting narrow per-movie tables. It also bounds the pairs per user.
SMALL_CATALOG = 500_000
PAIRS_PER_TASK = 4_000_000
SWEEPS_PER_CHECKPOINT = 3


class RatingMatrix:
    """One row per user-movie pair, materialized for repeated passes. Use as a context manager.

    For a small catalog, rows are partitioned by user once. Each pass then broadcasts the movie
    side, aggregates per user locally and shuffles only per-movie partial sums. Larger catalogs
    use skew-aware joins for both sides.
    """

    def __init__(self, pairs: DataFrame):
        self.pairs, pair_stats = checkpoint_with_metrics(pairs)
        self.movie_ids, movie_stats = checkpoint_with_metrics(
            self.pairs.select("movieid").distinct()
        )
        self.movie_count: int = movie_stats["rows"]
        self._clustered = self.movie_count <= SMALL_CATALOG
        if self._clustered:
            num_tasks = get_task_count(
                pairs.sparkSession, pair_stats["rows"], PAIRS_PER_TASK
            )
            self.pairs = self.pairs.repartition(num_tasks, "userid").persist()
            self.pairs.count()

    def __enter__(self) -> "RatingMatrix":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.pairs.unpersist()

    def with_movies(self, movies: DataFrame) -> DataFrame:
        """Join the pairs to a table with at most one row per rated movie."""
        if self._clustered:
            return self.pairs.join(broadcast(movies), "movieid")
        return Lookup(movies, "movieid").join(self.pairs)

    def with_users(self, users: DataFrame) -> DataFrame:
        """Join the pairs to a table with at most one row per user."""
        if self._clustered:
            return self.pairs.join(users.hint("shuffle_hash"), "userid")
        return Lookup(users, "userid").join(self.pairs)


def compute_biases(
    ratings: DataFrame,
    num_iterations: int = 10,
    movie_damping: float = 25,
    user_damping: float = 10,
) -> DataFrame:
    """Estimate user and movie biases from the global mean, each adjusted for the other.

    Damping shrinks the bias of an id with few ratings towards zero (Koren, 2009). `baseline` is
    the global mean plus the bias.
    """
    with RatingMatrix(
        aggregate_rating_totals(filter_finite_ratings(ratings), "userid", "movieid")
    ) as matrix:
        global_mean = matrix.pairs.selectExpr(
            "sum(total_rating) / sum(ratings)"
        ).first()[0]
        residual_sum = F.sum(
            col("total_rating") - col("ratings") * (col("bias") + global_mean)
        )

        def fit_biases(pairs: DataFrame, key: str, damping: float) -> DataFrame:
            bias = residual_sum / (F.sum("ratings") + damping)
            return pairs.groupBy(key).agg(
                F.sum("ratings").alias("ratings"), bias.alias("bias")
            )

        with_user_bias = matrix.pairs.withColumn("bias", lit(0.0))
        for remaining in reversed(range(num_iterations)):
            movie_biases = fit_biases(with_user_bias, "movieid", movie_damping)
            if remaining % SWEEPS_PER_CHECKPOINT == 0:
                movie_biases = checkpoint(movie_biases)
            user_biases = fit_biases(
                matrix.with_movies(movie_biases.drop("ratings")), "userid", user_damping
            )
            with_user_bias = matrix.with_users(user_biases.drop("ratings"))
        return union_users_and_movies(checkpoint(user_biases), movie_biases).withColumn(
            "baseline", col("bias") + global_mean
        )


def find_k_core(
    ratings: DataFrame, min_movies: int = 20, min_raters: int = 5
) -> DataFrame:
    """Find the largest subgraph in which every user and movie meets its minimum degree.

    Returns `(side, id, degree)`. Nodes below the minimum are pruned until convergence.
    """

    def filter_by_degree(pairs: DataFrame, key: str, min_degree: int) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(count("*").alias("degree"))
            .filter(col("degree") >= min_degree)
        )

    with RatingMatrix(get_rated_pairs(filter_finite_ratings(ratings))) as matrix:
        movies, previous_count = matrix.movie_ids, matrix.movie_count
        while True:
            users = filter_by_degree(
                matrix.with_movies(movies.select("movieid")), "userid", min_movies
            )
            remaining_pairs = matrix.with_users(users.select("userid"))
            movies, stats = checkpoint_with_metrics(
                filter_by_degree(remaining_pairs, "movieid", min_raters)
            )
            if stats["rows"] == previous_count:
                return union_users_and_movies(checkpoint(users), movies)
            previous_count = stats["rows"]


def filter_ratings_by_members(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Keep finite ratings whose user and movie are both among the `(side, id)` members."""
    filtered = filter_finite_ratings(ratings)
    for side in ("movie", "user"):
        ids = members.filter(col("side") == side).select(col("id").alias(f"{side}id"))
        filtered = Lookup(ids, f"{side}id").join(filtered, "semi")
    return filtered.select(*ratings.columns)
