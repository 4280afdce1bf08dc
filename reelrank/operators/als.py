"""Matrix factorization with alternating least squares (Zhou et al., 2008; Hu et al., 2008).

The same iterations run at every data size, and factors are initialized from a hash of the seed and
id, so the same rows and seed produce the same model on any cluster. Spark ML's ALS is not used
because it solves each id in a single task, supports only 32-bit ids and initializes per block.
"""

import logging
import threading
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when

from reelrank import schemas
from reelrank.functions.ratings import DEFAULT_SEED
from reelrank.kernels.least_squares import Ridge
from reelrank.operators.counters import get_rated_pairs
from reelrank.operators.factors import DEFAULT_RANK, FactorModel
from reelrank.operators.joins import Lookup
from reelrank.operators.least_squares import (
    BlockGroups,
    BroadcastAlsSolver,
    JoinAlsSolver,
    can_broadcast_catalog,
    aggregate_explicit_pairs,
    solve_factors,
    to_unaggregated_pairs,
    build_user_blocks,
)
from reelrank.operators.splits import filter_finite_ratings
from reelrank.runtime import (
    checkpoint,
    create_empty_df,
    map_concurrently,
    checkpoint_with_metrics,
)

# An id with fewer ratings than this is never treated as a hot key, regardless of its share of rows.
HOT_ID_RATINGS = 250_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Regularization is scaled by each id's rating count.

    The model has no bias terms. Setting `confidence` enables implicit feedback: rating values are
    ignored, rated pairs are treated as 1 with that weight, and all other pairs as 0.
    """

    rank: int = DEFAULT_RANK
    iterations: int = 10
    regularization: float = 0.5
    seed: int = DEFAULT_SEED
    confidence: float | None = None

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"rank, iterations and regularization must be positive: {self}"
            )

    @property
    def ridge(self) -> Ridge:
        return Ridge(self.rank, self.regularization, self.confidence)


def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a model on the finite ratings, or on all distinct pairs for implicit feedback."""
    if settings.confidence is not None:
        ratings = get_rated_pairs(ratings).withColumn("rating", lit(1.0))
    return TrainingSet(ratings).fit(settings)


class TrainingSet:
    """Checkpointed ratings and their statistics, reusable across fits.

    For implicit feedback, the input must be distinct pairs with a rating of 1, as built by `fit`.
    """

    def __init__(self, ratings: DataFrame):
        finite_ratings = filter_finite_ratings(ratings).select(
            "userid", "movieid", "rating"
        )
        self.ratings, metrics = checkpoint_with_metrics(
            finite_ratings, mean=avg("rating")
        )
        self.rows: int = metrics["rows"]
        self.mean: float | None = metrics["mean"]
        per_id = self.ratings.groupingSets(
            [["userid"], ["movieid"]], "userid", "movieid"
        )
        self._counts, self._ids = checkpoint_with_metrics(
            per_id.agg(count("*").alias("ratings")),
            movies=count("movieid"),
            heaviest_user=F.max(when(isnotnull("userid"), col("ratings"))),
        )
        self._preparing = threading.Lock()

    def counts(self, key: str) -> DataFrame:
        """Return the `ratings` count per `key`, which is either `userid` or `movieid`."""
        return self._counts.select(key, "ratings").dropna()

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Run all iterations and return a model with single-precision factors."""
        spark = self.ratings.sparkSession
        if not self.rows:
            factor_schemas = (schemas.USER_FACTORS, schemas.MOVIE_FACTORS)
            return FactorModel(
                *(create_empty_df(spark, schema) for schema in factor_schemas),
                settings.rank,
            )
        _log.info("fitting %d ratings", self.rows)
        solver = self.steps(settings)
        movies = solver.sweep(self._start(settings), settings.iterations)
        float_features = col("features").cast("array<float>")
        factors = [
            df.withColumn("features", float_features)
            for df in (solver.users(movies), movies)
        ]
        return FactorModel(*map_concurrently(spark, checkpoint, factors), settings.rank)

    def steps(self, settings: AlsSettings) -> JoinAlsSolver | BroadcastAlsSolver:
        """Return the cheaper solver for the ALS half-steps. Both produce the same factors."""
        with self._preparing:
            if can_broadcast_catalog(self._ids["movies"], settings.ridge):
                return BroadcastAlsSolver(self._user_blocks, settings.ridge)
            return JoinAlsSolver(self._block_groups, settings.ridge)

    def iterate(self, settings: AlsSettings) -> Iterator[DataFrame]:
        """Yield the movie factors after each iteration; `steps.users` gives the user factors."""
        solver = self.steps(settings)
        movies = self._start(settings)
        for _ in range(settings.iterations):
            movies = solver.sweep(movies)
            yield movies

    def _start(self, settings: AlsSettings) -> DataFrame:
        scale = 2.0**63 * settings.rank**0.5
        features_sql = ", ".join(
            f"xxhash64({settings.seed}, movieid, {dim}) / {scale}"
            for dim in range(settings.rank)
        )
        return self.counts("movieid").selectExpr(
            "movieid", f"array({features_sql}) AS features"
        )

    @cached_property
    def _user_blocks(self) -> DataFrame:
        """Build user blocks, aggregating hot users' ratings to one row per movie to limit skew."""
        if (self._ids["heaviest_user"] or 0) <= HOT_ID_RATINGS:
            return build_user_blocks(to_unaggregated_pairs(self.ratings), self.rows)
        hot_users = (
            self.counts("userid")
            .filter(col("ratings") > HOT_ID_RATINGS)
            .select("userid")
        )
        hot_users = Lookup(hot_users, "userid")
        hot_pairs = aggregate_explicit_pairs(hot_users.join(self.ratings, "semi"))
        return build_user_blocks(
            to_unaggregated_pairs(hot_users.join(self.ratings, "anti")).union(
                hot_pairs
            ),
            self.rows,
        )

    @cached_property
    def _block_groups(self) -> BlockGroups:
        return BlockGroups(self._user_blocks)


def fold_in(
    model: FactorModel, ratings: DataFrame, regularization: float
) -> FactorModel:
    """Compute factors for users and movies missing from `model`, holding its factors fixed.

    Each new vector includes the number of `ratings` used to fit it. New vectors never depend on
    each other.
    """
    pairs = to_unaggregated_pairs(filter_finite_ratings(ratings))

    def solve_new_factors(
        existing_factors: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        key = existing_factors.columns[0]
        unmatched_pairs = Lookup(existing_factors.select(key), key).join(pairs, "anti")
        return solve_factors(
            unmatched_pairs, fixed_factors, Ridge(model.rank, regularization)
        )

    return FactorModel(
        solve_new_factors(model.users, model.movies),
        solve_new_factors(model.movies, model.users),
        model.rank,
    )
