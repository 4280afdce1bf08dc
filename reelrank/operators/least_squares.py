"""The two half-steps of alternating least squares (ALS), implemented as Spark jobs.

The normal equations of a user or movie are sums over its ratings. This lets a hot key be
aggregated across many tasks, and lets a streaming query keep the sums as its state.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    isnotnull,
    size,
)

from reelrank.kernels import least_squares as kernel
from reelrank.kernels.arrays import as_lists, as_matrix
from reelrank.kernels.least_squares import MovieFactors, Ridge, get_ids_and_factors
from reelrank.operators.joins import Lookup
from reelrank.runtime import (
    ScratchScope,
    checkpoint,
    limit_arrow_batch_size,
    checkpoint_with_metrics,
    get_partition_count,
    share,
    get_task_count,
)

# Maximum number of movie factor values to broadcast: 32 MB, or about 420,000 movies at rank 10.
CATALOG_CELLS = 2**22
PAIRS_PER_BLOCK = 250_000
# About the size of a packed block, so that a task holds only one or two at a time.
BATCH_BYTES = 4 * 2**20
# In the join solver, blocks totalling this many pairs share one copy of each factor vector.
PAIRS_PER_GROUP = 4_000_000
PAIRS_PER_TASK = 32_000_000
# Target number of partial sums merged per partition when solving for movie factors.
SHARES_PER_TASK = 60_000
# Minimum pairs per task and movies per partition; below these, task overhead dominates.
FEWEST_PAIRS = 100_000
MIN_MOVIES_PER_PARTITION = 16

_BLOCK_SCHEMA = "sides binary, movies array<bigint>"
_USER_FACTORS_SCHEMA = "userid bigint, features array<double>"
_MOVIE_FACTORS_SCHEMA = "movieid bigint, features array<double>"
_PARTIALS_SCHEMA = "movieid bigint, summed boolean, values array<double>"


def aggregate_explicit_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate each user-movie pair into a rating count (`ratings`) and sum (`target`)."""
    return ratings.groupBy("userid", "movieid").agg(
        count("*").cast("double").alias("ratings"), F.sum("rating").alias("target")
    )


def to_unaggregated_pairs(ratings: DataFrame) -> DataFrame:
    """Project ratings to the `aggregate_explicit_pairs` schema without the aggregation shuffle."""
    return ratings.selectExpr("userid", "movieid", "1D AS ratings", "rating AS target")


def solve_factors(
    pairs: DataFrame, fixed_factors: DataFrame, ridge: Ridge
) -> DataFrame:
    """Solve for one side's `features` with the other side fixed, and count the `ratings` used.

    Pairs with no match in `fixed_factors` are dropped.
    """
    fixed_key = fixed_factors.columns[0]
    solve_key = "userid" if fixed_key == "movieid" else "movieid"
    factor_lookup = Lookup(fixed_factors.select(fixed_key, "features"), fixed_key)
    equations = build_normal_equations(factor_lookup.join(pairs), solve_key, ridge)
    rating_count = element_at("sums", -1).cast("bigint").alias("ratings")
    return equations.select(
        solve_key,
        solve_normal_equations(ridge, _compute_gram_matrix(factor_lookup.table, ridge)),
        rating_count,
    )


def _compute_gram_matrix(factors: DataFrame, ridge: Ridge) -> np.ndarray | None:
    """Return the Gram matrix X^T X for implicit feedback, or None for explicit feedback."""
    if ridge.confidence is None:
        return None
    dims = range(ridge.rank)
    sum_exprs = [
        f"coalesce(sum(x{row} * x{column}), 0)" for row in dims for column in dims
    ]
    totals = _with_feature_columns(factors, ridge).selectExpr(*sum_exprs).first()
    return np.reshape(totals, (ridge.rank, ridge.rank))


def build_normal_equations(
    pairs: DataFrame, key: str, ridge: Ridge, *extra_aggs: Column
) -> DataFrame:
    """Compute normal equation `sums` per `key` from pairs joined to the other side's `features`.

    These are built-in aggregates, so Spark applies partial aggregation before the shuffle.
    """
    dims = range(ridge.rank)
    sum_exprs = [
        f"sum(ratings * x{row} * x{column})" for row in dims for column in dims[row:]
    ]
    sum_exprs += [f"sum(target * x{dim})" for dim in dims] + ["sum(ratings)"]
    grouped = _with_feature_columns(pairs, ridge).groupBy(key)
    return grouped.agg(expr(f"array({', '.join(sum_exprs)}) AS sums"), *extra_aggs)


def solve_normal_equations(ridge: Ridge, gram: np.ndarray | None = None) -> Column:
    """Return a `features` column that solves the normal equations in the `sums` column."""

    @arrow_udf("array<double>")
    def solve_batch(sums: pa.Array) -> pa.Array:
        return as_lists(ridge.solve(as_matrix(sums), gram))

    return solve_batch("sums").alias("features")


def _with_feature_columns(rows: DataFrame, ridge: Ridge) -> DataFrame:
    feature_exprs = (
        f"coalesce(double(get(features, {dim})), 0) AS x{dim}"
        for dim in range(ridge.rank)
    )
    return rows.selectExpr("*", *feature_exprs)


def can_broadcast_catalog(movie_count: int, ridge: Ridge) -> bool:
    """Return whether `BroadcastAlsSolver` can broadcast the factors of this many movies."""
    return 0 < movie_count * ridge.rank <= CATALOG_CELLS


def build_user_blocks(pairs: DataFrame, pair_count: int) -> DataFrame:
    """Pack pairs into blocks without splitting any user, and list each block's `movies`.

    This lowers the session's Arrow batch size to `BATCH_BYTES`, since the blocks are read later.
    """
    limit_arrow_batch_size(pairs.sparkSession, BATCH_BYTES)
    num_tasks = get_task_count(pairs.sparkSession, pair_count, PAIRS_PER_TASK)
    by_user = pairs.repartition(
        min(num_tasks, get_partition_count(pair_count, FEWEST_PAIRS)), "userid"
    )
    pack_blocks = partial(kernel.pack, block_size=PAIRS_PER_BLOCK)
    return checkpoint(
        by_user.sortWithinPartitions("userid").mapInArrow(pack_blocks, _BLOCK_SCHEMA)
    )


@dataclass(frozen=True)
class BroadcastAlsSolver:
    """Join-free ALS solver for catalogs that pass `can_broadcast_catalog`.

    Both half-steps run in one pass: each task solves for the users in its blocks and immediately
    accumulates partial normal equations for their movies. Only those partials are shuffled.
    `movies` must contain factors for exactly the movies in the blocks.
    """

    blocks: DataFrame
    ridge: Ridge

    def users(self, movies: DataFrame) -> DataFrame:
        """Solve for the user factors given fixed movie factors."""
        return self._on_blocks(
            movies.toArrow(), kernel.solve_users, _USER_FACTORS_SCHEMA
        )

    def sweep(self, movies: DataFrame, num_iterations: int = 1) -> DataFrame:
        """Run ALS iterations (users, then movies) and return the updated movie factors."""
        factors = movies.toArrow()
        for _ in range(num_iterations):
            with ScratchScope():
                factors = self._iterate(factors)
        return self.blocks.sparkSession.createDataFrame(factors)

    def _iterate(self, movies: pa.Table) -> pa.Table:
        """Run one ALS iteration as a single Spark job."""
        num_partitions = _get_solve_partition_count(
            len(movies), len(movies) * self.blocks.rdd.getNumPartitions()
        )
        partials = self._on_blocks(movies, kernel.movie_shares, _PARTIALS_SCHEMA)
        if num_partitions > 1:
            return _solve_movie_factors(partials, num_partitions, self.ridge).toArrow()
        local_partials = partials.toArrow().sort_by(
            "movieid", null_placement="at_start"
        )
        return pa.Table.from_batches(
            kernel.solve_movies(local_partials.to_batches(), self.ridge)
        )

    def _on_blocks(self, movies: pa.Table, step: Callable, schema: str) -> DataFrame:
        (ids, factors), ridge = get_ids_and_factors(movies), self.ridge
        broadcast_factors = share(
            self.blocks.sparkSession, (ids, factors, factors.T @ factors)
        )
        blocks = self.blocks.select("sides")
        return blocks.mapInArrow(
            lambda batches: step(
                batches, MovieFactors(*broadcast_factors.value), ridge
            ),
            schema,
        )


class BlockGroups:
    """Blocks assigned to a `group`, with a routing table of the `groups` that need each movie."""

    def __init__(self, blocks: DataFrame):
        blocks_per_group = get_partition_count(PAIRS_PER_GROUP, PAIRS_PER_BLOCK)
        group_id = expr(f"monotonically_increasing_id() div {blocks_per_group}")
        self.blocks = checkpoint(blocks.withColumn("group", group_id))
        group_movies = self.blocks.select("group", explode("movies").alias("movieid"))
        self.needs, stats = checkpoint_with_metrics(
            group_movies.groupBy("movieid").agg(collect_set("group").alias("groups")),
            shares=F.sum(size("groups")),
        )
        self.stripes = _get_solve_partition_count(stats["rows"], stats["shares"] or 0)
        # Over-partition so that two groups rarely hash to the same task.
        self.tasks = 4 * self.blocks.select("group").distinct().count() + 1


@dataclass(frozen=True)
class JoinAlsSolver:
    """ALS solver for catalogs of any size that joins each block group to the factors it needs."""

    groups: BlockGroups
    ridge: Ridge

    def users(self, movies: DataFrame) -> DataFrame:
        return self._on_blocks(movies, kernel.solve_users, _USER_FACTORS_SCHEMA)

    def sweep(self, movies: DataFrame, num_iterations: int = 1) -> DataFrame:
        for _ in range(num_iterations):
            partials = self._on_blocks(movies, kernel.movie_shares, _PARTIALS_SCHEMA)
            movies = checkpoint(
                _solve_movie_factors(partials, self.groups.stripes, self.ridge)
            )
        return movies

    def _on_blocks(self, movies: DataFrame, step: Callable, schema: str) -> DataFrame:
        gram = _compute_gram_matrix(movies, self.ridge)
        process_groups = partial(
            kernel.on_groups, step=step, ridge=self.ridge, gram=gram
        )
        group_factors = self.groups.needs.join(movies, "movieid")
        group_factors = group_factors.select(
            explode("groups").alias("group"), "movieid", "features"
        )
        blocks = self.groups.blocks.select("group", "sides")
        return (
            group_factors.unionByName(blocks, allowMissingColumns=True)
            .repartition(self.groups.tasks, "group")
            .sortWithinPartitions("group", isnotnull("sides"))
            .mapInArrow(process_groups, schema)
        )


def _get_solve_partition_count(movies: int, shares: int) -> int:
    return min(
        get_partition_count(movies, MIN_MOVIES_PER_PARTITION),
        get_partition_count(shares, SHARES_PER_TASK),
    )


def _solve_movie_factors(
    shares: DataFrame, num_partitions: int, ridge: Ridge
) -> DataFrame:
    """Merge and solve each movie's partial sums. Null-id rows are replicated to all partitions."""
    hash_partition = f"array(pmod(hash(movieid), {num_partitions}))"
    all_partitions = f"sequence(0, {num_partitions - 1})"
    partition_id = expr(
        f"explode(if(movieid IS NULL, {all_partitions}, {hash_partition}))"
    )
    partitioned = shares.withColumn("stripe", partition_id).repartitionById(
        num_partitions, "stripe"
    )
    solve = partial(kernel.solve_movies, ridge=ridge)
    return partitioned.sortWithinPartitions("movieid").mapInArrow(
        solve, _MOVIE_FACTORS_SCHEMA
    )
