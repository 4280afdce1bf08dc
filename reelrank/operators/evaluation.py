"""Model evaluation on held-out ratings."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from reelrank.functions.ratings import assign_fold
from reelrank.functions.utc import in_year, year_start
from reelrank.operators.als import AlsSettings, TrainingSet
from reelrank.operators.factors import FactorModel
from reelrank.operators.joins import Lookup
from reelrank.operators.splits import filter_finite_ratings, with_train_flag, split
from reelrank.operators.stacking import union_with_label
from reelrank.runtime import checkpoint, map_concurrently

# Buckets users by their number of training ratings.
_ACTIVITY_SEGMENT = """CASE WHEN ratings >= 100 THEN '100+' WHEN ratings >= 20 THEN '20-99'
                            WHEN ratings >= 1 THEN '1-19' ELSE '0' END"""


def _build_error_aggregates(training_mean: float | None) -> list[Column]:
    """Build the error metrics for held-out rows. Cold-start rows have a null `prediction`."""
    error = col("rating") - col("prediction")
    baseline_error = when(isnotnull("prediction"), col("rating") - lit(training_mean))
    return [
        count("*").alias("held_out"),
        count("prediction").alias("scored"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(baseline_error * baseline_error)).alias("baseline_rmse"),
    ]


def evaluate_holdout(
    training: TrainingSet, held_out: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Fit a model and return one row of counts, held-out errors and the mean-baseline RMSE."""
    scored = training.fit(settings).score(held_out, keep_cold=True)
    train_rows = lit(training.rows).cast("bigint").alias("train_rows")
    return scored.agg(train_rows, *_build_error_aggregates(training.mean))


def evaluate_by_activity(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compute held-out error overall (`all`) and segmented by the user's training rating count."""
    train, held_out = split(ratings, settings.seed)
    training = TrainingSet(train)
    scored = training.fit(settings).score(held_out, keep_cold=True)
    return (
        Lookup(training.counts("userid"), "userid")
        .join(scored.select("userid", "rating", "prediction"), "left")
        .withColumn("segment", expr(f"explode(array('all', {_ACTIVITY_SEGMENT}))"))
        .groupBy("segment")
        .agg(*_build_error_aggregates(training.mean))
    )


def grid_search(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10, 20),
    regularizations: Sequence[float] = (0.05, 0.1, 0.5),
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Evaluate each hyperparameter combination on one split. RMSE ties go to the simpler model."""
    train, held_out = split(ratings, settings.seed)
    training = TrainingSet(train)
    held_out = checkpoint(held_out.select("userid", "movieid", "rating"))

    def run_trial(params: tuple[int, float]) -> DataFrame:
        rank, regularization = params
        trial_settings = replace(settings, rank=rank, regularization=regularization)
        return evaluate_holdout(training, held_out, trial_settings).select(
            lit(rank).alias("model_rank"),
            lit(float(regularization)).alias("reg_param"),
            "train_rows",
            "scored",
            "rmse",
        )

    params_slowest_first = product(sorted(ranks, reverse=True), regularizations)
    results = map_concurrently(ratings.sparkSession, run_trial, params_slowest_first)
    trials = checkpoint(reduce(DataFrame.union, results))
    sort_key = struct("rmse", "model_rank", -col("reg_param"))
    return trials.withColumn(
        "is_best", sort_key == trials.agg(F.min(sort_key)).scalar()
    )


def cross_validate(
    ratings: DataFrame, folds: int = 5, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Run k-fold cross-validation and return the held-out error for each fold."""
    fold = assign_fold(folds, settings.seed).alias("fold")
    ratings_with_fold = checkpoint(
        filter_finite_ratings(ratings).select("userid", "movieid", "rating", fold)
    )
    splits = {n: (col("fold") != n, col("fold") == n) for n in range(folds)}
    return _evaluate_splits(ratings_with_fold, "fold", splits, settings)


def backtest(
    ratings: DataFrame, years: Sequence[int], settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compute the error for each UTC year using a model trained on all earlier ratings."""
    splits = {
        year: (col("ts") < year_start(year), in_year("ts", year)) for year in years
    }
    return _evaluate_splits(
        filter_finite_ratings(ratings), "test_year", splits, settings
    )


def _evaluate_splits(
    ratings: DataFrame,
    split_col: str,
    splits: dict[int, tuple[Column, Column]],
    settings: AlsSettings,
) -> DataFrame:
    def evaluate_split(key: int) -> DataFrame:
        training, held_out = (ratings.filter(condition) for condition in splits[key])
        return evaluate_holdout(TrainingSet(training), held_out, settings).drop("mae")

    return union_with_label(
        split_col,
        dict(
            zip(splits, map_concurrently(ratings.sparkSession, evaluate_split, splits))
        ),
    )


def track_convergence(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compute the training objective, train RMSE and test RMSE after each iteration of one fit.

    Each id's vectors are concatenated across iterations, so a single join with the ratings
    evaluates every iteration.
    """
    spark, rank = ratings.sparkSession, settings.rank
    training = TrainingSet(split(ratings, settings.seed)[0])
    solver = training.steps(settings)
    movies = list(training.iterate(settings))
    users = map_concurrently(spark, solver.users, movies)
    factor_history = FactorModel(
        _concat_vectors(users), _concat_vectors(movies), rank * settings.iterations
    )

    def build_dot_sql(left: str, right: str) -> str:
        terms = (
            f"{left}[start + {dim}] * {right}[start + {dim}]" for dim in range(rank)
        )
        return f"({' + '.join(terms)})"

    user, movie = "user_vector", "movie_vector"
    metrics = (
        factor_history.with_vectors(with_train_flag(ratings, settings.seed))
        .selectExpr("*", f"explode(sequence(1, {settings.iterations})) AS iteration")
        .selectExpr("*", f"(iteration - 1) * {rank} AS start")
        .selectExpr("*", f"rating - {build_dot_sql(user, movie)} AS miss")
        .selectExpr(
            "*",
            f"{build_dot_sql(user, user)} + {build_dot_sql(movie, movie)} AS lengths",
        )
        .withColumn("penalty", col("lengths") * settings.regularization)
        .groupBy("iteration")
        .agg(
            expr("count_if(is_train) AS train_rows"),
            expr("count_if(NOT is_train) AS scored"),
            expr("avg(miss * miss + penalty) FILTER (WHERE is_train) AS objective"),
            expr("sqrt(avg(miss * miss) FILTER (WHERE is_train)) AS train_rmse"),
            expr("sqrt(avg(miss * miss) FILTER (WHERE NOT is_train)) AS test_rmse"),
        )
    )
    iterations = spark.range(1, settings.iterations + 1, numPartitions=1)
    all_metrics = iterations.selectExpr("int(id) AS iteration").join(
        metrics, "iteration", "left"
    )
    return all_metrics.fillna(0, ["train_rows", "scored"])


def _concat_vectors(tables: list[DataFrame]) -> DataFrame:
    """Concatenate each id's vectors in table order. All tables must contain the same ids."""
    ordered_vectors = sort_array(collect_list(struct("number", "features"))).getField(
        "features"
    )
    numbered = union_with_label("number", dict(enumerate(tables)))
    return numbered.groupBy(tables[0].columns[0]).agg(
        flatten(ordered_vectors).alias("features")
    )
