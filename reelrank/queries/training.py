"""Train and evaluate matrix factorization models on the rating history."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import evaluation
from reelrank.operators.als import fit
from reelrank.operators.list_quality import (
    evaluate_ranking_quality,
    evaluate_seed_stability,
)
from reelrank.operators.matrix import compute_biases
from reelrank.operators.splits import with_train_flag, split, drop_cold_start_rows
from reelrank.plans.models import extend_model, warm_start
from reelrank.queries.inputs import load_saved_model
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table

BACKTEST_YEARS = (2022, 2023, 2024)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each finite rating as training (about 80%) or held out."""
    return with_train_flag(_read_ratings(spark, data_dir))


def drop_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings whose user and movie both appear in the training set."""
    train_df, test_df = split(_read_ratings(spark, data_dir))
    return drop_cold_start_rows(test_df, train_df)


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on the training set and return the user and movie factor values."""
    train_df, _ = split(_read_ratings(spark, data_dir))
    return fit(train_df).coordinates()


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings that the fitted model can score, with their predictions."""
    train_df, test_df = split(_read_ratings(spark, data_dir))
    return fit(train_df).predict(test_df)


def als_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out error with a mean-rating baseline, overall and by user activity level."""
    return evaluation.evaluate_by_activity(_read_ratings(spark, data_dir))


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out error over a 3x3 grid of rank and regularization, flagging the best pair."""
    return evaluation.grid_search(_read_ratings(spark, data_dir))


def als_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the error for each fold."""
    return evaluation.cross_validate(_read_ratings(spark, data_dir))


def als_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error for each backtest year, training only on earlier ratings."""
    return evaluation.backtest(_read_ratings(spark, data_dir), BACKTEST_YEARS)


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG at k=5 for ALS and a popularity baseline."""
    return evaluate_ranking_quality(_read_ratings(spark, data_dir))


def als_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in users' top five movies when refitting with a different seed."""
    return evaluate_seed_stability(_read_ratings(spark, data_dir))


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training objective and held-out error after each of the ten iterations."""
    return evaluation.track_convergence(_read_ratings(spark, data_dir))


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on all ratings, starting from the saved movie factors, and return the factor values."""
    store = Store.temporary(spark)
    saved_factors = read_table(spark, data_dir, "movie_factors")
    return warm_start(
        store, _read_ratings(spark, data_dir), saved_factors, run_id="refit"
    ).coordinates()


def fold_in_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users and movies missing from the saved model and return their factor values."""
    store = Store.temporary(spark)
    model = load_saved_model(spark, data_dir)
    return extend_model(store, model, _read_ratings(spark, data_dir)).coordinates()


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and movie biases as a baseline that a factor model should outperform."""
    train_df, _ = split(_read_ratings(spark, data_dir))
    return compute_biases(train_df)


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").drop("loaded_at")
