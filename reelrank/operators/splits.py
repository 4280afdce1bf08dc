"""Deterministic splits of ratings into training and held-out sets."""

from pyspark.sql import DataFrame

from reelrank.functions.ratings import (
    DEFAULT_SEED,
    DEFAULT_TRAIN_FRACTION,
    is_finite,
    is_training,
)
from reelrank.operators.joins import Lookup
from reelrank.runtime import map_concurrently


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a finite rating, since only those are usable for training."""
    return ratings.filter(is_finite("rating"))


def with_train_flag(
    ratings: DataFrame, seed: int = DEFAULT_SEED, share: float = DEFAULT_TRAIN_FRACTION
) -> DataFrame:
    """Return the finite ratings with an `is_train` column."""
    return filter_finite_ratings(ratings).withColumn(
        "is_train", is_training(seed, share)
    )


def split(
    ratings: DataFrame, seed: int = DEFAULT_SEED, share: float = DEFAULT_TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split the finite ratings into training and held-out sets."""
    valid_ratings = filter_finite_ratings(ratings)
    is_train = is_training(seed, share)
    return valid_ratings.filter(is_train), valid_ratings.filter(~is_train)


def drop_cold_start_rows(held_out: DataFrame, training: DataFrame) -> DataFrame:
    """Keep held-out rows whose user and movie both appear in the training set."""

    def build_id_lookup(key: str) -> Lookup:
        return Lookup(training.select(key).distinct(), key)

    movies, users = map_concurrently(
        training.sparkSession, build_id_lookup, ["movieid", "userid"]
    )
    return users.join(movies.join(held_out, "semi"), "semi").select(*held_out.columns)
