"""Column expressions for validating ratings and assigning train/test splits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

DEFAULT_SEED = 42
DEFAULT_TRAIN_FRACTION = 0.8

# Ratings range from 0.5 to 5 stars in half-star steps; 4 or more counts as liked.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
MIN_LIKED_RATING = 4.0


def is_finite(col: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark orders NaN above infinity."""
    return F.abs(col) < float("inf")


def finite_sum(col: str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(when(is_finite(col), F.col(col))), lit(0.0))


def is_liked(rating_col: str = "rating") -> Column:
    return is_finite(rating_col) & (F.col(rating_col) >= MIN_LIKED_RATING)


def is_on_scale(rating_col: str = "rating") -> Column:
    rating = F.col(rating_col)
    return rating.between(MIN_RATING, MAX_RATING) & (rating % RATING_STEP == 0)


def hash_fraction(key_col: str, seed: int = 0) -> Column:
    """Hash the key and seed to a deterministic pseudorandom number between 0 and 1."""
    return xxhash64(lit(seed), key_col) / 2.0**64 + 0.5


def _pair_digest(seed: int) -> Column:
    return md5(concat_ws(":", lit(str(seed)), "userid", "movieid"))


def is_training(
    seed: int = DEFAULT_SEED, train_fraction: float = DEFAULT_TRAIN_FRACTION
) -> Column:
    """Return whether a row belongs to the training set.

    The assignment depends only on the seed, user and movie. The split therefore needs no shuffle,
    is stable across retries, repartitioning and new rows, and never leaks repeated ratings of a
    user-movie pair from the training set into the holdout set.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"the training share must lie between 0 and 1, not {train_fraction}"
        )
    if train_fraction == 1:
        return lit(True)
    return _pair_digest(seed) < f"{int(train_fraction * 2**32):08x}"


def assign_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a zero-based cross-validation fold, with the same stability as `is_training`."""
    hash_prefix = conv(substring(_pair_digest(seed), 1, 8), 16, 10).cast("bigint")
    return (hash_prefix % num_folds).cast("int")
