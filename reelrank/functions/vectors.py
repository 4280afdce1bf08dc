"""Double-precision arithmetic on factor vectors.

Sums are unrolled so they benefit from code generation, which Spark's
higher-order array functions do not support.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint, size

from reelrank.functions.ratings import is_finite


def dot(left: str, right: str, rank: int) -> Column:
    terms = (f"double(get({left}, {dim})) * get({right}, {dim})" for dim in range(rank))
    return expr(" + ".join(terms))


def squared_norm(vector_col: str, rank: int) -> Column:
    return dot(vector_col, vector_col, rank)


def squared_distance(left: str, right: str, rank: int) -> Column:
    terms = (
        f"pow(double(get({left}, {dim})) - get({right}, {dim}), 2)"
        for dim in range(rank)
    )
    return expr(" + ".join(terms))


def divide_vector(vector_col: str, divisor: str, rank: int) -> Column:
    coordinates = (
        f"double(get({vector_col}, {dim})) / {divisor}" for dim in range(rank)
    )
    return expr(f"array({', '.join(coordinates)})")


def is_vector(vector_col: str, rank: int) -> Column:
    """Return whether the array contains exactly `rank` finite numbers."""
    return (size(vector_col) == rank) & is_finite(squared_norm(vector_col, rank))


def quantize_score(score_col: str, decimals: int | None) -> Column:
    """Return a sort key that ties scores that are equal when rounded to `decimals` places."""
    return col(score_col) if decimals is None else rint(col(score_col) * 10.0**decimals)
