"""Approximate distinct counts and quantiles using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from reelrank.functions.utc import utc_month
from reelrank.operators.catalog import join_genres

# A theta sketch keeps the 2^12 lowest user hashes: exact up to that size, then within about 1.6%.
SKETCH_BITS = 12
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

AUDIENCE_SKETCH_SCHEMA = "genre string, month date, ratings bigint, sketch binary"


def build_monthly_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and a mergeable `sketch` of user ids per genre and UTC month."""
    sketch = theta_sketch_agg("userid", SKETCH_BITS)
    return (
        join_genres(ratings.select("userid", "movieid", "ts").dropna(), movies)
        .groupBy("genre", utc_month("ts").alias("month"))
        .agg(count("*").alias("ratings"), sketch.alias("sketch"))
    )


def estimate_distinct_raters(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct users per month, per year and overall from monthly sketches.

    A month may have multiple sketches, so incremental loads can simply append new ones.
    """
    period = expr(
        "explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
    )
    raters = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return (
        monthly_sketches.withColumn("period", period)
        .groupBy("genre", "period")
        .agg(F.sum("ratings").alias("ratings"), raters.alias("raters"))
    )


def compute_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99, 100)
) -> DataFrame:
    """Estimate percentiles of the rating count per user and per movie; the 100th is exact."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        ratings.groupingSets([["userid"], ["movieid"]], "userid", "movieid")
        .agg(count("*").alias("rows"))
        .groupBy(expr("if(movieid IS NULL, 'user', 'movie') AS side"))
        .agg(
            count("*").alias("members"),
            F.max("rows").alias("most"),
            percentile_approx("rows", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .selectExpr(
            "side",
            "percent",
            "members",
            "if(percent = 100, most, estimates[index]) AS ratings",
        )
    )
