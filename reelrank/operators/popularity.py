"""Movie popularity rankings based on distinct rater counts."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from reelrank.operators.counters import audiences
from reelrank.operators.joins import Lookup
from reelrank.operators.ordering import with_running_totals

HEAD_SHARE = Fraction(4, 5)


def rank_by_popularity(rater_counts: DataFrame) -> DataFrame:
    """Rank `(movieid, raters)` by raters descending, adding `place` and running total `so_far`."""
    order = [desc("raters"), "movieid"]
    return with_running_totals(rater_counts, order, place=lit(1), so_far=col("raters"))


def classify_head_and_tail(
    ratings: DataFrame, head_share: Fraction = HEAD_SHARE
) -> DataFrame:
    """Rank all rated movies by popularity and label each as `head` or `tail`.

    The head is the smallest set of top movies covering `head_share` of all user-movie pairs.
    """
    ranked = rank_by_popularity(audiences(ratings))
    total = ranked.agg(F.sum("raters")).scalar()
    preceding_raters = col("so_far") - col("raters")
    in_head = preceding_raters * head_share.denominator < total * head_share.numerator
    return ranked.select(
        "movieid",
        "raters",
        "place",
        (col("so_far") / total).alias("cumulative_share"),
        when(in_head, "head").otherwise("tail").alias("band"),
    )


def recommend_popular_movies(
    users: DataFrame, rater_counts: DataFrame, rated_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the `k` most popular movies per user, excluding the distinct `rated_pairs`.

    Avoids cross joining users with the full ranking. A user's n-th recommendation has rank n plus
    the number of their rated movies that have fewer than n unrated movies ranked above them.
    """
    rank_lookup = Lookup(
        rank_by_popularity(rater_counts).selectExpr(
            "movieid", "raters", "place AS position"
        ),
        "movieid",
    )
    rank_within_user = row_number().over(
        Window.partitionBy("userid").orderBy("position")
    )
    offsets = array(*(count_if(col("unseen_above") <= index) for index in range(k)))
    user_offsets = (
        rank_lookup.join(rated_pairs.join(users, "userid", "semi"))
        .withColumn("unseen_above", col("position") - rank_within_user)
        .groupBy("userid")
        .agg(offsets.alias("skips"))
    )
    target_positions = (
        users.join(user_offsets, "userid", "left")
        .selectExpr("userid", "skips", f"explode(sequence(1, {k})) AS place")
        .withColumn("position", expr("place + coalesce(skips[place - 1], 0)"))
    )
    top_k = rank_lookup.keyed_by("position").join(target_positions)
    return top_k.select(
        "userid", "place", "movieid", col("raters").cast("double").alias("score")
    )
