"""Ranking quality and seed stability metrics for a fitted model's top-k recommendations."""

from dataclasses import replace
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    size,
    try_divide,
)

from reelrank.functions.ratings import is_liked
from reelrank.operators.als import AlsSettings, TrainingSet
from reelrank.operators.counters import count_raters_from_pairs, get_rated_pairs
from reelrank.operators.factors import DEFAULT_LIST_LENGTH
from reelrank.operators.popularity import recommend_popular_movies
from reelrank.operators.splits import split
from reelrank.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    checkpoint_with_metrics,
)


def evaluate_ranking_quality(
    ratings: DataFrame,
    k: int = DEFAULT_LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compare top-k ranking metrics for ALS and a popularity baseline on held-out ratings.

    Only users who liked a held-out movie known to the model are evaluated. Both recommenders
    exclude movies the user rated in the training set.
    """
    train, held_out = split(ratings, settings.seed)
    training_set = TrainingSet(train)
    model, seen = run_concurrently(
        ratings.sparkSession,
        lambda: training_set.fit(settings),
        lambda: checkpoint(get_rated_pairs(training_set.ratings)),
    )
    relevant = checkpoint(
        get_rated_pairs(model.with_vectors(held_out.filter(is_liked())))
    )
    test_users, stats = checkpoint_with_metrics(
        relevant.groupBy("userid").agg(count("*").alias("wanted"))
    )
    model = replace(model, users=model.users.join(test_users, "userid", "semi"))

    def compute_mean_metrics(recommendations: DataFrame, model_name: str) -> DataFrame:
        hits = recommendations.join(relevant, ["userid", "movieid"], "semi")
        mean = try_divide("total", lit(stats["rows"]))
        return _sum_ranking_metrics(hits, test_users, k).select(
            "metric", mean.alias(model_name)
        )

    als_metrics = compute_mean_metrics(model.recommend(k, exclude=seen), "als")
    baseline_metrics = compute_mean_metrics(
        recommend_popular_movies(test_users, count_raters_from_pairs(seen), seen, k),
        "popular",
    )
    user_count = lit(stats["rows"]).cast("bigint").alias("users")
    return als_metrics.join(baseline_metrics, "metric").select(
        "metric", user_count, "als", "popular"
    )


def _sum_ranking_metrics(hits: DataFrame, test_users: DataFrame, k: int) -> DataFrame:
    """Return each `metric` with its `total` over all users. Users with no hits contribute zero."""
    ideal_dcg = lit(list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))))
    user_metrics = {
        "precision": col("hits") / k,
        "recall": col("hits") / col("wanted"),
        "hit_rate": lit(1.0),
        "ndcg": col("gain") / ideal_dcg[least("wanted", lit(k)) - 1],
    }
    totals = [
        coalesce(F.sum(value), lit(0.0)).alias(name)
        for name, value in user_metrics.items()
    ]
    return (
        hits.groupBy("userid")
        .agg(count("*").alias("hits"), expr("sum(1 / log2(place + 1)) AS gain"))
        .join(test_users, "userid")
        .agg(*totals)
        .unpivot([], list(user_metrics), "metric", "total")
    )


def evaluate_seed_stability(
    ratings: DataFrame,
    k: int = DEFAULT_LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Count `users` by their top-k overlap between two models that differ only in random seed.

    This is the noise floor for churn between published runs: it occurs with unchanged ratings.
    """
    training_set = TrainingSet(split(ratings, settings.seed)[0])

    def recommend_with_seed(seed: int) -> DataFrame:
        return training_set.fit(replace(settings, seed=seed)).lists(k)

    seeds = settings.seed, settings.seed + 1
    first_lists, second_lists = map_concurrently(
        ratings.sparkSession, recommend_with_seed, seeds
    )
    return (
        first_lists.toDF("userid", "first")
        .join(second_lists.toDF("userid", "second"), "userid")
        .groupBy(size(array_intersect("first.movieid", "second.movieid")).alias("kept"))
        .agg(
            count("*").alias("users"),
            expr("avg(abs(first[0].rating - second[0].rating)) AS top_score_gap"),
        )
    )
