"""Tests for exact and approximate top-k search and k-means user segmentation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.kernels.matching import get_top_k_scores
from reelrank.operators import approximate, joins, matching
from reelrank.operators.approximate import find_ivf_matches, find_shortlist_matches
from reelrank.operators.segments import cluster_users
from reelrank.queries import recommending
from tests import brute_force as plain
from tests.compare import rows


def create_features_df(spark, key, vectors):
    return spark.createDataFrame(
        pa.table({key: range(len(vectors)), "features": list(vectors)})
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def check_matches_and_get_precision(matches, queries, candidates, exclude_self=False):
    """Validate the shape, order and scores of approximate top-5 matches and return precision@5."""
    table = matches.toArrow().rename_columns(["query", "place", "candidate", "score"])
    sorted_table = table.sort_by([("query", "ascending"), ("place", "ascending")])
    query_ids, ranks, match_ids, scores = (
        column.to_numpy().reshape(-1, 5) for column in sorted_table.columns
    )
    assert list(query_ids[:, 0]) == sorted(queries) and (ranks == [1, 2, 3, 4, 5]).all()
    assert (np.diff(scores) <= 0).all() and (np.diff(np.sort(match_ids)) > 0).all()
    assert (np.diff(match_ids)[np.diff(scores) == 0] > 0).all()
    candidate_ids = np.array(sorted(candidates))
    matrix = np.array([candidates[key] for key in candidate_ids])
    hits = 0
    for query, top_ids, top_scores in zip(query_ids[:, 0], match_ids, scores):
        exact_scores = np.where(
            exclude_self & (candidate_ids == query), -np.inf, matrix @ queries[query]
        )
        assert (
            np.abs(
                exact_scores[np.searchsorted(candidate_ids, top_ids)] - top_scores
            ).max()
            < 1e-5
        )
        hits += np.sum(top_scores >= np.partition(exact_scores, -5)[-5] - 1e-5)
    return hits / scores.size


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.sampled_from([1, 3, 128, 129, 1500]),
    k=st.sampled_from([1, 5, 20]),
    barred_share=st.sampled_from([0, 0.1, 0.999]),
    lowest=st.sampled_from([-2, 0]),
    decimals=st.sampled_from([None, 9]),
)
def test_top_k_kernel_matches_full_sort_with_ties(
    seed, count, k, barred_share, lowest, decimals
):
    rng = np.random.default_rng(seed)
    queries = rng.integers(-2, 3, (30, 3)).astype(float)
    candidates = rng.integers(lowest, 3, (count, 3)) * rng.choice(
        [0.25, 1, 4], (count, 1)
    )
    exclusion_mask = rng.random((30, count)) < barred_share
    score_matrix = np.where(exclusion_mask, -np.inf, queries @ candidates.T)
    indices, scores = get_top_k_scores(
        queries, candidates, k, np.nonzero(exclusion_mask), decimals
    )
    for exact_scores, top_indices, top_scores in zip(score_matrix, indices, scores):
        expected = [
            i
            for i in np.argsort(-exact_scores, kind="stable")[:k]
            if exact_scores[i] > -np.inf
        ]
        assert list(top_indices[top_scores > -np.inf]) == expected
        assert list(top_scores[: len(expected)]) == list(exact_scores[expected])


def test_tiles_only_queries_unresolved_by_highest_norm_candidates(spark, monkeypatch):
    rng = np.random.default_rng(0)
    users = (
        rng.integers(1, 4, (60, 3)) * np.array([1.0] * 56 + [-1, -1, -1, 0])[:, None]
    )
    movies = (
        rng.integers(1, 4, (400, 3)) * np.where(np.arange(400) % 20, 0.25, 4)[:, None]
    )
    highest_norm_ids = np.argsort(np.linalg.norm(movies, axis=1))[-40:].tolist()
    excluded_pairs = [(0, movie) for movie in highest_norm_ids[:-3]] + [
        (1, highest_norm_ids[-1]),
        (1, 21),
    ]
    original_tile_lists = matching._tile_lists
    tiled_query_ids = []

    def spy_tile_lists(queries, *args):
        tiled_query_ids.extend(query for (query,) in rows(queries, "query"))
        return original_tile_lists(queries, *args)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(matching, "TILE_CANDIDATES", 40)
    monkeypatch.setattr(matching, "_tile_lists", spy_tile_lists)
    feature_dfs = create_features_df(spark, "user", users), create_features_df(
        spark, "movie", movies
    )
    exclude = spark.createDataFrame(excluded_pairs, "user bigint, movie bigint")
    matches = rows(matching.find_top_k_matches(*feature_dfs, 5, exclude=exclude))
    scores = users @ movies.T
    scores[*zip(*excluded_pairs)] = -np.inf
    assert matches == [
        (user, rank, movie, user_scores[movie])
        for user, user_scores in enumerate(scores)
        for rank, movie in enumerate(np.argsort(-user_scores, kind="stable")[:5], 1)
    ]
    assert tiled_query_ids == [0, 56, 57, 58, 59]


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_approximate_top_k_precision_on_saved_model(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    factors = (plain.load_saved_factors(data_dir, side) for side in ("user", "movie"))
    assert (
        check_matches_and_get_precision(
            recommending.approx_top_k(spark, data_dir), *factors
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "medium_dir", "large_dir"])
def test_similar_users_precision_on_saved_model(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    user_factors = plain.load_saved_factors(data_dir, "user")
    users = {
        user: normalize_vectors(vector)
        for user, vector in user_factors.items()
        if vector.any()
    }
    matches = recommending.approx_similar_users(spark, data_dir)
    assert (
        check_matches_and_get_precision(matches, users, users, exclude_self=True) >= 0.8
    )


def test_shortlist_grows_when_top_matches_span_all_candidates(spark, monkeypatch):
    monkeypatch.setattr(approximate, "TRIAL_QUERIES_PER_ROOT", 0.6)
    users, movies = np.split(
        normalize_vectors(np.random.default_rng(0).normal(size=(4000, 10))), [3000]
    )
    matches = find_shortlist_matches(
        create_features_df(spark, "user", users),
        create_features_df(spark, "movie", movies),
        5,
    )
    assert (
        check_matches_and_get_precision(
            matches, dict(enumerate(users)), dict(enumerate(movies))
        )
        >= 0.9
    )


def test_ivf_handles_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(approximate, "CELLS_PER_ROOT", 2.2)
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(3000, 10)))
    vectors[::3] = vectors[0]
    users = create_features_df(spark, "user", vectors)
    vectors_by_id = dict(enumerate(vectors))
    matches = find_ivf_matches(
        users, users.toDF("other", "features"), 5, exclude_self=True
    )
    assert (
        check_matches_and_get_precision(
            matches, vectors_by_id, vectors_by_id, exclude_self=True
        )
        >= 0.8
    )


def reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:8]
    for _ in range(50):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_segment_quality_is_close_to_reference_k_means(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    users = plain.load_saved_factors(data_dir, "user")
    segments = (
        recommending.user_taste_segments(spark, data_dir)
        .toPandas()
        .sort_values("userid")
    )
    assert list(segments.userid) == sorted(users)
    assert list(segments.segment.unique()) == list(range(8))
    points = np.array([users[user] for user in segments.userid])
    labels = segments.segment.values
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        segments.distance, distances[np.arange(len(points)), labels], atol=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert segments.distance.sum() <= 1.15 * min(
        reference_k_means_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_up_to_k_distinct_vectors_get_separate_segments(spark, distinct):
    vectors = np.ones((300, 10), dtype=np.float32)
    vectors[1:distinct, 0] += 100.0 ** np.arange(distinct - 1) * 1e-4
    segments = rows(
        cluster_users(create_features_df(spark, "userid", vectors), starts=1)
    )
    assert [segment for _, segment, _ in segments] == [
        *range(distinct),
        *[0] * (300 - distinct),
    ]
    assert {distance for _, _, distance in segments} == {0}
