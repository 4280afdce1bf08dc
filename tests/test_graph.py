"""Test connected components, k-core and audience overlap against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from reelrank.operators.audiences import (
    find_corated_neighbours,
    find_overlapping_audiences,
    partition_into_tiles,
)
from reelrank.operators.components import compute_rating_components
from reelrank.operators.matrix import find_k_core, filter_ratings_by_members
from reelrank.queries import graph
from reelrank.sources.tables import read_table
from tests import brute_force as plain
from tests.compare import rows


@pytest.fixture(params=["ordinary size", "as if huge"])
def either_size(request):
    if request.param == "as if huge":
        request.getfixturevalue("as_if_huge")


def reference_components(ratings):
    movies_by_user = plain.build_adjacency_sets(ratings)
    users_by_movie = plain.build_adjacency_sets(ratings, "movieid")
    memberships = []
    while users_by_movie:
        users, movies, frontier = set(), set(), {min(users_by_movie)}
        while frontier:
            movies |= frontier
            new_users = (
                set().union(*(users_by_movie.pop(movie) for movie in frontier)) - users
            )
            users |= new_users
            frontier = (
                set().union(*(movies_by_user[user] for user in new_users)) - movies
            )
        for side, members in [("user", users), ("movie", movies)]:
            memberships += [
                (side, key, min(movies), len(users), len(movies)) for key in members
            ]
    return sorted(memberships)


def reference_k_core(ratings, min_movies, min_raters):
    pairs = set(zip(ratings.userid, ratings.movieid))
    while True:
        user_degrees, movie_degrees = Counter(user for user, _ in pairs), Counter(
            movie for _, movie in pairs
        )
        remaining_pairs = {
            (u, m)
            for u, m in pairs
            if user_degrees[u] >= min_movies and movie_degrees[m] >= min_raters
        }
        if remaining_pairs == pairs:
            sides = [("user", user_degrees), ("movie", movie_degrees)]
            return sorted(
                (side, *member) for side, degrees in sides for member in degrees.items()
            )
        pairs = remaining_pairs


def reference_jaccard_similarities(ratings):
    audiences = plain.build_adjacency_sets(ratings, "movieid")
    eligible_movies = sorted(
        movie for movie, users in audiences.items() if len(users) >= 20
    )
    return {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(eligible_movies, 2)
    }


def test_components_match_reference_on_edge_cases(spark, odd_dir, either_size):
    expected = reference_components(
        plain.filter_finite(plain.table(odd_dir, "ratings"))
    )
    assert len({row[2] for row in expected}) == 3
    assert rows(graph.rating_graph_components(spark, odd_dir)) == expected


def test_components_merge_long_chains_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("reelrank.operators.connectivity.LINKS_IN_MEMORY", 1)
    movies = random.Random(0).sample(range(10_000), 600)
    edges = [
        (user, movies[user + offset], 3.0)
        for user in range(599)
        for offset in (0, 1)
        if user != 99
    ]
    chains = pd.DataFrame(edges, columns=["userid", "movieid", "rating"])
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert rows(
        compute_rating_components(small_batch_session.createDataFrame(chains))
    ) == reference_components(chains)


def test_k_core_matches_reference_on_edge_cases(spark, odd_dir, either_size):
    expected = reference_k_core(
        plain.filter_finite(plain.table(odd_dir, "ratings")), 20, 5
    )
    assert expected and rows(graph.dense_rating_core(spark, odd_dir)) == expected


def test_k_core_handles_cascading_removals(spark):
    core_edges = [(user, movie, 1.0) for user in (0, 1) for movie in (0, 1)]
    chain_edges = [
        (user, user - offset, 1.0) for user in range(2, 8) for offset in (0, 1)
    ]
    ratings = pd.DataFrame(
        core_edges + chain_edges, columns=["userid", "movieid", "rating"]
    )
    assert rows(find_k_core(spark.createDataFrame(ratings), 2, 2)) == reference_k_core(
        ratings, 2, 2
    )
    assert rows(find_k_core(spark.createDataFrame(ratings), 3, 2)) == []


def test_k_core_is_idempotent(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    core = find_k_core(ratings)
    assert (
        rows(find_k_core(filter_ratings_by_members(ratings, core))) == rows(core) != []
    )


def test_overlap_is_exact_when_audiences_fit_in_sketch(spark, odd_dir, either_size):
    overlaps = reference_jaccard_similarities(plain.table(odd_dir, "ratings"))
    expected = sorted(
        (*pair, overlap) for pair, overlap in overlaps.items() if overlap >= 0.2
    )
    assert expected and rows(graph.approx_audience_overlap(spark, odd_dir)) == expected


def test_large_audience_overlap_is_within_tolerance(spark):
    rng = random.Random(0)
    user_ranges = [
        (rng.randrange(20_000), rng.choice([900, 3000, 12_000])) for _ in range(40)
    ]
    pairs = [
        (user + start, n)
        for n, (start, size) in enumerate(user_ranges)
        for user in range(size)
    ]
    ratings = pd.DataFrame(pairs, columns=["userid", "movieid"])
    expected = reference_jaccard_similarities(ratings)
    estimates = find_overlapping_audiences(
        spark.createDataFrame(pa.table(ratings))
    ).collect()
    actual = {(a, b): overlap for a, b, overlap in estimates}
    similar_pairs = [pair for pair, overlap in expected.items() if overlap >= 0.25]
    assert (
        sum(pair in actual for pair in similar_pairs) >= 0.95 * len(similar_pairs) > 20
    )
    assert all(
        abs(overlap - expected[pair]) <= 0.07 for pair, overlap in actual.items()
    )


def test_cost_scales_with_corated_pairs_not_catalog_size(spark):
    # 100,000 movies in disjoint pairs, each pair rated only by the same five users.
    ratings = spark.range(500_000).selectExpr(
        "id div 2 AS userid", "id div 10 * 2 + id % 2 AS movieid", "5L AS counted"
    )
    pair_count = (
        partition_into_tiles(ratings)[0]
        .selectExpr("sum(size(left_movies) * size(right_movies))")
        .first()[0]
    )
    assert pair_count <= 4 * 250_000
    actual = (
        find_corated_neighbours(ratings)
        .groupBy(expr("movieid ^ neighbour_id"), "common")
        .count()
    )
    assert actual.collect() == [(1, 5, 100_000)]


def test_tile_replication_factor_is_independent_of_user_count(spark, monkeypatch):
    monkeypatch.setattr("reelrank.operators.audiences.PAIRS_PER_TILE", 400)

    def get_replication_factor(num_users):
        ratings = spark.range(num_users * 40).selectExpr(
            "id div 40 AS userid", "id % 40 AS movieid", f"{num_users}L AS counted"
        )
        total_copies = partition_into_tiles(ratings)[0].selectExpr(
            "sum(size(left_movies) + size(right_movies))"
        )
        return total_copies.first()[0] / (num_users * 40)

    assert get_replication_factor(100) == get_replication_factor(10) <= 3


@pytest.mark.parametrize("counters", [0, 2**22])
def test_tile_counts_accumulate_across_batches_steps_and_shards(
    spark, monkeypatch, counters
):
    monkeypatch.setattr("reelrank.kernels.overlap.COUNTERS", counters)
    monkeypatch.setattr("reelrank.kernels.overlap.PAIRS_PER_STEP", 50)
    monkeypatch.setattr("reelrank.operators.audiences.PAIRS_PER_TILE", 100)
    monkeypatch.setattr("reelrank.operators.audiences.PAIRS_PER_SHARE", 8000)
    rng = random.Random(0)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    movies_by_user = [
        sorted(rng.sample(range(20), rng.randint(1, 12))) for _ in range(60)
    ]
    pairs = [
        (user, movie) for user, movies in enumerate(movies_by_user) for movie in movies
    ]
    ratings = small_batch_session.createDataFrame(
        pd.DataFrame(pairs, columns=["userid", "movieid"])
    )
    actual = find_corated_neighbours(ratings, k=20).filter("movieid < neighbour_id")
    pair_counts = Counter(
        pair for movies in movies_by_user for pair in combinations(movies, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 5
    )
    assert rows(actual, "movieid", "neighbour_id", "common") == expected != []


@pytest.mark.parametrize(
    "query",
    [
        graph.rating_graph_components,
        graph.dense_rating_core,
        graph.approx_audience_overlap,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
