import math

import numpy as np

from reelrank.llm import embeddings
from reelrank.llm.embeddings import RandomProjectionForest, find_near_duplicate_vectors
from tests.compare import rows
from tests.llm.corpus import add_conflicting_columns, find_connected_components, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_matches_brute_force_with_dense_clusters_tiling_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_SIZE", 40)
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.normal(size=(60, 24)))[
        np.append([0] * 200, rng.integers(0, 60, 300))
    ]
    noise_scale = np.append(
        rng.choice([0, 0.05, 0.3], 200, p=[0.1, 0.6, 0.3]), [0.27] * 300
    )
    vectors = (
        centroids + noise_scale[:, None] * normalize_vectors(rng.normal(size=(500, 24)))
    ).astype(np.float32)
    labels = (np.arange(500) % 5 == 0).astype(int)
    input_df = table(spark, list(zip(range(500), vectors, labels)), EMBEDDING_SCHEMA)
    actual = rows(
        find_near_duplicate_vectors(input_df, RandomProjectionForest(leaf_size=30))
    )

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    component_ids = find_connected_components(
        list(range(500)), lambda left, right: adjacency[left, right]
    )
    assert actual == [
        (n, adjacency[n].sum() - 1, component_ids[n], n == component_ids[n])
        for n in range(500)
    ]


def test_pairs_at_the_threshold_share_a_leaf_even_in_deep_trees():
    rng = np.random.default_rng(0)
    forest = RandomProjectionForest()
    left = normalize_vectors(rng.normal(size=(500, 64)))
    noise = rng.normal(size=(500, 64))
    orthogonal = normalize_vectors(
        noise - left * np.sum(noise * left, axis=1, keepdims=True)
    )
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * orthogonal
    left_leaves, right_leaves = (
        set(zip(*forest.leaves(vectors, depth=20))) for vectors in (left, right)
    )
    assert len({row for row, _ in left_leaves & right_leaves}) >= 0.95 * 500


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    input_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in input_rows]
    input_rows += [
        (30, [1, 1], 1),
        (30, [1, 1], 1),
        (31, [3e38, 3e38], 1),
        (None, [1e-40, 1e-40], 1),
    ]
    actual = rows(
        find_near_duplicate_vectors(
            add_conflicting_columns(
                table(spark, input_rows, EMBEDDING_SCHEMA), "kept", "vector"
            )
        )
    )
    assert actual == [
        *singletons,
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]


def test_leaf_batching_and_salted_joins_do_not_change_result(
    spark, monkeypatch, request
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)).tolist() + [[0.0, 1.0], [-0.0, 1.0]] * 75
    input_df = table(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)], EMBEDDING_SCHEMA
    )
    forest = RandomProjectionForest(trees=3, leaf_size=30)
    baseline = rows(find_near_duplicate_vectors(input_df, forest))
    assert baseline[300:] == [(n, 149, 300, n == 300) for n in range(300, 450)]

    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(embeddings, "LEAVES_PER_TURN", 1000)
    assert rows(find_near_duplicate_vectors(input_df, forest)) == baseline
