"""Assign vectors to the leaves of random-projection trees and compare those that share a leaf."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import as_matrix, lengths
from reelrank.kernels.forest import collapse
from reelrank.llm.kernels.text import mix_bits

# Size of the shared pool from which each tree node picks its splitting hyperplane.
NUM_DIRECTIONS = 512
VECTORS_PER_STEP = 2048
NO_CORE = -1


class RandomProjectionForest(NamedTuple):
    """Random-projection trees with spill (Dasgupta and Sinha, 2013; Liu et al., 2004).

    A vector goes to both children if its distance to the hyperplane is within `spill` times the
    typical gap between two vectors with similarity `min_cosine`. With the defaults, such a pair
    stays together in 95% of splits. Recall across trees is 99.99% at depth 8 and 98% at depth 20.
    """

    min_cosine: float = 0.93
    trees: int = 8
    leaf_size: int = 256
    spill: float = 1 / 3
    seed: int = 42

    @property
    def margin(self) -> float:
        return self.spill * (2 - 2 * self.min_cosine) ** 0.5

    def leaves(
        self, unit_vectors: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and leaf IDs, with one entry per leaf a vector reaches in any tree."""
        normals = np.random.default_rng(self.seed).standard_normal(
            (unit_vectors.shape[1], NUM_DIRECTIONS)
        )
        projections = unit_vectors @ normals
        rows = np.repeat(np.arange(len(unit_vectors)), self.trees)
        nodes = np.tile(np.arange(self.trees, 2 * self.trees), len(unit_vectors))
        for _ in range(depth):
            node_projections = projections[rows, mix_bits(nodes) % NUM_DIRECTIONS]
            left = node_projections <= self.margin
            right = node_projections > -self.margin
            rows = np.append(rows[left], rows[right])
            nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
        return rows, nodes


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = as_matrix(embeddings)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def drop_down(
    batches: Iterator[pa.RecordBatch], forest: RandomProjectionForest
) -> Iterator[pa.RecordBatch]:
    """Append a `leaves` column with the leaf IDs of each `embedding` at its group's `depth`."""
    for batch in batches:
        shapes = np.stack(
            [lengths(batch["embedding"]), batch["depth"].to_numpy()], axis=1
        )
        for shape in np.unique(shapes, axis=0):
            shape_batch = batch.filter((shapes == shape).all(axis=1))
            for start in range(0, len(shape_batch), VECTORS_PER_STEP):
                chunk = shape_batch[start : start + VECTORS_PER_STEP]
                rows, leaves = forest.leaves(
                    normalize_vectors(chunk["embedding"]), shape[1]
                )
                offsets = np.append(0, np.cumsum(np.bincount(rows))).astype(np.int32)
                leaf_lists = pa.ListArray.from_arrays(offsets, leaves[np.argsort(rows)])
                yield chunk.append_column("leaves", leaf_lists)


def compare_tile(tile: pa.Table, forest: RandomProjectionForest) -> pa.Table:
    """Return the match count (`links`) and component `root` of each matched `node` in a tile.

    A tile is one or two blocks of a leaf. A pair is counted only in its first shared leaf, and
    pairs within the same core are skipped, so summing over tiles never double-counts.
    """
    nodes, copies, cores, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "core", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    unit_vectors = normalize_vectors(tile["embedding"])
    rows, columns = np.nonzero(
        unit_vectors[left] @ unit_vectors[right].T >= forest.min_cosine
    )
    pairs = np.stack([left[rows], right[columns]])
    no_shared_core = (cores[pairs[0]] != cores[pairs[1]]) | (cores[pairs[0]] == NO_CORE)
    pairs = pairs[:, no_shared_core & ((pairs[0] < pairs[1]) | (low != high))]
    if pairs.size:
        depth = tile["depth"][0].as_py()
        leaf = tile["leaf"][0].as_py()
        pairs = pairs[
            :, ~_shares_earlier_leaf(pairs, unit_vectors, forest, depth, leaf)
        ]
    links = np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes)).astype(
        np.int64
    )
    roots = nodes.copy()
    for components in collapse(
        [pa.record_batch({"node": pairs[0], "root": pairs[1]})], 1
    ):
        roots[components["node"].to_numpy()] = nodes[components["root"].to_numpy()]
    return pa.table({"node": nodes, "links": links, "root": roots}).filter(links > 0)


def _shares_earlier_leaf(
    pairs: np.ndarray,
    unit_vectors: np.ndarray,
    forest: RandomProjectionForest,
    depth: int,
    leaf: int,
) -> np.ndarray:
    paired_rows, inverse = np.unique(pairs, return_inverse=True)
    rows, leaves = forest.leaves(unit_vectors[paired_rows], depth)
    earlier_leaves, columns = np.unique(leaves[leaves < leaf], return_inverse=True)
    membership = np.zeros((len(paired_rows), len(earlier_leaves)), bool)
    membership[rows[leaves < leaf], columns] = True
    membership = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
    return (membership @ membership.T)[tuple(inverse.reshape(pairs.shape))] > 0


def find_dense_centroids(
    unit_vectors: np.ndarray, min_cosine: float, min_size: int
) -> list[np.ndarray]:
    """Greedily find unit centroids of clusters of at least `min_size` vectors within `min_cosine`."""
    is_neighbour = unit_vectors @ unit_vectors.T >= min_cosine
    centroids = []
    while (
        in_cluster := is_neighbour[is_neighbour.sum(axis=1).argmax()].copy()
    ).sum() >= min_size:
        mean = unit_vectors[in_cluster].mean(axis=0)
        centroids.append(mean / np.linalg.norm(mean))
        is_neighbour[:, in_cluster] = False
    return centroids
