"""Sparse co-occurrence counting: the number of users shared by movie pairs from two blocks."""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import flatten_values, lengths, sizes_to_offsets, runs

PAIRS_PER_STEP = 2**16
# Tiles with at most this many possible pairs are counted in a dense array.
COUNTERS = 2**22


class Pairs(NamedTuple):
    """Sorted, distinct movie pairs. Row 0 holds the left movie and row 1 the right movie."""

    movies: np.ndarray
    counted: np.ndarray
    common: np.ndarray


Selection = Callable[[Pairs], np.ndarray]


def count_tile_cooccurrences(
    batches: Iterator[pa.RecordBatch], min_count: int, pair_filter: Selection
) -> Iterator[pa.RecordBatch]:
    """Count the users in a tile who have both movies, for each movie pair.

    The first row is a header listing the movies in both blocks; each remaining row is one user.
    If the tile contains all of its users, the counts are final, so only pairs that reach
    `min_count` and pass `pair_filter` are emitted.
    """
    first_batch = next(batches)
    left_block, right_block = (
        _parse_movie_counts(first_batch[f"{side}_sizes"][0].values)
        for side in ("left", "right")
    )
    user_batches = chain([first_batch[1:]], batches)
    chunks = (
        codes
        for batch in user_batches
        for codes in _encode_pairs(batch, left_block[:, 0], right_block[:, 0])
    )
    codes, counts = _count_pair_codes(chunks, len(left_block) * len(right_block))
    is_complete = first_batch["shares"][0].as_py() == 1
    if is_complete:
        codes, counts = codes[counts >= min_count], counts[counts >= min_count]
    endpoints = np.stack(
        [left_block[codes // len(right_block)], right_block[codes % len(right_block)]]
    )
    if first_batch["left_block"][0] == first_batch["right_block"][0]:
        upper_triangle = endpoints[0, :, 0] < endpoints[1, :, 0]
        endpoints = endpoints[:, upper_triangle]
        counts = counts[upper_triangle]
    pairs = Pairs(endpoints[:, :, 0], endpoints[:, :, 1], counts)
    selected = pair_filter(pairs) if is_complete else slice(None)
    yield pa.record_batch(
        [*pairs.movies[:, selected], counts[selected]],
        ["movieid", "other_id", "common"],
    )


def _parse_movie_counts(sizes: pa.StructArray) -> np.ndarray:
    """Return one (movie id, user count) row per movie in a block, in ascending id order."""
    return np.stack([column.to_numpy() for column in sizes.flatten()], axis=1)


def _encode_pairs(
    users: pa.RecordBatch, left_ids: np.ndarray, right_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Encode each user's (left, right) movie pairs as integers, in chunks of bounded size."""
    left_codes = np.searchsorted(left_ids, flatten_values(users["left_movies"])) * len(
        right_ids
    )
    right_codes = np.searchsorted(right_ids, flatten_values(users["right_movies"]))
    left_lengths = lengths(users["left_movies"])
    right_lengths = lengths(users["right_movies"])
    starts = np.repeat(sizes_to_offsets(right_lengths)[:-1], left_lengths)
    sizes = np.repeat(right_lengths, left_lengths)
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // PAIRS_PER_STEP)) + 1
    )
    for left_chunk, chunk_starts, chunk_sizes in zip(
        *(np.split(array, split_points) for array in (left_codes, starts, sizes))
    ):
        right_indices, left_indices = runs(chunk_starts, chunk_sizes)
        yield left_chunk[left_indices] + right_codes[right_indices]


def _count_pair_codes(
    chunks: Iterator[np.ndarray], num_possible_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pair codes in ascending order, and their counts."""
    if num_possible_pairs <= COUNTERS:
        counts = np.zeros(num_possible_pairs, np.int64)
        for chunk in chunks:
            np.add.at(counts, chunk, 1)
        return np.flatnonzero(counts), counts[counts > 0]
    codes = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    buffer = []
    num_buffered = 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered > len(codes):
            (codes, counts), buffer, num_buffered = (
                _merge_counts(codes, counts, buffer),
                [],
                0,
            )
    return _merge_counts(codes, counts, buffer)


def _merge_counts(
    codes: np.ndarray, counts: np.ndarray, chunks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    merged, totals = np.unique(np.concatenate([codes, *chunks]), return_counts=True)
    totals[np.searchsorted(merged, codes)] += counts - 1
    return merged, totals


def nearest_by_cosine(pairs: Pairs, k: int, decimals: int) -> np.ndarray:
    """Return a mask of pairs that rank in the top `k` by cosine similarity for either movie."""
    cosines = pairs.common / np.sqrt(pairs.counted.prod(axis=0, dtype=np.float64))
    by_similarity = np.argsort(-np.rint(cosines * 10.0**decimals), kind="stable")
    is_top_k = np.zeros(len(cosines), bool)
    for movies in pairs.movies:
        order = by_similarity[np.argsort(movies[by_similarity], kind="stable")]
        ranks = np.arange(len(order)) - np.searchsorted(movies[order], movies[order])
        is_top_k[order[ranks < k]] = True
    return is_top_k


def possible_overlaps(pairs: Pairs, min_overlap: float) -> np.ndarray:
    """Return a mask of pairs that share at least `min_overlap` of the smaller sketch.

    This is a necessary condition for a strong overlap.
    """
    return pairs.common >= np.floor(min_overlap * pairs.counted.min(axis=0))
