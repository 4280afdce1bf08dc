"""SimHash fingerprinting and blockwise Hamming distance comparison."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from reelrank.kernels.arrays import flatten_values, lengths, sizes_to_offsets, runs
from reelrank.kernels.forest import collapse

HASH_SEED = 42
PAIRS_PER_STEP = 2**19

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_BINS = np.arange(8) * 256


def fingerprints(texts: list[str], shingle_words: int) -> list[int]:
    return [_majority_bits(_hash_shingles(text, shingle_words)) for text in texts]


def _hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray) -> int:
    """Return the bits set in more than half of the hashes, counted using per-byte histograms."""
    bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BINS
    bit_counts = (
        np.bincount(bins.ravel(), minlength=8 * 256).reshape(8, 256) @ _BITS_OF_BYTE
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Match each row's `probing` and `stored` fingerprints and return a spanning forest."""
    edge_batches = (
        edges for batch in batches for edges in _find_near_pairs(batch, max_distance)
    )
    return collapse(edge_batches, PAIRS_PER_STEP)


def _find_near_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    probing = flatten_values(batch["probing"])
    stored = flatten_values(batch["stored"])
    rows = np.repeat(np.arange(len(batch)), lengths(batch["probing"]))
    sizes = lengths(batch["stored"])
    stored_offsets = sizes_to_offsets(sizes)[rows]
    pair_counts = sizes[rows]
    split_points = np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIRS_PER_STEP)) + 1
    for probes in np.split(np.arange(len(probing)), split_points):
        stored_indices, probe_indices = runs(
            stored_offsets[probes], pair_counts[probes]
        )
        left = probing[probes][probe_indices]
        right = stored[stored_indices]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield pa.record_batch({"node": left[is_match], "root": right[is_match]})
