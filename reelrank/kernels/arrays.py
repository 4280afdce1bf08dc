"""Conversions between Arrow list columns and NumPy arrays, and ragged array indexing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_values(lists: ListColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lengths(lists: ListColumn) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)


def as_matrix(vectors: ListColumn) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = flatten_values(vectors).astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segments into their element indices and the segment id of each element."""
    segment_ids = np.repeat(np.arange(len(starts)), sizes)
    return (
        np.arange(len(segment_ids))
        + (starts - sizes_to_offsets(sizes)[:-1])[segment_ids],
        segment_ids,
    )
