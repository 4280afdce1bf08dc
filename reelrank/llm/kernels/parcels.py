"""Integer tables that are hash-partitioned by key and shuffled as compressed messages.

A message is a Spark row: `order, shard, block, data`. `data` is a matrix with one column per
entry, whose first `num_key_rows(order)` rows form the key. Storing one Spark row per entry would
take several times the space of the source text.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from reelrank.kernels.arrays import sizes_to_offsets

# Hash keys in chunks of this size so that they stay in the CPU cache.
KEYS_PER_STEP = 2**14

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Per key row after the first: any codes replaced by their ranks to free bits, and its bit width.
_EncodingSteps = list[tuple[np.ndarray | None, int]]


def num_key_rows(order: int) -> int:
    return max(order, 1)


def pack_matrix(matrix: np.ndarray) -> bytes:
    return pack_runs(matrix, [matrix.shape[1]])[0]


def unpack_matrix(data: bytes) -> np.ndarray:
    return unpack_runs([data])[0]


def pack_runs(matrix: Sequence[np.ndarray], sizes: Sequence[int]) -> list[bytes]:
    """Compress runs of columns, splitting rows into byte planes and delta-encoding sorted rows."""
    offsets = sizes_to_offsets(sizes)
    starts = offsets[offsets < offsets[-1]]
    header, planes = [len(matrix)], []
    for row in map(np.ascontiguousarray, matrix):
        is_decreasing = np.append(False, row[1:] < row[:-1])
        is_decreasing[starts] = False
        values, is_sorted = row, not is_decreasing.any()
        if is_sorted:
            values = np.empty_like(row)
            np.subtract(row[1:], row[:-1], out=values[1:])
            values[starts] = row[starts]
        width = max(1, (_max_bit_length(values) + 7) // 8)
        header.append(2 * width + is_sorted)
        planes += [
            values.view(np.uint8)[byte :: row.itemsize].copy().data
            for byte in range(width)
        ]
    # Byte values are skewed but sequences rarely repeat, so keep the match search minimal.
    params = zstandard.ZstdCompressionParameters(
        compression_level=1, hash_log=6, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=params)
    packed = []
    for start, stop in pairwise(offsets.tolist()):
        stream = compressor.compressobj((stop - start) * len(planes))
        chunks = [bytes(header)]
        for plane in planes:
            chunks.append(stream.compress(plane[start:stop]))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        packed.append(b"".join([*chunks, stream.flush()]))
    return packed


def unpack_runs(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress matrices of equal height; return their concatenation and their column counts."""
    num_rows = packed[0][0]
    decompressor = zstandard.ZstdDecompressor()
    widths, is_sorted = np.divmod([list(data[1 : 1 + num_rows]) for data in packed], 2)
    frames = [memoryview(data)[1 + num_rows :] for data in packed]
    sizes = np.array(
        [zstandard.frame_content_size(frame) for frame in frames]
    ) // widths.sum(axis=1)
    matrix = np.zeros((num_rows, sizes.sum()), np.int64)
    runs = (
        matrix[:, start:stop]
        for start, stop in pairwise(sizes_to_offsets(sizes).tolist())
    )
    for run, frame, *layout in zip(runs, frames, widths.tolist(), is_sorted.tolist()):
        raw = np.frombuffer(decompressor.decompress(frame), np.uint8)
        planes = iter(raw.reshape(sum(layout[0]), run.shape[1]))
        for row, width, is_delta_encoded in zip(run, *layout):
            row_bytes = row.view(np.uint8)
            for byte in range(width):
                row_bytes[byte::8] = next(planes)
            if is_delta_encoded:
                row.cumsum(out=row)
    return matrix, sizes


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices that reconstruct the input."""
    sorted_values, sort_idx = _sort_with_indices(values)
    is_first = _is_first_occurrence(sorted_values)
    dense_ranks = np.empty(len(values), np.int32)
    dense_ranks[sort_idx] = np.cumsum(is_first, dtype=np.int32)
    return sorted_values.compress(is_first), np.subtract(dense_ranks, 1, dtype=np.int64)


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray | slice]:
    """Return the values in ascending order and their original indices."""
    index_bits = len(values).bit_length()
    if (values[1:] >= values[:-1]).all():
        sort_idx, sorted_values = slice(None), values
    elif _max_bit_length(values) + index_bits > 64:
        sort_idx = np.argsort(values)
        sorted_values = values.take(sort_idx)
    else:
        # Sorting with the indices packed into the low bits is several times faster than `argsort`.
        sorted_values = values << index_bits
        sort_idx = np.arange(len(values))
        sorted_values |= sort_idx
        packed = sorted_values.view(np.uint64)
        packed.sort()
        np.bitwise_and(sorted_values, 2**index_bits - 1, out=sort_idx)
        packed >>= index_bits
    return sorted_values, sort_idx


def distinct(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of `keys` and the inverse indices."""
    codes, steps = _encode_keys(keys, 64 - len(keys[0]).bit_length())
    codes, inverse = unique_with_inverse(codes)
    return _decode_keys(codes, steps), inverse


def tally(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of `keys` and their counts."""
    codes, steps = _encode_keys(keys, 63)
    if 2 ** _max_bit_length(codes) <= 2 * len(codes):
        counts = np.bincount(codes)
        unique_codes = np.flatnonzero(counts > 0)
        return _decode_keys(unique_codes, steps), counts.take(unique_codes)
    codes.sort()
    group_starts = np.flatnonzero(_is_first_occurrence(codes))
    return _decode_keys(codes.take(group_starts), steps), np.diff(
        group_starts, append=len(codes)
    )


def _encode_keys(
    keys: Sequence[np.ndarray], max_bits: int
) -> tuple[np.ndarray, _EncodingSteps]:
    """Encode each column as an order-preserving integer, within `max_bits` bits where possible."""
    codes, steps = keys[0].astype(np.int64), []
    for row in keys[1:]:
        dictionary, bits = None, _max_bit_length(row)
        if _max_bit_length(codes) + bits > max_bits:
            dictionary, codes = unique_with_inverse(codes)
        codes <<= bits
        codes |= row
        steps.append((dictionary, bits))
    return codes, steps


def _decode_keys(codes: np.ndarray, steps: _EncodingSteps) -> np.ndarray:
    keys = np.empty((len(steps) + 1, len(codes)), np.int64)
    for row, (dictionary, bits) in zip(keys[::-1], reversed(steps)):
        np.bitwise_and(codes, 2**bits - 1, out=row)
        codes = codes >> bits if dictionary is None else dictionary.take(codes >> bits)
    keys[0] = codes
    return keys


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.view(f"u{values.itemsize}").max(initial=0)).bit_length()


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(2 ** _max_bit_length(values) - 1))


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def sum_by_key(entries: Sequence[np.ndarray], order: int) -> np.ndarray:
    """Group the entries by key and sum their values."""
    keys = entries[: num_key_rows(order)]
    codes, steps = _encode_keys(keys, 64 - len(keys[0]).bit_length())
    codes, sort_idx = _sort_with_indices(codes)
    group_ends = np.flatnonzero(np.roll(_is_first_occurrence(codes), -1))
    totals = np.empty((len(entries), len(group_ends)), np.int64)
    totals[: len(keys)] = _decode_keys(codes.take(group_ends), steps)
    for total, values in zip(totals[len(keys) :], entries[len(keys) :]):
        prefix_sums = np.cumsum(values[sort_idx]).take(group_ends)
        total[:1] = prefix_sums[:1]
        np.subtract(prefix_sums[1:], prefix_sums[:-1], out=total[1:])
    return totals


def build_messages(
    order: int, shards: int | np.ndarray, block: int, data: list[bytes]
) -> pa.RecordBatch:
    """Build a message from `block` per payload. `shards` is one shard ID, or one per payload."""
    return pa.record_batch(
        {
            "order": np.full(len(data), order, np.int32),
            "shard": np.full(len(data), shards, np.int32),
            "block": np.full(len(data), block, np.int64),
            "data": pa.array(data, pa.binary()),
        }
    )


def unpack_messages(messages: pa.Table) -> np.ndarray:
    """Decompress one or more messages and concatenate their entries column-wise."""
    return unpack_runs(messages["data"].to_pylist())[0]


def send(
    entries: np.ndarray, order: int, block: int, shards: int, only: range | None = None
) -> pa.RecordBatch:
    """Partition the entries of `block` into a message per non-empty shard (in `only`, if given)."""
    only = range(shards) if only is None else only
    sort_idx, sizes = _partition_by_shard(entries[: num_key_rows(order)], shards)
    start, stop = sizes_to_offsets(sizes)[[only.start, only.stop]]
    shard_ids = only.start + np.flatnonzero(sizes[only.start : only.stop])
    data = pack_runs(
        [_downcast_ints(row).take(sort_idx[start:stop]) for row in entries],
        sizes[shard_ids],
    )
    return build_messages(order, shard_ids, block, data)


def answer(stored: pa.Table, requests: pa.Table) -> pa.Table:
    """Look up each request's keys in one shard and return their values, or zeros if missing."""
    if not len(requests):
        return requests
    query_keys, sizes = unpack_runs(requests["data"].to_pylist())
    keys, values = np.split(unpack_messages(stored), [len(query_keys)])
    match_idx = positions(query_keys, keys)
    responses = [np.pad(_downcast_ints(row), (0, 1)).take(match_idx) for row in values]
    return requests.set_column(
        3, "data", pa.array(pack_runs(responses, sizes), pa.binary())
    )


def merge_responses(
    keys: np.ndarray, order: int, responses: pa.Table, shards: int
) -> np.ndarray:
    """Merge the shards' `responses` into two value rows aligned with the requested `keys`."""
    order_responses = responses.filter(pc.equal(responses["order"], order)).sort_by(
        "shard"
    )
    values = np.zeros((2, keys.shape[1]), np.int64)
    if len(order_responses):
        sort_idx, sizes = _partition_by_shard(keys, shards)
        key_idx = sort_idx[
            np.repeat(
                np.isin(np.arange(shards), order_responses["shard"].to_numpy()), sizes
            )
        ]
        for row, response_row in zip(values, unpack_messages(order_responses)):
            row[key_idx] = response_row
    return values


def positions(query_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each `query_keys` column in the distinct `keys`, or -1 if missing.

    A table indexed by the low hash bits resolves most keys. Only misses need a fallback search,
    over the keys that were evicted by collisions.
    """
    if not keys.shape[1]:
        return np.full(query_keys.shape[1], -1)
    query_hashes = _hash_keys(query_keys)
    key_hashes = _hash_keys(keys)
    slots = np.zeros(2 << len(key_hashes).bit_length(), np.int32)
    slot_idx = key_hashes & len(slots) - 1
    key_idx = np.arange(len(key_hashes), dtype=np.int32)
    slots[slot_idx] = key_idx
    evicted = np.flatnonzero(slots.take(slot_idx) != key_idx)
    match_idx = slots.take(query_hashes & len(slots) - 1).astype(np.int64)
    misses = np.flatnonzero(key_hashes.take(match_idx) != query_hashes)
    fallback_idx = pc.index_in(
        query_hashes.take(misses), pa.array(key_hashes.take(evicted))
    ).fill_null(-1)
    match_idx[misses] = np.append(evicted, -1).take(fallback_idx.to_numpy())
    return match_idx


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(keys.shape[1], np.uint64)
    for start in range(0, len(hashes), KEYS_PER_STEP):
        chunk = hashes[start : start + KEYS_PER_STEP]
        for row in keys[:, start : start + KEYS_PER_STEP]:
            chunk += row.view(np.uint64)
            chunk *= _HASH_MULTIPLIER
            chunk ^= chunk >> 32
    return hashes.view(np.int64)


def _partition_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys by shard, and the key count per shard."""
    shard_ids = assign_shards(keys, shards)
    return np.argsort(shard_ids, kind="stable"), np.bincount(
        shard_ids, minlength=shards
    )


def assign_shards(keys: Sequence[np.ndarray], shards: int) -> np.ndarray:
    """Assign each column of `keys` to a shard using the high bits of a multiplicative hash."""
    shard_ids = np.empty(len(keys[0]), np.min_scalar_type(shards))
    for start in range(0, len(shard_ids), KEYS_PER_STEP):
        first, *rest = (
            row[start : start + KEYS_PER_STEP].view(np.uint64) for row in keys
        )
        hashes = first * _HASH_MULTIPLIER
        for row in rest:
            hashes ^= row
            hashes *= _HASH_MULTIPLIER
        hashes >>= 32
        hashes *= shards
        shard_ids[start : start + KEYS_PER_STEP] = hashes >> 32
    return shard_ids
