"""Vectorized word tokenization and rolling hashes over character or word ranges."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import sizes_to_offsets, runs

# Process texts in chunks of about this size so that working memory scales with the longest text.
CHUNK_BYTES = 2**19
SPACE = ord(" ")

_ROW_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15

Alphabet = Callable[[np.ndarray], np.ndarray]


def iter_text_chunks(
    column: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield row slices and their whole texts. Nulls become empty; invalid UTF-8 becomes U+FFFD."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_BYTES
    )
    chunk_starts = np.flatnonzero(
        np.diff(cumulative_bytes // size, prepend=-1)
    ).tolist()
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(column)]):
        raw = column[start:stop].cast(pa.large_binary()).fill_null(b"").to_pylist()
        yield slice(start, stop), [text.decode(errors="replace") for text in raw]


def non_blank(codes: np.ndarray) -> np.ndarray:
    """Map ASCII whitespace to spaces and lowercase only A to Z."""
    lowered = np.where((codes >= ord("A")) & (codes <= ord("Z")), codes + 32, codes)
    return np.where((codes >= 9) & (codes <= 13), SPACE, lowered)


def letters(codes: np.ndarray) -> np.ndarray:
    """Lowercase Unicode letters and map all other characters to spaces."""
    return np.where(np.strings.isalpha(codes.view("U1")), _to_lowercase(codes), SPACE)


def letters_and_digits(codes: np.ndarray) -> np.ndarray:
    """Lowercase Unicode alphanumerics and map all other characters to spaces."""
    return np.where(np.strings.isalnum(codes.view("U1")), _to_lowercase(codes), SPACE)


def _to_lowercase(codes: np.ndarray) -> np.ndarray:
    lowered = codes.copy()
    is_upper = np.strings.isupper(codes.view("U1"))
    lowered[is_upper] = [ord(chr(code).lower()[0]) for code in codes[is_upper].tolist()]
    return lowered


class Words:
    """A tokenized batch of texts, concatenated with a newline before and after each text.

    `alphabet` normalizes code points and maps word separators to spaces. Word `i` covers the
    characters `starts[i]:ends[i]`. Text `t` starts at character `origins[t]` and contains the
    words `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: list[str], alphabet: Alphabet):
        self.raw = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.codes = alphabet(np.arange(self.raw.max() + 1, dtype=np.uint32)).take(
            self.raw
        )
        is_space = self.codes == SPACE
        bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = bounds[0::2]
        self.ends = bounds[1::2]
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hash_characters(self) -> "RunHash":
        return RunHash(self.codes)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_characters(self.starts, self.ends)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def characters(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        """Return the character range of the words `start:stop`, relative to their text."""
        origin = self.origins[text_idx]
        return int(self.starts[start] - origin), int(self.ends[stop - 1] - origin)


def non_blank_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each `non_blank` word and each text's offset into those hashes.

    Reading eight bytes at a time makes this faster than `Words`, but the hashes are different.
    """
    encoded = [text.encode() for text in texts]
    translation_table = non_blank(np.arange(256)).astype(np.uint8).tobytes()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_space = np.frombuffer(data, np.uint8) == SPACE
    bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = bounds[0::2] + 1
    sizes = bounds[1::2] - bounds[0::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix_bits(uint64_view[offsets] & masks.take(remaining_bytes, mode="clip"))

    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) // 8
    block_indices, word_indices = runs(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_blocks(
        starts[long_words][word_indices] + 8 * block_indices,
        sizes[long_words][word_indices] - 8 * block_indices,
    )
    hashes[long_words] += run_sums(
        mix_bits(tail_hashes + block_indices), sizes_to_offsets(tail_counts)
    )
    origins = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
    return mix_bits(mix_bits(hashes) + sizes), np.searchsorted(starts, origins)


class RunHash:
    """Position-independent 64-bit polynomial hashes of contiguous ranges of `values`."""

    def __init__(self, values: np.ndarray):
        self._powers = _powers(len(values) + 1)
        self._sums = np.empty_like(self._powers)
        self._sums[0] = 0
        np.multiply(
            values, self._powers[:-1], self._sums[1:], dtype=np.uint64, casting="unsafe"
        )
        np.cumsum(self._sums, out=self._sums)
        self._shift_back = np.uint64(pow(_HASH_BASE, -len(self._powers), 2**64))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        shifted = (self._sums[stops] - self._sums[starts]) * self._powers[::-1][starts]
        return mix_bits(shifted * self._shift_back + (stops - starts).view(np.uint64))


def _powers(count: int) -> np.ndarray:
    """Compute powers 1 through `count` of the hash base as an outer product of two short series."""
    low = np.cumprod(np.full(min(count, 8192), _HASH_BASE, np.uint64))
    high = low[-1] ** np.arange(-(-count // len(low)), dtype=np.uint64)
    return np.outer(high, low).ravel()[:count]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function using the SplitMix64 multipliers."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits ^ bits >> 31).view(np.int64)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row range `offsets[i]:offsets[i + 1]` of `values`. Empty ranges sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums
