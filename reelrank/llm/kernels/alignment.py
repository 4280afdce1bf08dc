"""Template matching: find candidates by winnowing, then verify them with banded alignment."""

from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.kernels.arrays import sizes_to_offsets, runs
from reelrank.llm.kernels.text import RunHash, Words, letters_and_digits

GRAM_WORDS = 3
MAX_WINDOW_SIZE = 8
MAX_BAND_WIDTH = 16
# Only align regions with at least this fraction of a template's fingerprints on nearby diagonals.
MIN_CANDIDATE_FRACTION = 0.15
MATCH, MISMATCH, GAP = 2, -1, -1


class Pattern(NamedTuple):
    """A template represented as word hashes. All `required` words must match."""

    license: str
    words: list[int]
    required: list[bool]

    @property
    def band(self) -> int:
        return min(MAX_BAND_WIDTH, max(2, len(self.words) // 4))


class InvertedIndex:
    """Maps each fingerprint to the patterns containing it and its word offset in each."""

    def __init__(self, patterns: list[Pattern]):
        self.patterns = patterns
        postings = sorted(
            (fingerprint, pattern_id, position)
            for pattern_id, pattern in enumerate(patterns)
            for fingerprint, position in winnow(np.array(pattern.words))
        )
        fingerprints, self.owners, self.positions = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        unique_fingerprints, self.sizes = np.unique(fingerprints, return_counts=True)
        self.fingerprints, self.offsets = pd.Index(
            unique_fingerprints
        ), sizes_to_offsets(self.sizes)
        self.needed = (MIN_CANDIDATE_FRACTION * np.bincount(self.owners)).tolist()

    def candidates(self, words: Words) -> Iterator[tuple[int, Pattern, int, int]]:
        """Yield the text index, pattern, and min and max diagonal of each candidate hit cluster."""
        rows = self.fingerprints.get_indexer(_hash_ngrams(words.hashes))
        hit_positions = np.flatnonzero(rows >= 0)
        postings, hits = runs(
            self.offsets[rows[hit_positions]], self.sizes[rows[hit_positions]]
        )
        text_indices = words.text_of_word[hit_positions[hits]]
        pattern_ids = self.owners[postings]
        diagonals = hit_positions[hits] - self.positions[postings]
        sorted_hits = sorted(
            zip(text_indices.tolist(), pattern_ids.tolist(), diagonals.tolist())
        )
        start = 0
        while start < len(sorted_hits):
            text_index, pattern_id, low = sorted_hits[start]
            stop = bisect(
                sorted_hits,
                (text_index, pattern_id, low + self.patterns[pattern_id].band),
                start,
            )
            if stop - start >= self.needed[pattern_id]:
                yield text_index, self.patterns[pattern_id], low, sorted_hits[stop - 1][
                    2
                ]
            start = stop


def _hash_ngrams(hashes: np.ndarray) -> np.ndarray:
    starts = np.arange(len(hashes) - GRAM_WORDS + 1)
    return RunHash(hashes)(starts, starts + GRAM_WORDS)


def winnow(hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the minimum n-gram hash of each window and its position (Schleimer et al., 2003).

    The window size scales with the template, so a one-line notice keeps all of its n-grams.
    """
    ngram_hashes = _hash_ngrams(hashes)
    windows = sliding_window_view(
        ngram_hashes, min(MAX_WINDOW_SIZE, max(1, len(ngram_hashes) // 8))
    )
    min_positions = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return zip(ngram_hashes[min_positions].tolist(), min_positions.tolist())


def align(pattern: Pattern, text: list[int], low: int, high: int) -> tuple[int, ...]:
    """Find the best local alignment on diagonals `low` to `high` (Smith and Waterman, 1981).

    Returns the score, the number of required words matched, the total number of words matched,
    and the start and stop offsets in `text`.
    """
    empty = (0, 0, 0, 0, 0)
    best = empty
    previous_row = [empty] * (high - low + 2)
    for row, (word, is_required) in enumerate(zip(pattern.words, pattern.required)):
        current_row = [empty] * len(previous_row)
        left = empty
        for column in range(max(0, row + low), min(len(text), row + high + 1)):
            band_index = column - row - low
            score, required_matched, matched, start, stop = previous_row[band_index]
            if text[column] == word:
                start = start if matched else column
                cell = (
                    score + MATCH,
                    required_matched + is_required,
                    matched + 1,
                    start,
                    column + 1,
                )
                best = max(best, cell)
            else:
                cell = (score + MISMATCH, required_matched, matched, start, stop)
            gap_source = max(left, previous_row[band_index + 1])
            current_row[band_index] = left = max(
                cell, (gap_source[0] + GAP, *gap_source[1:]), empty
            )
        previous_row = current_row
    return best


def find_license_matches(
    texts: list[str], index: InvertedIndex, min_coverage: float
) -> list[list[tuple]]:
    """Return each text's matches by position, as (license, coverage, matched words, start, end)."""
    words = Words(texts, letters_and_digits)
    matches_by_text: list[list[tuple]] = [[] for _ in texts]
    for text_index, pattern, low, high in index.candidates(words):
        low = low - pattern.band
        high = high + pattern.band
        offset = max(low, int(words.offsets[text_index]))
        region = words.hashes[
            offset : min(high + len(pattern.words), words.offsets[text_index + 1])
        ]
        region = region.tolist()
        if all(
            word in region
            for word, is_required in zip(pattern.words, pattern.required)
            if is_required
        ):
            score, required_matched, matched, start, stop = align(
                pattern, region, low - offset, high - offset
            )
            coverage = matched / len(pattern.words)
            if coverage >= min_coverage and required_matched == sum(pattern.required):
                span = words.characters(text_index, offset + start, offset + stop)
                matches_by_text[text_index].append(
                    (-score, -coverage, pattern.license, matched, span)
                )
    return [_select_non_overlapping(matches) for matches in matches_by_text]


def _select_non_overlapping(matches: list[tuple]) -> list[tuple]:
    boundaries: list[int] = []
    selected = []
    for _, neg_coverage, license_name, matched, (start, end) in sorted(matches):
        insert_at = bisect(boundaries, start)
        if insert_at % 2 == 0 and insert_at == bisect(boundaries, end):
            boundaries[insert_at:insert_at] = start, end
            selected.append((license_name, -neg_coverage, matched, start, end))
    return sorted(selected, key=lambda match: match[3])
