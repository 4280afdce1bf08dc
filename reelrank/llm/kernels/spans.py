"""Hash sentence spans and word windows, and remove character ranges from text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.kernels.arrays import lengths, runs
from reelrank.llm.kernels.text import SPACE, RunHash, Words, iter_text_chunks, non_blank

# Sentence and clause terminators, and the closing quotes and brackets that may follow them.
SENTENCE_TERMINATORS = [ord(mark) for mark in ".!?…。！？؟।"]
CLAUSE_MARKS = [ord(mark) for mark in ",;:|，；：、"]
CLOSING_PUNCTUATION = [ord(mark) for mark in "\"')]”’»」』）】》"]
# Punctuation that ends a word even without a following space.
FULLWIDTH_PUNCTUATION = [ord(mark) for mark in "。！？，；：、"]
# Scripts written without spaces: (first code point, last code point, average characters per word).
UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0FFF, 4),  # Thai, Lao, Tibetan
    (0x1000, 0x109F, 4),  # Myanmar
    (0x1780, 0x17FF, 4),  # Khmer
    (0x3040, 0x30FF, 1),  # Kana
    (0x3400, 0x9FFF, 1),  # Han
    (0xF900, 0xFAFF, 1),  # Han, compatibility forms
    (0xFF66, 0xFF9F, 1),  # Kana, half width
    (0x20000, 0x3FFFF, 1),  # Han, extensions
]
# Sentences adjacent to two copies of a passage may share this many words by chance.
MAX_FRAGMENT_WORDS = 3


class SpanRule(NamedTuple):
    """Length thresholds that determine when consecutive sentences form a span.

    A span needs at least `sentences` sentences and `min_words` words, which excludes short stock
    phrases. With `enough_words` words, it qualifies regardless of sentence count. A single sentence
    longer than that is split into clauses, each of which is treated as a sentence.

    Unpunctuated text longer than `longest_clause` words, such as a transcript, is split into chunks
    of at most `piece_words` words, also treated as sentences. Chunk boundaries depend only on
    nearby words, so with the defaults any such duplicate passage contains a duplicate span.

    Every window of `passage_words` words is also a span, regardless of sentence boundaries. If it
    extends at most `MAX_FRAGMENT_WORDS` words into a sentence, those words are kept on removal.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    longest_clause: int = 50
    piece_words: int = 8
    passage_words: int = 51


class _SpanWords(Words):
    """Words split on whitespace, after full-width punctuation, and within unspaced scripts."""

    def __init__(self, texts: list[str]):
        super().__init__(texts, non_blank)
        positions = np.flatnonzero(self.raw >= UNSPACED_SCRIPT_RANGES[0][0])
        codes = self.raw[positions]
        punctuation_ends = positions[np.isin(codes, FULLWIDTH_PUNCTUATION)] + 1
        while (
            is_closing := np.isin(self.raw[punctuation_ends], CLOSING_PUNCTUATION)
        ).any():
            punctuation_ends += is_closing
        splits = [
            punctuation_ends[
                ~np.isin(self.raw[punctuation_ends], FULLWIDTH_PUNCTUATION)
            ]
        ]
        for low, high, chars_per_word in UNSPACED_SCRIPT_RANGES:
            splits.append(
                positions[
                    (codes >= low) & (codes <= high) & (codes % chars_per_word == 0)
                ]
            )
        splits = np.unique(np.concatenate(splits))
        splits = splits[
            (self.codes[splits - 1] != SPACE) & (self.codes[splits] != SPACE)
        ]
        if len(splits):
            self.starts, self.ends = np.union1d(self.starts, splits), np.union1d(
                self.ends, splits
            )
            self.offsets = np.searchsorted(self.starts, self.origins)
            self.counts = np.diff(self.offsets)


def hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Map `document, text` rows to `span` hashes with their `document` and character range."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = _SpanWords(texts)
            starts, stops = _find_shortest_spans(words, rule)
            locations = _get_span_locations(
                words, batch["document"][rows], starts, stops
            )
            yield pa.record_batch(
                {"span": RunHash(words.hashes)(starts, stops)} | locations
            )


def hash_stretches(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Like `hash_spans`, but hash each stretch of consecutive windows that share an `anchor`.

    The anchor is the window's minimizer: its smallest half-window hash (Roberts et al., 2004).
    Identical windows therefore have the same anchor, and no stretch contains duplicate windows.
    """
    window_size = rule.passage_words
    ngram_size = (rule.passage_words + 1) // 2
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = _SpanWords(texts)
            window_starts, _ = runs(
                words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
            )
            if not len(window_starts):
                continue
            hash_range = RunHash(words.hashes)
            ngram_starts = np.arange(len(words.hashes) - ngram_size + 1)
            ngram_hashes = hash_range(ngram_starts, ngram_starts + ngram_size)
            anchors = _sliding_argmin(ngram_hashes, window_size - ngram_size + 1)[
                window_starts
            ]
            bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
            starts = window_starts[bounds[:-1]]
            stops = window_starts[bounds[1:] - 1] + window_size
            yield pa.record_batch(
                {
                    "span": hash_range(starts, stops),
                    **_get_span_locations(
                        words,
                        batch["document"][rows],
                        *_trim_to_sentence_bounds(words, starts, stops),
                    ),
                    "anchor": ngram_hashes[anchors[bounds[:-1]]],
                    "word": (starts - words.offsets[words.text_of_word[starts]]).astype(
                        np.int32
                    ),
                    "windows": np.diff(bounds).astype(np.int32),
                }
            )


def hash_windows(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Like `hash_spans`, but hash each window in `stretches` (start `word`, `windows` count)."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words, stretches = _SpanWords(texts), batch["stretches"][rows]
            word_offsets, window_counts = (
                field.to_numpy() for field in stretches.flatten().flatten()
            )
            starts, _ = runs(
                np.repeat(words.offsets[:-1], lengths(stretches)) + word_offsets,
                window_counts,
            )
            stops = starts + rule.passage_words
            locations = _get_span_locations(
                words,
                batch["document"][rows],
                *_trim_to_sentence_bounds(words, starts, stops),
            )
            yield pa.record_batch(
                {"span": RunHash(words.hashes)(starts, stops)} | locations
            )


def _get_span_locations(
    words: Words, documents: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> dict:
    text_indices = words.text_of_word[starts]
    return {
        "document": documents.take(text_indices),
        "start": (words.starts[starts] - words.origins[text_indices]).astype(np.int32),
        "end": (words.ends[stops - 1] - words.origins[text_indices]).astype(np.int32),
    }


def _trim_to_sentence_bounds(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Trim word ranges to nearby sentence boundaries, except at the start or end of a text."""
    bounds = np.flatnonzero(_detect_punctuation(words)[1])
    max_trim = np.minimum(MAX_FRAGMENT_WORDS, (stops - starts - 1) // 2)
    trimmed_starts = np.maximum(
        starts, bounds[np.searchsorted(bounds, starts + max_trim, "right") - 1]
    )
    trimmed_stops = np.minimum(stops, bounds[np.searchsorted(bounds, stops - max_trim)])
    return np.where(
        np.isin([starts, stops], words.offsets),
        [starts, stops],
        [trimmed_starts, trimmed_stops],
    )


def _detect_punctuation(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's trailing mark and a sentence/line start mask with an end sentinel."""
    last_positions = words.ends - 1
    marks = words.raw[
        last_positions - np.isin(words.raw[last_positions], CLOSING_PUNCTUATION)
    ]
    is_boundary = np.append(True, np.isin(marks, SENTENCE_TERMINATORS))
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.raw == ord("\n")))
    ] = True
    return marks, is_boundary


def _find_sentence_bounds(words: Words, rule: SpanRule) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    marks, is_boundary = _detect_punctuation(words)
    sizes = np.diff(np.flatnonzero(is_boundary))
    is_boundary[1:] |= np.repeat(sizes > rule.enough_words, sizes) & np.isin(
        marks, CLAUSE_MARKS
    )
    clause_bounds = np.flatnonzero(is_boundary)
    for clause_idx in np.flatnonzero(
        np.diff(clause_bounds) > max(rule.longest_clause, rule.piece_words)
    ):
        start, stop = clause_bounds[clause_idx : clause_idx + 2]
        is_boundary[
            start + _sliding_argmin(words.hashes[start:stop], rule.piece_words)
        ] = True
    return np.flatnonzero(is_boundary)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    windows = sliding_window_view(hashes, width)
    return np.arange(len(windows)) + windows.argmin(axis=1)


def _find_shortest_spans(words: Words, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of the shortest spans starting and ending at each sentence.

    Together, these cover every sentence of any longer span.
    """
    bounds = _find_sentence_bounds(words, rule)
    indices = np.arange(len(bounds))
    word_thresholds = rule.min_words, rule.enough_words
    min_stops, max_stops = (
        np.searchsorted(bounds, bounds + count) for count in word_thresholds
    )
    max_starts, min_starts = (
        np.searchsorted(bounds, bounds - count, "right") - 1
        for count in word_thresholds
    )
    forward_stops = np.minimum(
        np.maximum(min_stops, indices + rule.sentences), max_stops
    )
    backward_starts = np.maximum(
        np.minimum(max_starts, indices - rule.sentences), min_starts
    )
    forward_mask = forward_stops < len(bounds)
    backward_mask = (backward_starts >= 0) & (
        forward_stops[np.maximum(backward_starts, 0)] != indices
    )
    starts = bounds[np.append(indices[forward_mask], backward_starts[backward_mask])]
    stops = bounds[np.append(forward_stops[forward_mask], indices[backward_mask])]
    within_one_text = words.text_of_word[starts] == words.text_of_word[stops - 1]
    return starts[within_one_text], stops[within_one_text]


def cut_ranges(texts: list[str], ranges: list[list[dict] | None]) -> list[tuple]:
    """Remove each text's sorted ranges; return `(text, merged_ranges)`, or `(None, [])` if none."""
    return [
        _remove_ranges(text, text_ranges) if text_ranges else (None, [])
        for text, text_ranges in zip(texts, ranges)
    ]


def _remove_ranges(text: str, ranges: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """Merge and remove ranges, keeping the whitespace from whichever side has more newlines."""
    merged: list[tuple[int, int]] = []
    for start, end in map(dict.values, ranges):
        if merged and not text[merged[-1][1] : start].strip():
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    bounds = [0, *(bound for pair in merged for bound in pair), len(text)]
    pieces = [text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
    output_parts, separator = [], ""
    for piece in filter(str.strip, pieces):
        prev_end, content, trailing_space = piece.partition(piece.strip())
        output_parts += [
            max(
                separator, prev_end, key=lambda space: (space.count("\n"), bool(space))
            ),
            content,
        ]
        separator = trailing_space
    return "".join(output_parts[1:]), merged
