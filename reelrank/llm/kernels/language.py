"""Count and score word and character n-gram features for language identification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import runs
from reelrank.llm.kernels.text import Words, iter_text_chunks, letters, run_sums

UNDETERMINED = "und"
WHOLE_WORDS = 0


class FrequencyTable(NamedTuple):
    """A sparse (CSR) table: feature `i` occurs in `languages[offsets[i]:offsets[i + 1]]`.

    A gain is the feature's log frequency in a language minus that of an unseen feature.
    """

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


def count_features(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by `language`, `length` and `feature` from `language, text` rows."""
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = Words(texts, letters)
                word_codes, unique_positions = _deduplicate_words(words)
                word_counts = np.bincount(word_codes)
                for length in range(longest + 1):
                    features, word_indices = _extract_features(
                        words, unique_positions, length
                    )
                    feature_codes, unique_features = pd.factorize(features)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(unique_features)),
                            "length": np.full(len(unique_features), length, np.int32),
                            "feature": unique_features,
                            "count": np.bincount(
                                feature_codes, word_counts[word_indices]
                            ).astype(np.int64),
                        }
                    )


def identify(
    texts: list[str], languages: list[str], tables: list[FrequencyTable]
) -> list[tuple]:
    """Return each text's top language and its posterior. `tables` is indexed by n-gram length."""
    if not languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    words = Words(texts, letters)
    word_codes, unique_positions = _deduplicate_words(words)
    scores = np.zeros((len(unique_positions), len(languages)))
    unscored = np.arange(len(unique_positions))
    for length in [WHOLE_WORDS, *range(len(tables) - 1, 0, -1)]:
        features, word_indices = _extract_features(
            words, unique_positions[unscored], length
        )
        gains, known_counts = _sum_gains(
            tables[length], features, word_indices, (len(unscored), len(languages))
        )
        scores[unscored] = gains / np.maximum(known_counts, 1)[:, None]
        unscored = unscored[known_counts == 0]
    means = (
        run_sums(scores[word_codes], words.offsets)
        / np.maximum(words.counts, 1)[:, None]
    )
    posteriors = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
    return [
        (languages[best], posterior) if count else (UNDETERMINED, 0.0)
        for best, posterior, count in zip(
            means.argmax(axis=1), posteriors.tolist(), words.counts
        )
    ]


def _deduplicate_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's factorized code and the position of one occurrence per distinct word."""
    word_codes, unique_hashes = pd.factorize(words.hashes)
    unique_positions = np.empty(len(unique_hashes), np.int64)
    unique_positions[word_codes] = np.arange(len(word_codes))
    return word_codes, unique_positions


def _extract_features(
    words: Words, word_positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' hashed features and each feature's index into `word_positions`.

    N-grams of two or more characters include the spaces around a word.
    """
    if length == WHOLE_WORDS:
        return words.hashes[word_positions], np.arange(len(word_positions))
    padding = int(length > 1)
    starts = words.starts[word_positions] - padding
    ends = words.ends[word_positions] + padding
    ngram_starts, word_indices = runs(starts, np.maximum(ends - starts - length + 1, 0))
    return words.hash_characters(ngram_starts, ngram_starts + length), word_indices


def _sum_gains(
    table: FrequencyTable,
    features: np.ndarray,
    word_indices: np.ndarray,
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's total gain per language and its number of features found in `table`."""
    rows = table.features.get_indexer(features)
    rows, word_indices = rows[rows >= 0], word_indices[rows >= 0]
    entries, feature_indices = runs(
        table.offsets[rows], table.offsets[rows + 1] - table.offsets[rows]
    )
    flat_indices = word_indices[feature_indices] * shape[1] + table.languages[entries]
    gains = np.bincount(flat_indices, table.gains[entries], shape[0] * shape[1])
    return gains.reshape(shape), np.bincount(word_indices, minlength=shape[0])
