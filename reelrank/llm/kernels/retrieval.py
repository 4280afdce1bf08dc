"""TF-IDF passage vectors, latent-space cosine retrieval, and candidate verification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from reelrank.kernels.arrays import (
    as_lists,
    flatten_values,
    lengths,
    sizes_to_offsets,
    runs,
)
from reelrank.llm.kernels.text import (
    Words,
    iter_text_chunks,
    letters_and_digits,
    run_sums,
)

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
# Maximum length of a paraphrase relative to its excerpt.
MAX_SPAN_RATIO = 1.5
PASSAGES_PER_STEP = 512
ROWS_PER_SUM = 1024
# Terms in more than this fraction of a block's passages are cheaper to multiply as dense columns.
DENSE_FRACTION = 0.05
# Each task aggregates co-occurrences for this many of the most frequent terms, in at most 64 MB.
PAIRED_TERMS = 4096
TERMS_PER_STRIP = 128
# Term IDs start at 1. This sentinel marks padding and words outside the benchmark vocabulary.
NO_TERM = 0

# Each row is either a weighted block from `extract_passage_terms` or a co-occurrence strip.
COOCCURRENCE_SCHEMA = pa.schema(
    {
        "terms": pa.binary(),
        "sizes": pa.binary(),
        "weight": pa.float64(),
        "first": pa.int32(),
        "stop": pa.int32(),
        "sums": pa.binary(),
    }
)


class Excerpt(NamedTuple):
    """A benchmark item (or a chunk of a long one) and its answer, both encoded as term IDs.

    `item` uniquely identifies the item regardless of `item_id`. `context` adds surrounding terms.
    """

    item_id: int | None
    terms: list[int]
    answer: list[int]
    item: int
    context: list[int]


class CoverageThresholds(NamedTuple):
    """Minimum fraction of an excerpt a text must match in order, without and with the answer."""

    min_coverage: float
    min_coverage_with_answer: float


class LatentIndex(NamedTuple):
    """Search index: `projection` maps terms to latent space; `targets` are unit excerpt vectors.

    A passage is a candidate if its cosine similarity to an excerpt meets that excerpt's threshold.
    """

    vocabulary: pd.Index
    idf: np.ndarray
    excerpts: list[Excerpt]
    projection: np.ndarray
    targets: np.ndarray
    thresholds: np.ndarray


class PassageBlock(NamedTuple):
    """Sparse rows of the passage matrix: flattened `terms`, plus per-row sizes and weights."""

    terms: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray | float


class CooccurrenceStrip(NamedTuple):
    """Rows of the weighted, lower-triangular co-occurrence matrix of the most frequent terms.

    Rows start at index `first`. The diagonal is halved because the transpose is also applied.
    """

    first: int
    sums: np.ndarray


class Passages:
    """Passages with 50% overlap from a batch of texts, each stored as a row of distinct `terms`."""

    def __init__(self, texts: list[str], vocabulary: pd.Index):
        self.words = words = Words(texts, letters_and_digits)
        self.sequence = (vocabulary.get_indexer(words.hashes) + 1).astype(np.int32)
        passage_counts = np.maximum((words.counts - 1) // STRIDE, words.counts > 0)
        passage_indices, self.owners = runs(
            np.zeros_like(passage_counts), passage_counts
        )
        self.firsts = words.offsets[self.owners] + passage_indices * STRIDE
        positions = self.firsts[:, None] + np.arange(PASSAGE_WORDS)
        in_bounds = positions < words.offsets[self.owners + 1, None]
        self.terms = self.sequence.take(positions, mode="clip") * in_bounds
        self.strangers = (in_bounds & (self.terms == NO_TERM)).sum(axis=1)
        self.terms.sort(axis=1)
        self.terms[:, 1:][self.terms[:, 1:] == self.terms[:, :-1]] = NO_TERM


def extract_passage_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pd.Index
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text chunk with its passages' distinct `terms` and their `sizes`."""
    term_dtype = np.min_scalar_type(len(vocabulary))
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            terms = Passages(texts, vocabulary).terms
            flat_terms = terms[terms > 0].astype(term_dtype)
            sizes = np.uint8(np.count_nonzero(terms, axis=1))
            yield pa.record_batch(
                {"terms": [flat_terms.tobytes()], "sizes": [sizes.tobytes()]}
            )


def read_passage_blocks(
    batches: Iterator[pa.RecordBatch], terms: int
) -> Iterator[PassageBlock]:
    """Deserialize `extract_passage_terms` rows with a `weight`. `terms` is the vocabulary size."""
    for batch in batches:
        for packed_terms, packed_sizes, weight in zip(
            batch["terms"], batch["sizes"], batch["weight"]
        ):
            term_ids = np.frombuffer(
                packed_terms.as_buffer(), np.min_scalar_type(terms)
            )
            counts = np.frombuffer(packed_sizes.as_buffer(), np.uint8).astype(np.int64)
            yield PassageBlock(term_ids, counts, weight.as_py())


def row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[PassageBlock]:
    """Build passage blocks from rows that each contain a `terms` list and a `weight`."""
    for batch in batches:
        yield PassageBlock(
            flatten_values(batch["terms"]),
            lengths(batch["terms"]),
            batch["weight"].to_numpy(),
        )


def count_passages(
    batches: Iterator[pa.RecordBatch], terms: int
) -> Iterator[pa.RecordBatch]:
    """Count the task's passages containing each `term`. The `NO_TERM` row holds the total."""
    counts = np.zeros(terms + 1, np.int64)
    for block in read_passage_blocks(batches, terms):
        counts += np.bincount(block.terms, minlength=len(counts))
        counts[NO_TERM] += len(block.sizes)
    yield pa.record_batch(
        {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}
    )


def sum_pairs(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate passages with only frequent terms into co-occurrence strips; pass others through.

    The strips make the same contribution to AᵀA but do not grow with the number of passages.
    """
    num_frequent = min(len(idf), PAIRED_TERMS)
    term_ranks = np.argsort(_argsort_by_frequency(idf))
    row_offsets = sizes_to_offsets(np.arange(num_frequent) + 1)
    cooccurrences = np.zeros(row_offsets[-1])
    for block in read_passage_blocks(batches, len(idf) - 1):
        ranks = term_ranks.take(block.terms)
        offsets = sizes_to_offsets(block.sizes)
        has_rare_term = run_sums(ranks // num_frequent, offsets) > 0
        sizes = np.where(has_rare_term, 0, block.sizes)
        weights = _normalize_weights(block, idf)
        for size in np.unique(sizes[sizes > 0]):
            same_size_rows, (tril_rows, tril_cols) = np.flatnonzero(
                sizes == size
            ), np.tril_indices(size)
            sorted_ranks = np.sort(
                ranks.take(offsets[same_size_rows, None] + np.arange(size))
            ).T.copy()
            flat_indices = row_offsets.take(sorted_ranks).take(tril_rows, axis=0)
            flat_indices += sorted_ranks.take(tril_cols, axis=0)
            np.add.at(
                cooccurrences,
                flat_indices.ravel(),
                np.tile(weights[same_size_rows], len(flat_indices)),
            )
        if has_rare_term.any():
            terms = block.terms[has_rare_term.repeat(block.sizes)]
            sizes = np.uint8(block.sizes[has_rare_term])
            yield _build_cooccurrence_row(
                terms=terms.tobytes(), sizes=sizes.tobytes(), weight=block.weights
            )
    for start in range(0, num_frequent, TERMS_PER_STRIP):
        stop = min(start + TERMS_PER_STRIP, num_frequent)
        sums = np.zeros((stop - start, stop), np.float32)
        sums[np.tri(*sums.shape, start, bool)] = cooccurrences[
            row_offsets[start] : row_offsets[stop]
        ]
        sums[np.arange(stop - start), np.arange(start, stop)] /= 2
        if sums.any():
            yield _build_cooccurrence_row(first=start, stop=stop, sums=sums.tobytes())


def _build_cooccurrence_row(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], COOCCURRENCE_SCHEMA)


def paired_blocks(
    batches: Iterator[pa.RecordBatch], terms: int
) -> Iterator[PassageBlock | CooccurrenceStrip]:
    """Deserialize `sum_pairs` rows into blocks and strips. `terms` is the vocabulary size."""
    for batch in batches:
        yield from read_passage_blocks([batch.filter(batch["sums"].is_null())], terms)
        for start, stop, sums in zip(batch["first"], batch["stop"], batch["sums"]):
            if sums.is_valid:
                flat_sums = np.frombuffer(sums.as_buffer(), np.float32)
                yield CooccurrenceStrip(
                    start.as_py(), flat_sums.reshape(-1, stop.as_py())
                )


def _argsort_by_frequency(idf: np.ndarray) -> np.ndarray:
    return np.argsort(idf, kind="stable")


def _normalize_weights(block: PassageBlock, idf: np.ndarray) -> np.ndarray:
    """Divide each row's weight by its squared L2 norm."""
    squared_norms = run_sums((idf**2).take(block.terms), sizes_to_offsets(block.sizes))
    return block.weights / np.maximum(squared_norms, 1e-30)


def gram_product(
    blocks: Iterator[PassageBlock | CooccurrenceStrip],
    idf: np.ndarray,
    basis: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute a task's partial AᵀA @ `basis`. A has one weighted unit TF-IDF row per passage."""
    partial_product = np.zeros_like(basis)
    weighted_basis = (basis * idf[:, None]).astype(np.float32, order="C")
    by_frequency = _argsort_by_frequency(idf)
    for block in blocks:
        if isinstance(block, CooccurrenceStrip):
            columns = by_frequency[: block.sums.shape[1]]
            rows = columns[block.first :]
            partial_product[rows] += block.sums @ weighted_basis[columns]
            partial_product[columns] += block.sums.T @ weighted_basis[rows]
        else:
            _accumulate_row_products(
                block._replace(weights=_normalize_weights(block, idf)),
                weighted_basis,
                partial_product,
            )
    nonzero_terms = np.flatnonzero(partial_product.any(axis=1))
    yield pa.record_batch(
        {
            "term": nonzero_terms,
            "share": as_lists(
                partial_product[nonzero_terms] * idf[nonzero_terms, None]
            ),
        }
    )


def _accumulate_row_products(
    block: PassageBlock, vectors: np.ndarray, share: np.ndarray
) -> None:
    """Add each row's weighted sum of term `vectors` to `share` at each of its terms, in place."""
    common_terms, dense, terms, row_indices = _split_terms(block.terms, block.sizes)
    projections = _sum_selected_rows(
        vectors, terms, np.bincount(row_indices, minlength=len(block.sizes))
    )
    projections += dense @ vectors[common_terms]
    projections *= np.float32(block.weights)[:, None]
    share[common_terms] += dense.T @ projections
    by_term = np.argsort(terms.astype(np.min_scalar_type(len(vectors))), kind="stable")
    counts = np.bincount(terms)
    share[np.flatnonzero(counts)] += _sum_selected_rows(
        projections, row_indices[by_term], counts[counts > 0]
    )


def _split_terms(terms: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the common terms and their indicator matrix, then the rare terms and their rows."""
    is_common = np.bincount(terms) > DENSE_FRACTION * len(sizes)
    common_terms = np.flatnonzero(is_common)
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    # Map rare terms to an extra last column, which is dropped on return.
    columns = np.where(is_common, np.cumsum(is_common) - 1, len(common_terms)).take(
        terms
    )
    dense = np.zeros((len(sizes), len(common_terms) + 1), np.float32)
    dense.ravel()[row_indices * dense.shape[1] + columns] = 1
    rare_indices = np.flatnonzero(columns == len(common_terms))
    return (
        common_terms,
        dense[:, :-1],
        terms.take(rare_indices),
        row_indices.take(rare_indices),
    )


def _sum_selected_rows(
    table: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the `table` rows for each group of `row_indices`, batching groups of equal size."""
    sums = np.zeros((len(sizes), table.shape[1]), table.dtype)
    offsets = sizes_to_offsets(sizes)
    for size in np.unique(sizes[sizes > 0]):
        groups = np.flatnonzero(sizes == size)
        batch_size = max(1, ROWS_PER_SUM // size)
        for start in range(0, len(groups), batch_size):
            batch = groups[start : start + batch_size]
            sums[batch] = table.take(
                row_indices[offsets[batch] + np.arange(size)[:, None]], axis=0
            ).sum(0)
    return sums


def search(
    texts: list[str], index: LatentIndex, thresholds: CoverageThresholds
) -> list[list[tuple]]:
    """Return each text's verified matches as `(item_id, coverage, has_answer, start, end)`."""
    passages = Passages(texts, index.vocabulary)
    matches_by_text: list[dict[int, tuple]] = [{} for _ in texts]
    for passage_idx, excerpt_idx in _find_candidates(passages, index):
        text_idx = passages.owners[passage_idx]
        excerpt = index.excerpts[excerpt_idx]
        margin = (
            int(MAX_SPAN_RATIO * len(excerpt.terms))
            + PASSAGE_WORDS
            + len(excerpt.answer)
        )
        start = max(
            passages.firsts[passage_idx] - margin, passages.words.offsets[text_idx]
        )
        stop = min(
            passages.firsts[passage_idx] + margin + STRIDE,
            passages.words.offsets[text_idx + 1],
        )
        if match := _find_best_shifted_match(
            excerpt, passages.sequence[start:stop], index.idf, thresholds
        ):
            span = passages.words.characters(
                text_idx, start + match[2], start + match[3]
            )
            match = (*match[:2], *span)
            matches_by_text[text_idx][excerpt_idx] = max(
                match, matches_by_text[text_idx].get(excerpt_idx, match)
            )
    return [
        _merge_overlapping_matches(matches, index.excerpts)
        for matches in matches_by_text
    ]


def _find_best_shifted_match(
    excerpt: Excerpt,
    region: np.ndarray,
    idf: np.ndarray,
    thresholds: CoverageThresholds,
) -> tuple | None:
    """Return the best `verify_candidate` match over all excerpt-sized windows of the context."""
    size = len(excerpt.terms)
    context = excerpt.context
    if len(context) > size and longest_common_subsequence(context, region.tolist())[
        0
    ] / size < min(thresholds):
        return None
    shifted_excerpts = (
        excerpt._replace(terms=context[i : i + size])
        for i in range(len(context) - size + 1)
    )
    return max(
        filter(
            None,
            (
                verify_candidate(shifted, region, idf, thresholds)
                for shifted in shifted_excerpts
            ),
        ),
        default=None,
    )


def _merge_overlapping_matches(
    matches: dict[int, tuple], excerpts: list[Excerpt]
) -> list[tuple]:
    """Merge overlapping excerpt matches that belong to the same benchmark item."""
    merged: list[tuple] = []
    prev_item = None
    for excerpt_idx in sorted(matches, key=lambda i: (excerpts[i].item, matches[i][2])):
        excerpt, (coverage, has_answer, start, end) = (
            excerpts[excerpt_idx],
            matches[excerpt_idx],
        )
        if excerpt.item == prev_item and start < merged[-1][-1]:
            _, prev_coverage, prev_has_answer, start, prev_end = merged.pop()
            coverage = max(coverage, prev_coverage)
            has_answer = has_answer or prev_has_answer
            end = max(end, prev_end)
        merged.append((excerpt.item_id, coverage, has_answer, start, end))
        prev_item = excerpt.item
    return merged


def _find_candidates(
    passages: Passages, index: LatentIndex
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs by cosine similarity of full passage vectors to low-rank excerpts.

    Words not captured by the latent space thus still lower the score (Berry et al., 1999).
    """
    squared_idf = index.idf**2
    norms = np.sqrt(
        squared_idf[passages.terms].sum(axis=1)
        + passages.strangers * squared_idf.mean()
    )
    term_mask = passages.terms > NO_TERM
    latent = _sum_selected_rows(
        index.projection, passages.terms[term_mask], term_mask.sum(axis=1)
    )
    # Targets are unit vectors, so passages with too small a latent norm cannot match any of them.
    upper_bounds = np.sqrt(np.einsum("ij,ij->i", latent, latent)) * 1.001
    eligible_passages = np.flatnonzero(upper_bounds >= norms * index.thresholds.min())
    for start in range(0, len(eligible_passages), PASSAGES_PER_STEP):
        batch = eligible_passages[start : start + PASSAGES_PER_STEP]
        projections = latent[batch] / np.float32(norms[batch, None])
        hits = np.flatnonzero(projections @ index.targets >= index.thresholds)
        rows, excerpt_indices = np.divmod(hits, len(index.excerpts))
        yield from zip(batch[rows].tolist(), excerpt_indices.tolist())


def verify_candidate(
    excerpt: Excerpt,
    region: np.ndarray,
    idf: np.ndarray,
    thresholds: CoverageThresholds,
) -> tuple | None:
    """Verify the window of `region` with the highest IDF-weighted overlap with the excerpt.

    Return `(coverage, has_answer, start_word, stop_word)`, or None if coverage is too low.
    """
    width = min(len(region), int(MAX_SPAN_RATIO * len(excerpt.terms)))
    overlap_weights = np.where(np.isin(region, excerpt.terms), idf[region], 0)
    start = int(np.convolve(overlap_weights, np.ones(width), "valid").argmax())
    window = region[start : start + width].tolist()
    lcs_length, stop = longest_common_subsequence(excerpt.terms, window)
    coverage = lcs_length / len(excerpt.terms)
    if coverage < min(thresholds):
        return None
    margin = PASSAGE_WORDS + len(excerpt.answer)
    nearby_terms = region[max(0, start - margin) : start + stop + margin].tolist()
    has_answer = _contains_phrase(nearby_terms, excerpt.answer)
    if coverage < thresholds.min_coverage and not has_answer:
        return None
    _, span_length = longest_common_subsequence(
        excerpt.terms[::-1], window[:stop][::-1]
    )
    return coverage, has_answer, start + stop - span_length, start + stop


def longest_common_subsequence(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the LCS length and the length of the shortest prefix of `text` that achieves it.

    Bit-parallel: one integer stores a DP table row, one bit per pattern term (Hyyrö, 2004).
    """
    position_masks: dict[int, int] = {}
    for position, term in enumerate(pattern):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    length = prefix_length = 0
    for position, term in enumerate(text, 1):
        if matched := row & position_masks.get(term, 0):
            row = (row + matched) | (row - matched)
            if row > full_mask:
                length, prefix_length = length + 1, position
                row &= full_mask
    return length, prefix_length


def _contains_phrase(text: list[int], phrase: list[int]) -> bool:
    starts = (start for start, term in enumerate(text) if [term] == phrase[:1])
    return any(text[start : start + len(phrase)] == phrase for start in starts)
