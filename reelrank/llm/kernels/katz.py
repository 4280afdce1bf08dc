"""Katz backoff computations on a single text block or table shard.

Table 0 maps word hashes to word IDs. Table n maps the word IDs of each n-gram to its count and,
below the highest order, to its backoff weight as a context.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import sizes_to_offsets
from reelrank.llm.kernels.parcels import (
    sum_by_key,
    unpack_messages,
    distinct,
    pack_matrix,
    build_messages,
    positions,
    unique_with_inverse,
    merge_responses,
    send,
    assign_shards,
    tally,
    unpack_matrix,
)
from reelrank.llm.kernels.text import iter_text_chunks, non_blank_hashes, run_sums

# Sentinel hashes for the start and end markers around each text. The start marker is only used as
# context. It has word ID 1, and all out-of-vocabulary words have ID 0.
START, END = 1, 0
# Good-Turing discounting applies up to this count. Higher counts get only a small fixed discount,
# so that unseen words have nonzero probability in every context.
MAX_DISCOUNTED_COUNT = 5
RESERVED_MASS = 0.05
# Fixed-point scale for discounted counts, which makes their sums exact and order-independent.
COUNT_UNIT = 2**16
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Tokenize about this many bytes at a time so that the data fits in the CPU cache.
BYTES_PER_STEP = 2**16


class Discounts(NamedTuple):
    """`taken[n, c]` is the discount for an n-gram with count `c`, in units of `1 / COUNT_UNIT`.

    `tokens` is the training token count, `words` is the vocabulary size, and `unknown` is the
    probability mass that unigram discounting reserves for out-of-vocabulary words.
    """

    taken: np.ndarray
    tokens: int
    words: int
    unknown: float

    def apply(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * COUNT_UNIT - self.taken[order].take(counts, mode="clip")


def compute_good_turing_discounts(histogram: list[int]) -> list[int]:
    """Compute one row of `Discounts.taken` from the counts of counts (Katz, 1987).

    `histogram[c]` is the number of n-grams seen `c` times. Falls back to `RESERVED_MASS` when the
    estimate is not a valid discount, as can happen with a tiny corpus.
    """
    discounts = [0.0] + [RESERVED_MASS] * (MAX_DISCOUNTED_COUNT + 1)
    correction = (
        (MAX_DISCOUNTED_COUNT + 1) * histogram[MAX_DISCOUNTED_COUNT + 1] / histogram[1]
        if histogram[1]
        else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if histogram[count] and correction < 1:
            good_turing_count = (count + 1) * histogram[count + 1] / histogram[count]
            discounted = (good_turing_count - count * correction) / (1 - correction)
            if 1 < discounted * COUNT_UNIT < count * COUNT_UNIT - 1:
                discounts[count] = count - discounted
    return [round(discount * COUNT_UNIT) for discount in discounts]


def cut_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize `doc_id, text` rows into blocks of about `size` tokens without splitting a text."""
    buffer, token_count = [], 0
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], BYTES_PER_STEP):
            hashes, offsets = non_blank_hashes(texts)
            marker_positions = np.repeat(offsets, 2)[1:-1]
            hashes = np.insert(
                hashes, marker_positions, np.tile([START, END], len(texts))
            )
            buffer.append(
                (batch["doc_id"][rows].to_pylist(), np.diff(offsets) + 2, hashes)
            )
            token_count += len(hashes)
            if token_count >= size:
                yield _build_block(*zip(*buffer))
                buffer, token_count = [], 0
    if buffer:
        yield _build_block(*zip(*buffer))


def _build_block(ids: tuple, lengths: tuple, hashes: tuple) -> pa.RecordBatch:
    """Build a dictionary-encoded block whose `tokens` are indices into its distinct `words`."""
    # By default the hash table is sized for all tokens, which is too large for the CPU cache.
    tokens, words = pd.factorize(
        np.concatenate(hashes), size_hint=sum(map(len, hashes)) // 8
    )
    return pa.record_batch(
        {
            "doc_ids": pa.array(
                [[doc_id for chunk in ids for doc_id in chunk]], pa.list_(pa.int64())
            ),
            "size": [len(tokens)],
            "lengths": [pack_matrix(np.concatenate(lengths)[None])],
            "words": [pack_matrix(np.vstack([words, np.bincount(tokens)]))],
            "tokens": [pack_matrix(tokens[None])],
        }
    )


def send_words(block: dict, shards: int, counted: bool) -> Iterator[pa.RecordBatch]:
    yield send(unpack_matrix(block["words"])[: 1 + counted], 0, block["block"], shards)


def number_words(messages: pa.Table, shards: int) -> pa.Table:
    """Build one vocabulary shard. Frequent words get small IDs, which compress better."""
    shard = messages["shard"][0].as_py()
    words, counts = sum_by_key(unpack_messages(messages), 0)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    word_ids = np.where(words == START, START, 2 + ranks * shards + shard)
    return _build_shard_table(0, shard, shards, np.vstack([words, word_ids]))


def encode(block: pa.Table, responses: pa.Table, shards: int) -> pa.Table:
    """Store a block's sorted, distinct word IDs in `numbers` and encode tokens as their indices."""
    words = unpack_matrix(block["words"][0].as_py())[:1]
    word_ids = np.where(
        words[0] == START, START, merge_responses(words, 0, responses, shards)[0]
    )
    word_ids, inverse = unique_with_inverse(word_ids)
    tokens = pack_matrix(
        inverse.astype(np.int32).take(unpack_matrix(block["tokens"][0].as_py()))
    )
    encoded = block.select(["block", "doc_ids", "lengths"]).append_column(
        "tokens", [[tokens]]
    )
    return encoded.append_column("numbers", [[pack_matrix(word_ids[None])]])


def _decode_tokens(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted word IDs, each token's index into them, and whether its text continues."""
    (word_ids,), (tokens,) = unpack_matrix(block["numbers"]), unpack_matrix(
        block["tokens"]
    ).astype(np.int32)
    return (
        word_ids,
        tokens,
        np.append(tokens[1:] != int(np.searchsorted(word_ids, START)), False),
    )


def send_ngrams(
    block: dict, orders: range, shards: int, counted: bool, only: range | None = None
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct n-gram once per block, regardless of its frequency.

    If `only` gives a range of shards, n-grams for other shards are filtered out before sorting.
    """
    word_ids, tokens, has_next = _decode_tokens(block)
    is_ngram_start, token_ids = np.ones(len(tokens), bool), word_ids.take(tokens)
    for order in range(1, orders.stop):
        if order in orders:
            should_send = is_ngram_start
            if only is not None:
                shard_ids = assign_shards(
                    [token_ids[n : n + len(is_ngram_start)] for n in range(order)],
                    shards,
                )
                should_send = (
                    is_ngram_start & (shard_ids >= only.start) & (shard_ids < only.stop)
                )
            starts = np.flatnonzero(should_send)
            keys, counts = tally([tokens[n:].take(starts) for n in range(order)])
            entries = np.empty((order + counted, len(counts)), np.int64)
            word_ids.take(keys, out=entries[:order], mode="clip")
            entries[order:] = counts
            yield send(entries, order, block["block"], shards, only)
        is_ngram_start = (is_ngram_start & has_next[order - 1 :])[:-1]


def add_counts(
    messages: pa.Table, shards: int, min_counts: tuple[int, ...]
) -> pa.Table:
    """Aggregate one shard's n-gram counts, with their `total` and counts of counts (`seen`)."""
    order = messages["order"][0].as_py()
    shard = messages["shard"][0].as_py()
    table = sum_by_key(unpack_messages(messages), order)
    counts = table[order][table[order - 1] != START]
    histogram = np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), minlength=MAX_DISCOUNTED_COUNT + 3
    )
    if min_counts[order - 1] > 1:
        table = table.compress(table[order] >= min_counts[order - 1], axis=1)
    shard_table = _build_shard_table(order, shard, shards, table)
    return shard_table.append_column("total", [[counts.sum()]]).append_column(
        "seen", [[histogram]]
    )


def _build_shard_table(
    order: int, shard: int, shards: int, entries: np.ndarray
) -> pa.Table:
    return pa.table(
        build_messages(order, shard, order * shards + shard, [pack_matrix(entries)])
    )


def send_suffixes(stored: dict, shards: int) -> Iterator[pa.RecordBatch]:
    """Request the count of each n-gram's suffix (the n-gram without its first word)."""
    order = stored["order"]
    suffixes, _ = tally(unpack_matrix(stored["data"])[1:order])
    yield send(suffixes, order - 1, stored["block"], shards)


def send_masses(
    stored: pa.Table, responses: pa.Table, shards: int, discounts: Discounts
) -> pa.Table:
    """Sum discounted n-gram and suffix counts by context and send them to the context's shard."""
    order = stored["order"][0].as_py()
    table = unpack_messages(stored)
    suffix_counts = _get_suffix_counts(table, order, responses, shards)
    masses = discounts.apply(order, table[order]), discounts.apply(
        order - 1, suffix_counts
    )
    contexts = sum_by_key([*table[: order - 1], *masses], order - 1)
    return pa.table(send(contexts, order - 1, stored["block"][0].as_py(), shards))


def add_backoffs(
    stored: pa.Table, messages: pa.Table, shards: int, tokens: int
) -> pa.Table:
    """Add backoff weights so that each context's next-word probabilities sum to one.

    `messages` holds the masses sent to this shard and the responses to its suffix lookups.
    """
    order = stored["order"][0].as_py()
    table = unpack_messages(stored)
    mass_messages = messages.filter(pc.equal(messages["order"], order))
    seen_mass, lower_seen_mass = mass_sums = np.zeros((2, table.shape[1]), np.int64)
    if len(mass_messages):
        contexts, masses = np.split(unpack_messages(mass_messages), [order])
        context_indices = positions(contexts, table[:order])
        for acc, values in zip(mass_sums, masses):
            np.add.at(acc, context_indices, values)
    lower_counts = (
        _get_suffix_counts(table, order, messages, shards) if order > 1 else tokens
    )
    total = table[order] * COUNT_UNIT
    lower_total = lower_counts * COUNT_UNIT
    weights = np.log10(
        (total - seen_mass) / total * (lower_total / (lower_total - lower_seen_mass))
    )
    entries = np.vstack([table, weights.astype(np.float32).view(np.uint32)])
    return stored.set_column(3, "data", [[pack_matrix(entries)]])


def _get_suffix_counts(
    table: np.ndarray, order: int, responses: pa.Table, shards: int
) -> np.ndarray:
    suffixes, inverse = distinct(table[1:order])
    return merge_responses(suffixes, order - 1, responses, shards)[0][inverse]


def evaluate(
    block: pa.Table, responses: pa.Table, shards: int, discounts: Discounts
) -> pa.Table:
    """Return each text's token count, known-token count, and unigram and Katz log probabilities."""
    (block,) = block.to_pylist()
    (lengths,) = unpack_matrix(block["lengths"])
    offsets = sizes_to_offsets(lengths)
    word_ids, tokens, has_next = _decode_tokens(block)
    keys = word_ids[None]
    ngram_indices = tokens
    is_ngram_end = np.ones(len(tokens), bool)
    counts, weights = merge_responses(keys, 1, responses, shards)
    smoothed_total = discounts.tokens + BASE_SMOOTHING * (discounts.words + 1)
    base_log_probs = np.log10((counts + BASE_SMOOTHING) / smoothed_total)
    log_probs = _discounted_log_prob(1, counts, discounts.tokens, discounts)
    scores = np.where(counts > 0, log_probs, np.log10(discounts.unknown)).take(tokens)
    is_known = np.minimum(counts, 1)
    metrics = {
        "n_known": is_known.take(tokens),
        "base_score": base_log_probs.take(tokens),
        "score": scores,
    }
    # Apply the Katz recursion bottom-up. `ngram_indices` identifies the n-gram ending at each token
    # where `is_ngram_end` is true.
    for order in range(2, len(discounts.taken)):
        ngram_indices = ngram_indices[has_next[is_ngram_end]]
        is_ngram_end = np.roll(is_ngram_end & has_next, 1)
        (contexts, last_words), ngram_indices = distinct(
            [ngram_indices, tokens[is_ngram_end]]
        )
        keys = np.vstack([keys.take(contexts, axis=1), word_ids.take(last_words)])
        totals = counts.take(contexts)
        backoffs = weights.astype(np.uint32).take(contexts)
        counts, weights = merge_responses(keys, order, responses, shards)
        log_probs = _discounted_log_prob(order, counts, totals, discounts)
        updates = np.where(counts > 0, log_probs, backoffs.view(np.float32))
        scores[is_ngram_end] = scores[is_ngram_end] * (counts == 0).take(
            ngram_indices
        ) + updates.take(ngram_indices)
    for values in metrics.values():
        values[offsets[:-1]] = 0
    return pa.table(
        {"doc_id": pa.array(block["doc_ids"], pa.int64()), "n_tokens": lengths - 1}
        | {name: run_sums(values, offsets) for name, values in metrics.items()}
    )


def _discounted_log_prob(
    order: int, counts: np.ndarray, totals: np.ndarray | int, discounts: Discounts
) -> np.ndarray:
    """Return log10(discounted count / context total). Not meaningful for unseen n-grams."""
    discounted = discounts.apply(order, np.maximum(counts, 1)) / COUNT_UNIT
    return np.log10(discounted / np.maximum(totals, 1))
