import os
import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import array_shapes, arrays

from reelrank.llm import katz
from reelrank.llm.kernels import katz as kernel
from reelrank.llm.kernels import parcels
from reelrank.llm.kernels.katz import (
    COUNT_UNIT,
    RESERVED_MASS,
    compute_good_turing_discounts,
)
from reelrank.llm.kernels.parcels import distinct, pack_matrix, unpack_matrix
from reelrank.runtime import reusing_memory
from tests.compare import rows
from tests.llm.corpus import add_conflicting_columns, table

START, END = "start", "end"


def tokens_of(text):
    return [START, *(text or "").encode().lower().split(), END]


class ReferenceKatz:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, min_counts):
        self.order = len(min_counts)
        self.counts = Counter()
        self.after = defaultdict(set)
        for tokens in map(tokens_of, texts):
            for n in range(1, self.order + 1):
                self.counts.update(zip(*(tokens[offset:] for offset in range(n))))
        ngrams = {
            ngram: count for ngram, count in self.counts.items() if ngram != (START,)
        }
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in ngrams.items()
        )
        self.taken = [
            compute_good_turing_discounts([count_of_counts[n, c] for c in range(7)])
            for n in range(self.order + 1)
        ]
        for ngram, count in ngrams.items():
            if count >= min_counts[len(ngram) - 1]:
                self.after[ngram[:-1]].add(ngram[-1])
        self.counts[()] = sum(self.counts[word,] for word in self.after[()])
        self.backoff = cache(self.backoff)

    def backoff(self, context):
        remaining_mass = 1 - sum(
            self.probability(word, context) for word in self.after[context]
        )
        lower_order_mass = sum(
            self.probability(word, context[1:]) for word in self.after[context]
        )
        return remaining_mass / (1 - lower_order_mass) if context else remaining_mass

    def probability(self, word, context):
        if word not in self.after[context]:
            return self.backoff(context) * (
                self.probability(word, context[1:]) if context else 1
            )
        count = self.counts[*context, word]
        discount = self.taken[len(context) + 1][min(count, 6)] / COUNT_UNIT
        return (count - discount) / self.counts[context]

    def figures(self, text):
        tokens = tokens_of(text)
        total = self.counts[()] + 0.1 * (len(self.after[()]) + 1)
        counts = [self.counts[word,] for word in tokens[1:]]
        contexts = (
            tuple(tokens[max(0, n + 1 - self.order) : n]) for n in range(1, len(tokens))
        )
        score = sum(map(log10, map(self.probability, tokens[1:], contexts)))
        base_score = sum(log10((count + 0.1) / total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            pytest.approx(base_score),
            pytest.approx(score),
        )


def generate_zipf_text(rng, num_words):
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(num_words))


@settings(deadline=None, database=None)
@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2)))
def test_pack_matrix_and_distinct_round_trip(matrix):
    for original in (matrix, matrix[:, :0], np.sort(matrix)):
        assert np.array_equal(unpack_matrix(pack_matrix(original)), original)
    keys, inverse = distinct(matrix % 5)
    assert np.array_equal(keys, np.unique(matrix % 5, axis=1))
    assert np.array_equal(keys[:, inverse], matrix % 5)


@pytest.mark.parametrize("highest", [4, 2**20, 2**40])
def test_counts_and_looks_up_keys_of_any_bit_width(highest):
    keys = np.random.default_rng(0).integers(0, highest, (3, 20_000))
    expected, counts = np.unique(keys, axis=1, return_counts=True)
    assert all(map(np.array_equal, parcels.tally(keys), (expected, counts)))
    actual, inverse = distinct(keys)
    assert np.array_equal(actual, expected) and np.array_equal(actual[:, inverse], keys)
    subset_positions = parcels.positions(keys, expected[:, ::2])
    assert np.array_equal(subset_positions, np.where(inverse % 2, -1, inverse // 2))
    assert set(parcels.positions(keys, expected[:, :0])) == {-1}


def test_each_pass_packs_messages_only_for_its_shards():
    keys, _ = distinct(np.random.default_rng(0).integers(0, 1000, (2, 500)))
    batches = [
        parcels.send(keys, 2, 0, 7, shards) for shards in (range(3), range(3, 7))
    ]
    assert [batch["shard"].to_pylist() for batch in batches] == [
        [0, 1, 2],
        [3, 4, 5, 6],
    ]
    sent_keys = np.hstack([parcels.unpack_messages(batch) for batch in batches])
    assert sorted(sent_keys.T.tolist()) == keys.T.tolist()


def test_discounts_follow_good_turing():
    count_of_counts = [0, 1000, 300, 150, 90, 60, 45]
    discounts = np.array(compute_good_turing_discounts(count_of_counts)) / COUNT_UNIT
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.27) / (1 - 0.27), abs=1e-4)
    assert discounts[1:6] @ count_of_counts[1:6] == pytest.approx(
        count_of_counts[1], rel=1e-4
    )
    assert (
        compute_good_turing_discounts([0] * 7)[1:]
        == [round(RESERVED_MASS * COUNT_UNIT)] * 6
    )


@pytest.mark.parametrize("min_counts", [(1, 1, 2), (1, 1, 1, 1)])
def test_edge_case_scores_match_reference_and_probabilities_sum_to_one(
    spark, min_counts
):
    rng = random.Random(0)
    train_rows = [(n, generate_zipf_text(rng, rng.randrange(80))) for n in range(100)]
    train_rows += [(None, None), (7, ""), *[(8, "Same ÄB\x0bsame end")] * 9]
    eval_rows = [
        *train_rows[90:],
        *((n, generate_zipf_text(rng, 40)) for n in range(200, 220)),
    ]
    eval_rows += [(300, generate_zipf_text(rng, 20_000)), (301, "never seen same äb")]
    model = katz.fit(
        add_conflicting_columns(table(spark, train_rows), "block"),
        katz.KatzSettings(min_counts, 1000),
    )
    actual = rows(
        model.score(add_conflicting_columns(table(spark, eval_rows), "score"))
    )
    reference = ReferenceKatz([text for _, text in train_rows], min_counts)
    sorted_rows = sorted(eval_rows, key=lambda row: (row[0] is None, row[0]))
    assert actual == [
        (doc_id, *reference.figures(text)) for doc_id, text in sorted_rows
    ]
    for context in [(), (START,), (b"w1", b"w1"), (b"same", b"end"), (b"never", b"w2")]:
        words = [*reference.after[()], "unknown"]
        assert sum(
            reference.probability(word, context) for word in words
        ) == pytest.approx(1, abs=1e-9)


def test_model_fit_on_empty_corpus_returns_zero_scores(spark):
    model = katz.fit(table(spark, []))
    assert rows(model.score(table(spark, [(1, "a b"), (2, None)]))) == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]


def test_singleton_trigrams_are_not_pruned_by_default(spark):
    texts = ["a b c", "d b e", "d b e"]
    documents = table(spark, list(enumerate(texts)))
    unpruned = ReferenceKatz(texts, (1, 1, 1))
    pruned = ReferenceKatz(texts, (1, 1, 2))
    actual = rows(katz.fit(documents).score(documents))
    assert actual == [
        (doc_id, *unpruned.figures(text)) for doc_id, text in enumerate(texts)
    ]
    assert actual[0] != (0, *pruned.figures(texts[0]))


def test_scores_are_independent_of_pass_count(spark, monkeypatch):
    monkeypatch.setattr(katz, "TURNS", 3)
    rng = random.Random(1)
    texts = [generate_zipf_text(rng, 60) for _ in range(20)]
    documents = table(spark, list(enumerate(texts)))
    reference = ReferenceKatz(texts, (1, 1, 1))
    actual = rows(
        katz.fit(documents, katz.KatzSettings(block_tokens=300)).score(documents)
    )
    assert actual == [
        (doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_ngram_is_sorted_in_only_one_pass(monkeypatch):
    words = np.random.default_rng(0).integers(1, 50, (1, 1000))
    sort_sizes = []
    block = {
        "block": 0,
        "numbers": pack_matrix(np.arange(1, 51)[None]),
        "tokens": pack_matrix(words),
    }

    def collect_messages(shards):
        return next(
            kernel.send_ngrams(block, range(3, 4), 4, False, shards)
        ).to_pylist()

    def tally_spy(keys):
        sort_sizes.append(len(keys[0]))
        return parcels.tally(keys)

    single_pass_messages = collect_messages(None)
    monkeypatch.setattr(kernel, "tally", tally_spy)
    assert (
        collect_messages(range(2)) + collect_messages(range(2, 4))
        == single_pass_messages
    )
    assert sum(sort_sizes) == 998


def test_memory_reuse_applies_only_to_transformations_defined_in_context(spark):
    def build_trim_threshold_df():
        def read_trim_threshold(_):
            yield pa.record_batch(
                {"kept": [os.environ.get("MALLOC_TRIM_THRESHOLD_", "")]}
            )

        return spark.range(1, numPartitions=1).mapInArrow(
            read_trim_threshold, "kept string"
        )

    baseline = rows(build_trim_threshold_df())
    with reusing_memory(spark):
        scoped_df = build_trim_threshold_df()
    assert (
        rows(scoped_df) == [(str(2**28),)]
        and rows(build_trim_threshold_df()) == baseline
    )
