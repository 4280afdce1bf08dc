"""Score documents with an n-gram language model using Katz (1987) backoff.

Counts use Good-Turing discounting. The probability mass discounted from a context is redistributed
to words unseen in that context, in proportion to their lower-order probability.

Nothing has to fit on one machine, including the vocabulary. Documents are split into blocks, and
tables are sharded by the hash of the full n-gram. Each block sends a distinct n-gram to its shard
only once for counting or lookup, so frequent words, phrases and duplicate documents do not cause
task skew. Responses are shuffled back to the block, which runs the recursion for each token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.kernels import katz as kernel
from reelrank.llm.kernels.parcels import answer
from reelrank.runtime import (
    ScratchScope,
    checkpoint,
    checkpoint_with_metrics,
    get_partition_count,
    reusing_memory,
    get_task_count,
)

_MESSAGE_SCHEMA = "order int, shard int, block bigint, data binary"
_ENCODED_SCHEMA = (
    "block bigint, doc_ids array<bigint>, lengths binary, tokens binary, numbers binary"
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_SHARD_KEYS = ["order", "shard"]
# The largest shuffles run in this many passes, each freeing its disk space before the next.
TURNS = 2
# Approximate number of blocks or shards a task processes sequentially to amortize startup cost.
BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class KatzSettings:
    """Model settings. `min_counts` has one entry per order: the minimum count to keep an n-gram.

    All n-grams are counted and used to estimate the discounts. By default none are pruned; an
    n-gram below a higher threshold contributes its entire count to the backoff mass.

    `block_tokens` only affects performance. A task needs about 200 bytes of memory per token, and
    on a very large corpus, larger blocks and shards produce fewer, larger shuffle messages.
    """

    min_counts: tuple[int, ...] = (1, 1, 1)
    block_tokens: int = 750_000

    def __post_init__(self) -> None:
        if self.min_counts[:1] != (1,) or list(self.min_counts) != sorted(
            self.min_counts
        ):
            raise ValueError(f"min_counts must start at 1 and never fall: {self}")


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. `tables` has one row per shard of the vocabulary and of each n-gram order."""

    settings: KatzSettings
    tables: DataFrame
    shards: int
    discounts: kernel.Discounts

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` per `doc_id, text` row.

        Tokens are the words, with A to Z lowercased, plus one end marker. A null or empty text has
        only the end marker. `score` is the log10 probability of the tokens, treating all unknown
        words as the same word. `base_score` is the equivalent under a unigram model with add-0.1
        smoothing. A model fitted on no documents scores every text 0. Other columns are ignored.
        """
        order = len(self.settings.min_counts)
        shards = self.shards
        with reusing_memory(documents.sparkSession), ScratchScope() as scope:
            with ScratchScope() as encode_scope:
                blocks, token_count = _tokenize_into_blocks(documents, self.settings)
                size = max(
                    shards, get_partition_count(token_count, self.settings.block_tokens)
                )
                post = _Post(documents.sparkSession, size)
                encoded = encode_scope.outside(
                    _encode_blocks, post, blocks, self.tables, shards
                )
            # The highest order is half of all requests, so run it separately to limit disk usage.
            order_ranges = filter(None, [range(order, order + 1), range(1, order)])
            responses = reduce(
                DataFrame.union,
                [self._answers(post, encoded, orders) for orders in order_ranges],
            )
            score_block = partial(
                kernel.evaluate, shards=shards, discounts=self.discounts
            )
            return scope.outside(
                post.meet_in_turns, encoded, responses, score_block, _SCORES_SCHEMA
            )

    def _answers(self, post: "_Post", encoded: DataFrame, orders: range) -> DataFrame:
        """Look up n-grams in passes, each serializing only the requests for its range of shards."""
        build_requests = partial(
            kernel.send_ngrams, orders=orders, shards=self.shards, counted=False
        )
        tables = self.tables.filter(col("order").isin(*orders))
        responses = []
        for start, stop in pairwise(
            sorted({self.shards * n // TURNS for n in range(TURNS + 1)})
        ):
            requests = post.send(encoded, build_requests, only=range(start, stop))
            shard_tables = tables.filter(col("shard").between(start, stop - 1))
            responses.append(checkpoint(post.look_up(requests, shard_tables)))
        return reduce(DataFrame.union, responses)


def fit(documents: DataFrame, settings: KatzSettings = KatzSettings()) -> KatzModel:
    """Fit a model on all `doc_id, text` rows, including duplicates. Null text counts as empty."""
    order = len(settings.min_counts)
    with reusing_memory(documents.sparkSession), ScratchScope() as scope:
        with ScratchScope() as count_scope:
            with ScratchScope() as encode_scope:
                blocks, token_count = _tokenize_into_blocks(documents, settings)
                shards = get_partition_count(token_count, settings.block_tokens)
                post = _Post(documents.sparkSession, shards)
                word_counts = post.send(
                    blocks, kernel.send_words, shards=shards, counted=True
                )
                assign_word_ids = partial(kernel.number_words, shards=shards)
                vocabulary = scope.keep(
                    post.gather(word_counts, assign_word_ids, _MESSAGE_SCHEMA)
                )
                encoded = encode_scope.outside(
                    _encode_blocks, post, blocks, vocabulary, shards
                )
            # The highest order has no backoff weights, so its counts are materialized only once.
            highest = scope.keep(
                _count_ngrams(post, encoded, range(order, order + 1), shards, settings)
            )
            lower = count_scope.keep(
                _count_ngrams(post, encoded, range(1, order), shards, settings)
            )
        discounts = _compute_discounts(highest.union(lower), order)
        highest, lower = (counts.drop("total", "seen") for counts in (highest, lower))
        contexts = scope.outside(
            _with_backoffs, post, lower, highest, shards, discounts
        )
        return KatzModel(
            settings, vocabulary.union(contexts).union(highest), shards, discounts
        )


def _count_ngrams(
    post: "_Post",
    encoded: DataFrame,
    orders: range,
    shards: int,
    settings: KatzSettings,
) -> DataFrame:
    ngrams = post.send(
        encoded, kernel.send_ngrams, orders=orders, shards=shards, counted=True
    )
    merge_counts = partial(
        kernel.add_counts, shards=shards, min_counts=settings.min_counts
    )
    return post.gather(
        ngrams, merge_counts, f"{_MESSAGE_SCHEMA}, total bigint, seen array<bigint>"
    )


def _tokenize_into_blocks(
    documents: DataFrame, settings: KatzSettings
) -> tuple[DataFrame, int]:
    """Return the tokenized documents as blocks with unique IDs, and the total token count."""
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    blocks = texts.mapInArrow(
        partial(kernel.cut_blocks, size=settings.block_tokens),
        "doc_ids array<bigint>, size bigint, lengths binary, words binary, tokens binary",
    )
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    checkpointed, metrics = checkpoint_with_metrics(
        blocks_with_ids, tokens=F.sum("size")
    )
    return checkpointed, metrics["tokens"] or 0


def _encode_blocks(
    post: "_Post", blocks: DataFrame, tables: DataFrame, shards: int
) -> DataFrame:
    """Encode each block's words as vocabulary IDs and checkpoint the result."""
    words = blocks.select("block", "words")
    encode = partial(kernel.encode, shards=shards)
    with ScratchScope() as scope:
        requests = post.send(words, kernel.send_words, shards=shards, counted=False)
        word_ids = checkpoint(post.look_up(requests, tables.filter("order = 0")))
        return scope.outside(
            post.meet_in_turns, blocks, word_ids, encode, _ENCODED_SCHEMA
        )


def _compute_discounts(counts: DataFrame, order: int) -> kernel.Discounts:
    count_bins = range(kernel.MAX_DISCOUNTED_COUNT + 3)
    histograms = np.zeros((order + 1, len(count_bins)), np.int64)
    token_count = 0
    bin_sums = array([F.sum(col("seen")[count]) for count in count_bins]).alias("seen")
    for row in (
        counts.groupBy("order").agg(bin_sums, F.sum("total").alias("total")).collect()
    ):
        histograms[row.order], token_count = row.seen, max(token_count, row.total)
    discounts = np.array(
        [kernel.compute_good_turing_discounts(row) for row in histograms.tolist()]
    )
    oov_mass = (
        int(discounts[1].take(count_bins, mode="clip") @ histograms[1])
        / kernel.COUNT_UNIT
    )
    return kernel.Discounts(
        discounts,
        token_count,
        int(histograms[1].sum()),
        oov_mass / token_count if token_count else 1.0,
    )


def _with_backoffs(
    post: "_Post",
    contexts: DataFrame,
    highest: DataFrame,
    shards: int,
    discounts: kernel.Discounts,
) -> DataFrame:
    """Add a backoff weight to each context, using the counts of its n-grams and their suffixes."""
    ngrams = contexts.filter("order > 1").union(highest)
    with ScratchScope() as scope:
        requests = post.send(ngrams, kernel.send_suffixes, shards=shards)
        suffix_counts = checkpoint(post.look_up(requests, contexts))
        send_masses = partial(kernel.send_masses, shards=shards, discounts=discounts)
        masses = post.meet_in_turns(ngrams, suffix_counts, send_masses, _MESSAGE_SCHEMA)
        masses = masses.withColumn("block", expr(f"order * {shards}L + shard"))
        add_backoffs = partial(
            kernel.add_backoffs, shards=shards, tokens=discounts.tokens
        )
        return scope.outside(
            post.meet_in_turns,
            contexts,
            masses.union(suffix_counts),
            add_backoffs,
            _MESSAGE_SCHEMA,
        )


class _Post:
    """Shuffles messages, with the task count scaled to `size` blocks or shards."""

    def __init__(self, spark: SparkSession, size: int):
        self.tasks = min(size, get_task_count(spark, size, BLOCKS_PER_TASK))
        self.turns = min(size, TURNS)

    def send(
        self, source_df: DataFrame, message_fn: Callable, **kwargs: object
    ) -> DataFrame:
        """Apply `message_fn` to each row and return the messages it yields."""

        def generate_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from message_fn(batch[i : i + 1].to_pylist()[0], **kwargs)

        return source_df.coalesce(self.tasks).mapInArrow(
            generate_messages, _MESSAGE_SCHEMA
        )

    def gather(self, messages: DataFrame, merge_fn: Callable, schema: str) -> DataFrame:
        return self._grouped(messages, _SHARD_KEYS).applyInArrow(
            lambda group: merge_fn(group), schema
        )

    def look_up(self, requests: DataFrame, tables: DataFrame) -> DataFrame:
        return self._meet(tables, requests, _SHARD_KEYS, answer, _MESSAGE_SCHEMA)

    def meet_in_turns(
        self, targets: DataFrame, messages: DataFrame, handler: Callable, schema: str
    ) -> DataFrame:
        """Cogroup by `block` in checkpointed passes to limit how much is shuffled at once."""
        bucket = pmod(xxhash64("block"), lit(self.turns))
        results = []
        for pass_index in range(self.turns):
            inputs = (df.filter(bucket == pass_index) for df in (targets, messages))
            results.append(checkpoint(self._meet(*inputs, ["block"], handler, schema)))
        return reduce(DataFrame.union, results)

    def _meet(
        self,
        targets: DataFrame,
        messages: DataFrame,
        key: list[str],
        handler: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply `handler` to each block or shard and its messages, dropping unmatched messages."""
        empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        cogrouped = self._grouped(targets, key).cogroup(self._grouped(messages, key))
        return cogrouped.applyInArrow(
            lambda left, right: handler(left, right) if len(left) else empty, schema
        )

    def _grouped(self, rows: DataFrame, key: list[str]) -> GroupedData:
        return rows.repartition(self.tasks, *key).groupBy(key)
