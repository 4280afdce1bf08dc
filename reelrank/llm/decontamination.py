"""Detect verbatim or paraphrased benchmark contamination using latent semantic retrieval.

1. Split every text into passages and compute the IDF of the benchmark's terms over all of them.
2. Fit a latent space with a randomised SVD (Halko et al., 2011) of the benchmark and passage TF-IDF
   rows. Matrix products are distributed across tasks; only the small basis goes through the driver.
   Rows of frequent terms are pre-aggregated by term pair once and reused in every iteration.
3. Project every passage into the latent space and select candidates by cosine similarity.
4. Verify each candidate by its longest common subsequence with the item, and by the item's answer.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.kernels.arrays import flatten_values
from reelrank.llm.columns import document_key, map_texts, unwrap_row, wrap_row
from reelrank.llm.kernels import retrieval as kernel
from reelrank.llm.kernels.text import Words, letters_and_digits
from reelrank.operators.joins import Lookup
from reelrank.runtime import (
    ScratchScope,
    checkpoint,
    create_empty_df,
    get_partition_count,
    releasing_scratch,
    share,
    get_task_count,
)

# Larger benchmarks are searched one partition at a time, each with its own latent space.
BENCHMARK_PART_CHARACTERS = 1_000_000
EXCERPT_WORDS = 64
MIN_ITEM_WORDS = 5
# Items without an answer are treated as cloze tasks, with their trailing words as the answer.
TRAILING_WORDS = 8
OVERSAMPLING = 16
# Enough passages for a task's co-occurrence matrix to be smaller than the rows it replaces.
ROWS_PER_TASK = 2_000_000

_MATCH_SCHEMA = "struct<item_id: bigint, coverage: double, answer_found: boolean, start: int, end: int>"


@dataclass(frozen=True)
class RetrievalSettings:
    """Retrieval parameters and contamination thresholds.

    The latent space is fitted on the benchmark and every corpus passage. A candidate must reach
    `candidate_share` of the cosine similarity of a verbatim copy. It is confirmed if it contains
    `min_coverage` of the item's words in order, or `min_coverage_with_answer` plus the answer.
    """

    rank: int = 128
    power_iterations: int = 1
    candidate_share: float = 0.35
    min_coverage: float = 0.6
    min_coverage_with_answer: float = 0.45
    seed: int = 42


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Add `contaminated` and sorted `benchmark_matches` columns to `doc_id, text` rows.

    `benchmark` has columns `item_id, text` and an optional `answer`. Long items are matched by
    excerpts that can start at any word, so partial leaks are detected. Each match has `item_id`,
    `coverage`, `answer_found`, and zero-based character offsets `start` and `end`. Overlapping
    matches of the same item are merged, keeping the highest coverage. Matching ignores case and
    punctuation.

    Null or empty texts are never flagged. Null items are skipped, as are items of fewer than five
    words, which could match any text by chance. Items are deduplicated.
    """
    spark = documents.sparkSession
    texts = documents.select(
        document_key().alias("document"), col("text").cast("string")
    )
    match_dfs = [
        create_empty_df(
            spark, f"document struct<id: bigint, digest: bigint>, found {_MATCH_SCHEMA}"
        )
    ]
    for items in _collect_benchmark_partitions(benchmark):
        with ScratchScope() as scope:
            vocabulary, excerpts = build_excerpts(items)
            if excerpts:
                index = latent_index(texts, vocabulary, excerpts, settings)
                match_dfs.append(scope.keep(_search_index(texts, index, settings)))
    sorted_matches = sort_array(collect_set("found")).alias("found")
    match_lookup = Lookup(
        reduce(DataFrame.union, match_dfs).groupBy("document").agg(sorted_matches),
        "document",
    )
    return unwrap_row(
        match_lookup.join(wrap_row(documents, document=document_key()), "left"),
        contaminated=isnotnull("found"),
        benchmark_matches=coalesce("found", array()),
    )


def _collect_benchmark_partitions(benchmark: DataFrame) -> Iterator[list[Row]]:
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text", answer_expr
    )
    items = items.toDF("item_id", "text", "answer").dropna(subset="text").distinct()
    num_partitions = get_partition_count(
        items.agg(F.sum(length("text"))).first()[0] or 0, BENCHMARK_PART_CHARACTERS
    )
    for partition_id in range(num_partitions):
        partition = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        )
        yield sorted(partition.collect(), key=str)


def build_excerpts(items: list[Row]) -> tuple[pd.Index, list[kernel.Excerpt]]:
    """Return the vocabulary of distinct word hashes and each item's equal-length excerpts."""
    texts = [text for item in items for text in (item.text, item.answer or "")]
    words = Words(texts, letters_and_digits)
    codes, vocabulary = pd.factorize(words.hashes)
    sequences = [
        term_ids.tolist() for term_ids in np.split(codes + 1, words.offsets[1:-1])
    ]
    return pd.Index(vocabulary), [
        kernel.Excerpt(
            item.item_id, window, answer or terms[-TRAILING_WORDS:], item_index, context
        )
        for item_index, (item, terms, answer) in enumerate(
            zip(items, sequences[0::2], sequences[1::2])
        )
        if len(terms) >= MIN_ITEM_WORDS
        for window, context in _split_into_windows(terms)
    ]


def _split_into_windows(terms: list[int]) -> Iterator[tuple[list[int], list[int]]]:
    """Yield windows with 50% overlap, and contexts that together cover every window-sized span."""
    num_segments = get_partition_count(len(terms), EXCERPT_WORDS)
    size = len(terms) // num_segments
    padding = size // 4 + 1
    for start in (
        np.linspace(0, len(terms) - size, 2 * num_segments - 1).round().astype(int)
    ):
        yield terms[start : start + size], terms[
            max(0, start - padding) : start + size + padding
        ]


@releasing_scratch
def latent_index(
    texts: DataFrame,
    vocabulary: pd.Index,
    excerpts: list[kernel.Excerpt],
    settings: RetrievalSettings,
) -> kernel.LatentIndex:
    """Compute IDF over all `texts`, fit the latent space and project the excerpts into it."""
    spark = texts.sparkSession
    broadcast_vocabulary = share(spark, vocabulary)
    passage_terms = texts.select("text").mapInArrow(
        lambda batches: kernel.extract_passage_terms(
            batches, broadcast_vocabulary.value
        ),
        "terms binary, sizes binary",
    )
    passage_blocks = checkpoint(passage_terms).withColumn("weight", lit(1.0))
    counts = passage_blocks.mapInArrow(
        partial(kernel.count_passages, terms=len(vocabulary)),
        "term long, passages long",
    )
    counts = counts.groupBy("term").agg(F.sum("passages").alias("passages")).toArrow()
    frequencies = np.bincount(counts["term"], counts["passages"], len(vocabulary) + 1)
    num_passages = max(int(frequencies[kernel.NO_TERM]), 1)
    idf = np.log(1 + num_passages / (1 + frequencies))
    idf[kernel.NO_TERM] = 0

    distinct_terms = [np.unique(excerpt.terms).astype(np.int32) for excerpt in excerpts]
    benchmark_rows = spark.createDataFrame(
        pa.table({"terms": distinct_terms, "weight": np.ones(len(distinct_terms))})
    )
    # Cap the corpus's total weight at the benchmark's so its topics don't dominate the latent space.
    weight = min(1.0, len(excerpts) / num_passages)
    corpus = passage_blocks.coalesce(get_task_count(spark, num_passages, ROWS_PER_TASK))
    corpus = corpus.withColumn("weight", lit(weight))

    projection = (
        right_singular_vectors(benchmark_rows.coalesce(1), idf, settings, corpus)
        * idf[:, None]
    )
    latent = np.array([projection[term_ids].sum(axis=0) for term_ids in distinct_terms])
    norms = np.maximum(np.linalg.norm(latent, axis=1), 1e-12)
    retained_fractions = norms / [
        np.linalg.norm(idf[term_ids]) for term_ids in distinct_terms
    ]
    length_ratios = (
        np.array([len(excerpt.terms) for excerpt in excerpts]) / kernel.PASSAGE_WORDS
    )
    thresholds = (
        settings.candidate_share
        * retained_fractions
        * np.sqrt(np.minimum(length_ratios, 1 / length_ratios))
    )
    arrays = projection, (latent / norms[:, None]).T, thresholds
    return kernel.LatentIndex(
        vocabulary, idf, excerpts, *(a.astype(np.float32) for a in arrays)
    )


@releasing_scratch
def right_singular_vectors(
    rows: DataFrame,
    idf: np.ndarray,
    settings: RetrievalSettings,
    blocks: DataFrame | None = None,
) -> np.ndarray:
    """Compute the top right singular vectors by randomised subspace iteration.

    `rows` holds the matrix as `terms, weight` rows. `blocks` holds additional rows in the format
    produced by `extract_passage_terms`, plus a `weight` column.
    """
    if blocks is not None:
        aggregate_pairs = partial(kernel.sum_pairs, idf=idf)
        blocks = checkpoint(
            blocks.mapInArrow(
                aggregate_pairs, from_arrow_schema(kernel.COOCCURRENCE_SCHEMA)
            )
        )

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        broadcast_args = share(rows.sparkSession, (idf, basis))

        def compute_partial_products(df: DataFrame, read_blocks: Callable) -> DataFrame:
            schema = "term long, share array<double>"
            return df.mapInArrow(
                lambda batches: kernel.gram_product(
                    read_blocks(batches), *broadcast_args.value
                ),
                schema,
            )

        partial_products = compute_partial_products(rows, kernel.row_blocks)
        if blocks is not None:
            read_blocks = partial(kernel.paired_blocks, terms=len(idf) - 1)
            partial_products = compute_partial_products(blocks, read_blocks).union(
                partial_products
            )
        sum_exprs = ", ".join(
            f"sum(share[{column}])" for column in range(basis.shape[1])
        )
        totals = (
            partial_products.groupBy("term")
            .agg(expr(f"array({sum_exprs}) AS total"))
            .toArrow()
        )
        product = np.zeros_like(basis)
        product[totals["term"].to_numpy()] = flatten_values(totals["total"]).reshape(
            -1, width
        )
        return product

    width = min(settings.rank + OVERSAMPLING, len(idf))
    basis = np.random.default_rng(settings.seed).standard_normal((len(idf), width))
    for _ in range(settings.power_iterations + 1):
        basis, _ = np.linalg.qr(multiply_by_gram(basis))
    _, rotation = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    return basis @ rotation[:, ::-1][:, : settings.rank]


def _search_index(
    texts: DataFrame, index: kernel.LatentIndex, settings: RetrievalSettings
) -> DataFrame:
    thresholds = kernel.CoverageThresholds(
        settings.min_coverage, settings.min_coverage_with_answer
    )
    broadcast_index = share(texts.sparkSession, index)
    matches = map_texts(
        "text",
        lambda chunk: kernel.search(chunk, broadcast_index.value, thresholds),
        f"array<{_MATCH_SCHEMA}>",
    )
    return texts.select("document", matches.alias("found")).withColumn(
        "found", explode("found")
    )
