import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from reelrank.llm import decontamination
from reelrank.llm.decontamination import (
    RetrievalSettings,
    flag_contamination,
    right_singular_vectors,
)
from reelrank.llm.kernels import retrieval
from reelrank.llm.kernels.retrieval import Passages, longest_common_subsequence
from reelrank.llm.kernels.text import Words, letters_and_digits
from tests.llm.corpus import (
    add_conflicting_columns,
    keeps_clutter,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"
WORD_IDS_STRATEGY = st.lists(st.integers(1, 4), max_size=20)


def reference_lcs_length(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for column, text_word in enumerate(text):
            row.append(
                max(
                    prev_row[column] + (pattern_word == text_word),
                    prev_row[column + 1],
                    row[-1],
                )
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    length, prefix_length = longest_common_subsequence(pattern, text)
    assert (
        length
        == reference_lcs_length(pattern, text)
        == reference_lcs_length(pattern, text[:prefix_length])
    )
    assert (
        not prefix_length
        or reference_lcs_length(pattern, text[: prefix_length - 1]) < length
    )


def test_randomized_svd_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    term_mask = rng.random((300, 80)) < np.linspace(0.3, 0.02, 80)
    idf = rng.uniform(1, 5, 80)
    rows = [(np.flatnonzero(row), 1.0) for row in term_mask]
    df = table(spark, rows, "terms array<int>, weight double")
    vectors = right_singular_vectors(df, idf, RetrievalSettings(rank=10))
    matrix = term_mask * idf / np.linalg.norm(term_mask * idf, axis=1, keepdims=True)
    optimal_norm = np.linalg.norm(np.linalg.svd(matrix, compute_uv=False)[:10])
    assert vectors.T @ vectors == pytest.approx(np.eye(10), abs=1e-9)
    assert np.linalg.norm(matrix @ vectors) > 0.98 * optimal_norm


def test_latent_index_is_fitted_on_all_passages(spark):
    rng = random.Random(0)
    words = [f"word{n}" for n in range(12)]
    items = [
        Row(item_id=n, text=" ".join(words[n : n + 6]), answer=None) for n in (0, 2, 6)
    ]
    texts = [" ".join(rng.sample(words, 3)) for _ in range(40_000)]
    df = table(spark, list(enumerate(texts)), "document bigint, text string")
    vocabulary, excerpts = decontamination.build_excerpts(items)
    index = decontamination.latent_index(
        df, vocabulary, excerpts, RetrievalSettings(rank=2)
    )

    def compute_gram_matrix(passages):
        matrix = (
            np.eye(13)[Passages(passages, vocabulary).terms[:, -6:]].sum(axis=1)
            * index.idf
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix.T @ matrix / len(passages)

    expected = np.linalg.eigh(
        compute_gram_matrix(texts) + compute_gram_matrix([item.text for item in items])
    )[1][:, -2:]
    expected *= index.idf[:, None]
    assert index.projection @ index.projection.T == pytest.approx(
        expected @ expected.T, abs=2e-5
    )


def test_blockwise_gram_product_matches_dense_product():
    rng = np.random.default_rng(0)
    words = [f"word{n}" for n in range(300)]
    vocabulary = pd.Index(Words(words, letters_and_digits).hashes)
    texts = [" ".join(f"word{n}" for n in rng.zipf(1.2, size)) for size in range(200)]
    (term_batch,) = retrieval.extract_passage_terms(
        [pa.record_batch({"text": texts})], vocabulary
    )
    assert len(term_batch) == 1

    idf = np.append(0, rng.uniform(1, 5, 300))
    basis = rng.normal(size=(301, 4))
    blocks = retrieval.read_passage_blocks(
        [term_batch.append_column("weight", pa.array([0.5]))], 300
    )
    (actual,) = retrieval.gram_product(blocks, idf, basis)
    terms = Passages(texts, vocabulary).terms
    matrix = (
        np.array(
            [
                np.bincount(term_ids, minlength=301)
                for term_ids in terms
                if term_ids.any()
            ]
        )
        * idf
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = 0.5 * matrix.T @ matrix @ basis
    assert actual["term"].to_pylist() == list(np.flatnonzero(expected.any(axis=1)))
    assert np.array(actual["share"].to_pylist()) == pytest.approx(
        expected[actual["term"]], abs=1e-3
    )


def test_paraphrase_recall_against_brute_force(spark):
    rng = random.Random(0)
    items = [
        generate_text(f"item {n}", rng.randint(12, 60)).replace(".", "").split()
        for n in range(400)
    ]
    documents, expected = [], set()
    for n, item in enumerate(items[:200]):
        edit_rate = rng.choice([0, 0.1, 0.2, 0.3])
        paraphrase = [
            rng.choice(["", "xx", "yy zz"]) if rng.random() < edit_rate else w
            for w in item
        ]
        documents.append(
            (
                n,
                " ".join(
                    [
                        generate_text(n, rng.randint(1, 90)),
                        *paraphrase,
                        generate_text(-n, 40),
                    ]
                ),
            )
        )
        if reference_lcs_length(
            item, paraphrase
        ) >= RetrievalSettings.min_coverage * len(item):
            expected.add((n, n))
    documents += [(n, generate_text(n, 300)) for n in range(200, 400)]
    benchmark = table(
        spark, list(enumerate(map(" ".join, items))), "item_id bigint, text string"
    )
    flagged = flag_contamination(table(spark, documents), benchmark).collect()
    actual = {
        (row.doc_id, match.item_id)
        for row in flagged
        for match in row.benchmark_matches
    }
    assert len(actual & expected) >= 0.95 * len(expected) > 170
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_handles_edge_cases_answers_and_chunked_benchmark(spark, monkeypatch):
    question = generate_text("question", 40).replace(".", "")
    long_item = generate_text("long", 256)
    items = [(1, question, "forty two")] * 2 + [
        (None, long_item, None),
        (3, None, None),
    ]
    items += [(4, "", ""), (5, "ka lo", "mi")]
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_CHARACTERS", len(long_item))
    masked_question = " ".join(
        word if n % 2 else "xx" for n, word in enumerate(question.split())
    )
    filler = generate_text("filler", 100_000)
    input_rows = [
        (1, f"{filler} {question.upper()}!"),
        (2, f"{masked_question}? Forty-two."),
        (3, f"{masked_question}? No."),
    ]
    input_rows += [(None, " ".join(long_item.split()[64:128]))] * 2
    input_rows += [(5, None), (6, ""), (1, "ka lo mi")]
    documents = add_conflicting_columns(table(spark, input_rows), "contaminated")
    actual = flag_contamination(
        documents, add_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    ).collect()
    matches = {(row.doc_id, row.text): row.benchmark_matches for row in actual}
    assert [len(matches[row]) for row in input_rows] == [1, 1, 0, 1, 1, 0, 0, 0]
    assert matches[input_rows[0]] == [
        (1, 1.0, False, len(filler) + 1, len(input_rows[0][1]) - 1)
    ]
    assert (
        matches[input_rows[1]][0][:3] == (1, 0.5, True)
        and matches[input_rows[3]][0].item_id is None
    )
    assert sum(row.contaminated for row in actual) == 4 and all(
        map(keeps_clutter, actual)
    )


def test_empty_corpus_returns_no_rows(spark):
    benchmark = table(spark, [(1, generate_text(1, 9), None)], BENCHMARK_SCHEMA)
    assert flag_contamination(table(spark, []), benchmark).collect() == []


def test_detects_partial_leak_at_any_offset_in_long_item(spark):
    item = [f"word{n}" for n in range(128)]
    leaks = [
        item[start : start + size] for size in (60, 39) for start in range(129 - size)
    ]
    too_short = [item[start : start + 38] for start in range(60)]
    texts = [
        f"{generate_text(n, n % 40)} {' '.join(excerpt)}."
        for n, excerpt in enumerate(leaks + too_short)
    ]
    benchmark = table(spark, [(1, " ".join(item), "forty two")], BENCHMARK_SCHEMA)
    flagged = flag_contamination(table(spark, list(enumerate(texts))), benchmark)
    actual = [
        [
            (match.coverage, row.text[match.start : match.end])
            for match in row.benchmark_matches
        ]
        for row in sorted(flagged.collect())
    ]
    assert actual == [[(len(leak) / 64, " ".join(leak))] for leak in leaks] + [
        []
    ] * len(too_short)


@pytest.mark.parametrize("paired_terms", [1, 250, 4096])
def test_cooccurrence_aggregation_preserves_gram_product(monkeypatch, paired_terms):
    monkeypatch.setattr(retrieval, "PAIRED_TERMS", paired_terms)
    rng = np.random.default_rng(0)
    words = [f"word{n}" for n in range(300)]
    vocabulary = pd.Index(Words(words, letters_and_digits).hashes)
    texts = [" ".join(f"word{n}" for n in rng.zipf(1.2, size)) for size in range(200)]
    (passage_terms,) = retrieval.extract_passage_terms(
        [pa.record_batch({"text": texts})], vocabulary
    )
    passage_terms = [
        passage_terms.append_column("weight", pa.array([weight]))
        for weight in (0.5, 2.0)
    ]
    idf = np.append(0, rng.uniform(1, 5, 300))
    basis = rng.normal(size=(301, 4))

    blocks = list(retrieval.paired_blocks(retrieval.sum_pairs(passage_terms, idf), 300))
    assert any(isinstance(block, retrieval.CooccurrenceStrip) for block in blocks) == (
        paired_terms > 1
    )
    assert any(isinstance(block, retrieval.PassageBlock) for block in blocks) == (
        paired_terms < 300
    )
    (actual,) = retrieval.gram_product(blocks, idf, basis)
    (expected,) = retrieval.gram_product(
        retrieval.read_passage_blocks(passage_terms, 300), idf, basis
    )
    assert actual["term"] == expected["term"]
    np.testing.assert_allclose(
        actual["share"].to_pylist(), expected["share"].to_pylist(), atol=1e-3
    )
