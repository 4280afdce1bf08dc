"""Compare query results on the sample tables with Python reference implementations."""

from collections import Counter
from itertools import cycle
from zlib import crc32

import pandas as pd
import pytest

from reelrank.llm import queries
from tests import brute_force as plain
from tests.compare import rows
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def documents(medium_dir):
    df = plain.table(medium_dir, "documents").set_index("doc_id").sort_index()
    return df.assign(words=[text.encode().lower().split() for text in df.text])


def run_query(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas().set_index("doc_id").sort_index()


def test_each_source_is_within_tolerance_of_weighted_target(
    spark, medium_dir, documents
):
    actual = run_query(queries.source_mix, spark, medium_dir)
    sources = actual.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    weights = pd.Series(dict(zip(sources.index, cycle([5, 2, 1]))))
    capped_targets = (weights * (sources.target / weights).max()).clip(
        0, 3 * sources["size"]
    )
    assert list(actual["size"]) == list(documents.words.map(len))
    assert list(sources.target) == pytest.approx(list(capped_targets))
    assert sources.target.sum() == pytest.approx(sources["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.05)
    assert (actual.taken <= 3 * actual["size"]).all()


def test_fingerprints_are_formatted_as_unsigned_hex(spark, medium_dir, documents):
    actual = run_query(queries.simhash_groups, spark, medium_dir)
    expected = [
        f"{reference_fingerprint(text) % 2**64:016x}" for text in documents.text
    ]
    assert list(actual.fingerprint) == expected
    assert actual.groupby(documents.text).component_id.nunique().max() == 1


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir, documents
):
    benchmark_items = plain.table(medium_dir, "benchmark").text.str.lower()
    is_contaminated = documents.text.str.lower().map(
        lambda text: any(item in text for item in benchmark_items)
    )
    actual = queries.benchmark_leaks(spark, medium_dir)
    assert is_contaminated.any() and rows(actual, "doc_id", "contaminated") == list(
        is_contaminated.items()
    )


def test_trigrams_beat_the_baseline_on_held_out_documents(spark, medium_dir, documents):
    actual = run_query(queries.katz_scores, spark, medium_dir)
    assert list(actual.held_out) == [
        crc32(str(doc_id).encode()) % 10 == 0 for doc_id in documents.index
    ]
    counts = Counter(
        word for words in documents.words[~actual.held_out] for word in [*words, None]
    )
    assert set(actual.train_tokens) == {counts.total()}
    assert list(actual.n_known) == [
        1 + sum(w in counts for w in words) for words in documents.words
    ]
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )
