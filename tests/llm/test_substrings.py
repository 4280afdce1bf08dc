import random

import pyarrow as pa
import pytest

from reelrank.llm.kernels.spans import (
    MAX_FRAGMENT_WORDS,
    SpanRule,
    cut_ranges,
    hash_spans,
)
from reelrank.llm.substrings import remove_repeated_spans
from tests.compare import rows
from tests.llm.corpus import (
    add_conflicting_columns,
    keeps_clutter,
    generate_text,
    table,
)


def reference_span_removal(documents, rule):
    """Remove repeated spans by brute force, checking consecutive sentence sequences of every length."""
    seen, results = set(), []
    for sentences in documents:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                num_words = len(span.split())
                has_enough_sentences = end - start >= rule.sentences
                if num_words >= rule.enough_words or (
                    has_enough_sentences and num_words >= rule.min_words
                ):
                    removed_indices |= set(range(start, end)) if span in seen else set()
                    seen.add(span)
        results.append(
            " ".join(s for n, s in enumerate(sentences) if n not in removed_indices)
        )
    return results


def test_sentence_span_removal_matches_brute_force(spark):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=8, enough_words=14)
    sizes = [1, 1, 2, 2, 3, 4, 7, 15]
    pool = [
        generate_text(n, size).replace(".", "") + "." for n, size in enumerate(sizes)
    ]
    documents = [rng.choices(pool, k=rng.randrange(14)) for _ in range(60)]
    input_rows = list(enumerate(map(" ".join, documents)))
    actual = rows(
        remove_repeated_spans(table(spark, input_rows[::-1]), rule), "doc_id", "text"
    )
    assert (
        actual == list(enumerate(reference_span_removal(documents, rule))) != input_rows
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 100_000)
    same_id_passage = generate_text(3, 40)
    input_rows = [
        (None, f"Mine. {passage}"),
        (4, f"Start.\n{passage.upper()} End."),
        (2, f" {passage}"),
    ]
    input_rows += [(5, long_text), (5, long_text), (6, long_text), (7, None), (8, "")]
    input_rows += [(9, f"A. {same_id_passage}"), (9, f"B. {same_id_passage}")]
    actual = remove_repeated_spans(
        add_conflicting_columns(table(spark, input_rows), "removed_chars")
    ).collect()
    rows_by_id = {
        doc_id: [row for row in actual if row.doc_id == doc_id]
        for doc_id, _ in input_rows
    }
    assert len(actual) == len(input_rows) and all(map(keeps_clutter, actual))
    assert sorted(len(row.text) for row in rows_by_id.pop(9)) == [
        2,
        len(same_id_passage) + 3,
    ]
    assert {
        doc_id: [row.text for row in doc_rows]
        for doc_id, doc_rows in rows_by_id.items()
    } == {
        None: ["Mine."],
        2: [f" {passage}"],
        4: ["Start.\nEnd."],
        5: [long_text, long_text],
        6: [""],
        7: [None],
        8: [""],
    }
    assert rows_by_id[4][0].removed_spans == [(7, 7 + len(passage))]
    assert [rows_by_id[doc_id][0].removed_chars for doc_id in (2, 4, 7)] == [
        0,
        len(passage) + 1,
        0,
    ]


def test_repeated_passage_in_run_on_sentences_shares_span_hash():
    passage = generate_text(1, 70).replace(".", ",")
    texts = [f"{padding} {passage} {padding}." for padding in ("one", "another")]
    (spans,) = hash_spans(
        [pa.record_batch({"document": [0, 1], "text": texts})], SpanRule()
    )
    assert len(set(spans["span"].to_pylist())) < len(spans)


def test_merges_overlapping_and_adjacent_ranges():
    ranges = [
        {"start": start, "end": end}
        for start, end in [(3, 8), (3, 5), (9, 11), (15, 17)]
    ]
    assert cut_ranges(["A. B. C. D.\nE. F."], [ranges]) == [
        ("A.\nE.", [(3, 11), (15, 17)])
    ]


def get_spans_by_document(*texts):
    batch = pa.record_batch({"document": list(range(len(texts))), "text": list(texts)})
    spans = pa.Table.from_batches(hash_spans([batch], SpanRule())).to_pylist()
    return [
        {span["span"] for span in spans if span["document"] == n}
        for n in range(len(texts))
    ]


@pytest.mark.parametrize("vocabulary", [1, 2, 5, 1000])
def test_unpunctuated_51_word_repeats_always_share_span_hash(vocabulary):
    rng = random.Random(vocabulary)

    def generate_words(prefix, count):
        return [f"{prefix}{rng.randrange(vocabulary)}" for _ in range(count)]

    for _ in range(200):
        passage = generate_words("p", 51)
        text_a, text_b = (
            " ".join(
                generate_words(prefix, rng.randrange(20))
                + passage
                + generate_words(prefix, rng.randrange(20))
            )
            for prefix in "ab"
        )
        batched_spans = get_spans_by_document(text_a, text_b)
        assert set.intersection(*batched_spans)
        assert batched_spans == get_spans_by_document(text_a) + get_spans_by_document(
            text_b
        )


def test_removes_repeated_span_from_unpunctuated_text(spark):
    prefix, passage, suffix, unique_text = (
        generate_text(n, 120).replace(".", "") for n in range(4)
    )
    input_rows = [(1, passage), (2, f"{prefix} {passage} {suffix}"), (3, unique_text)]
    actual = dict(
        rows(remove_repeated_spans(table(spark, input_rows)), "doc_id", "text")
    )
    assert (actual[1], actual[3]) == (passage, unique_text)
    assert actual[2].startswith(prefix) and actual[2].endswith(suffix)
    assert len(actual[2].split()) < 240 + 4 * SpanRule().piece_words


def test_deduplicates_frequent_passage_with_salted_joins(spark, as_if_huge):
    passage = generate_text("shared", 60)
    base_rows = [(n, generate_text(n, 30)) for n in range(80)] + [
        (7, generate_text(7, 30))
    ] * 40
    input_rows = [(doc_id, f"{text} {passage}") for doc_id, text in base_rows]
    actual = remove_repeated_spans(
        add_conflicting_columns(table(spark, input_rows), "salt")
    )
    assert rows(actual, "doc_id", "text") == sorted([input_rows[0], *base_rows[1:]])


def test_fully_removes_repeated_span_starting_and_ending_mid_sentence(spark):
    input_rows, expected = [], []
    for size in range(50, 72):
        sentence_ends = {size // 2 - 6, size // 2 + 6}
        passage = " ".join(
            f"p{size}x{n}" + "." * (n in sentence_ends) for n in range(size)
        )
        original = f"It began so {passage} and was over."
        duplicate = f"We said that {passage} once more."
        input_rows += [(size, original), (100 + size, duplicate)]
        expected += [
            (size, original),
            (100 + size, "We said that once more." if size > 50 else duplicate),
        ]
    assert rows(
        remove_repeated_spans(table(spark, input_rows)), "doc_id", "text"
    ) == sorted(expected)


def reference_window_removal(documents, size):
    """Remove repeated spans by brute force, checking every sliding window of `size` words."""
    seen, results = set(), []
    for words in documents:
        boundaries = {
            0,
            len(words),
            *(n + 1 for n, word in enumerate(words) if word.endswith(".")),
        }
        removed_indices = set()
        for window_start in range(len(words) - size + 1):
            window_end = window_start + size
            if (window := tuple(words[window_start:window_end])) in seen:
                start = max(
                    boundaries
                    & set(range(window_start, window_start + MAX_FRAGMENT_WORDS + 1)),
                    default=window_start,
                )
                end = min(
                    boundaries
                    & set(range(window_end - MAX_FRAGMENT_WORDS, window_end + 1)),
                    default=window_end,
                )
                removed_indices.update(
                    range(
                        start if window_start else 0,
                        end if window_end < len(words) else window_end,
                    )
                )
            seen.add(window)
        results.append(
            " ".join(word for n, word in enumerate(words) if n not in removed_indices)
        )
    return results


def test_sliding_window_removal_matches_brute_force(spark):
    rng = random.Random(0)
    window_only_rule = SpanRule(min_words=10**6, enough_words=10**6)
    pool = [generate_text(n, 400).split() for n in range(6)] + [
        ["ha"] * 400,
        "to and fro.".split() * 140,
    ]
    documents = [
        [
            word
            for source in rng.choices(pool, k=rng.randrange(5))
            for word in source[rng.randrange(350) :][: rng.randrange(30, 130)]
        ]
        for _ in range(60)
    ]
    input_rows = list(enumerate(map(" ".join, documents)))
    actual = rows(
        remove_repeated_spans(table(spark, input_rows[::-1]), window_only_rule),
        "doc_id",
        "text",
    )
    assert (
        actual == list(enumerate(reference_window_removal(documents, 51))) != input_rows
    )


def generate_unspaced_text(seed, size, first_code_point=0x4E00, alphabet_size=2000):
    """Generate synthetic text from random characters of a single Unicode script."""
    return "".join(
        map(
            chr,
            random.Random(seed).choices(
                range(first_code_point, first_code_point + alphabet_size), k=size
            ),
        )
    )


@pytest.mark.parametrize(
    "script", [(9, 0x4E00, 2000), (9, 0x3041, 80), (60, 0x0E01, 46)]
)
def test_repeated_sentences_without_spaces_share_span_hash(script):
    sentence_a, sentence_b, sentence_c = (
        generate_unspaced_text(n, *script) for n in range(3)
    )
    passage = f"「{sentence_a}！」{sentence_b}？{sentence_c}。"
    first_spans, second_spans, short_text_spans = get_spans_by_document(
        f"甲。{passage}乙。", f"丙丁。{passage}End.", f"{sentence_b}？"
    )
    assert first_spans & second_spans and not short_text_spans


def test_removes_repeated_spans_from_text_without_spaces(spark):
    sentences = "".join(f"{generate_unspaced_text(n, 9)}。" for n in range(3))
    passage = generate_unspaced_text("run", 60)
    input_rows = [
        (1, f"甲。{sentences}乙{passage}丙。"),
        (2, f"丁。{sentences}戊。"),
        (3, f"One{passage} two."),
    ]
    actual = rows(remove_repeated_spans(table(spark, input_rows)), "doc_id", "text")
    assert actual == [input_rows[0], (2, "丁。戊。"), (3, "One two.")]
