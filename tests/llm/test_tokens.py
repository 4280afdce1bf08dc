import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.kernels import segment_tree
from reelrank.llm.kernels.segment_tree import SegmentTree, measure_segments
from reelrank.llm.tokens import TokenCounter
from tests.llm.corpus import (
    add_conflicting_columns,
    keeps_clutter,
    generate_text,
    table,
)

EDIT_SCHEMA = "doc_id bigint, step int, start int, end int, replacement string"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "'s",
    "'",
    "ll",
    "7",
    "é😀",
    "!",
    "word " * 30,
    "x" * 120,
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter()


@settings(max_examples=200, deadline=None, database=None)
@given(text=TEXT_STRATEGY, data=st.data())
def test_segment_tree_counts_match_full_encoding_after_edits(counter, text, data):
    encode = counter.encoding.encode_ordinary
    tree = SegmentTree.of(measure_segments(text, encode))
    for _ in range(4):
        num_leaves = len(tree.characters) // 2
        boundaries = [
            sum(tree.characters[num_leaves : num_leaves + n])
            for n in range(num_leaves + 1)
        ]
        edit_positions = {
            max(0, min(boundary + offset, len(text)))
            for boundary in boundaries
            for offset in (-9, -1, 0, 1)
        }
        start, end = sorted(
            data.draw(st.sampled_from(sorted(edit_positions))) for _ in range(2)
        )
        replacement = data.draw(TEXT_STRATEGY)
        tree.replace(text, start, end, replacement, encode)
        text = text[:start] + replacement + text[end:]
        assert (tree.characters[1], tree.tokens[1]) == (len(text), len(encode(text)))


def test_applies_edge_case_edits_to_persisted_trees(spark, counter, tmp_path):
    long_text = generate_text(1, 50_000)
    input_rows = [
        (1, long_text),
        (2, None),
        (3, "a <|endoftext|>"),
        (3, "a <|endoftext|>"),
        (4, None),
    ]
    input_rows += [(None, "no id"), (5, ""), (6, "all of it")]
    edits = [
        (1, 2, 9000, 9010, None),
        (1, 1, 70, 75, " new "),
        (2, None, 5, None, "filled"),
    ]
    edits += [(3, 1, -4, 1, "bb")] * 2 + [(None, 1, 0, 1, "x"), (99, 1, 0, 1, "x")]
    edits += [(5, 1, None, 0, "x"), (6, 1, 0, 999, "")]
    counter.count(
        add_conflicting_columns(table(spark, input_rows), "n_tokens")
    ).write.parquet(f"{tmp_path}/counted")
    stored_df = spark.read.parquet(f"{tmp_path}/counted")
    actual = counter.apply_edits(
        stored_df, add_conflicting_columns(table(spark, edits, EDIT_SCHEMA))
    ).collect()

    edited = f"{long_text[:70]} new {long_text[75:9000]}{long_text[9010:]}"
    texts = [edited, "filled", *["bbb <|endoftext|>"] * 2, None, "no id", "", ""]
    token_counts = [len(counter.encoding.encode_ordinary(text or "")) for text in texts]
    expected = zip([doc_id for doc_id, _ in input_rows], texts, token_counts)
    assert sorted(str((r.doc_id, r.text, r.n_tokens)) for r in actual) == sorted(
        map(str, expected)
    )
    assert (
        max(row.encoded_chars for row in actual) < 5 * segment_tree.SEGMENT_CHARACTERS
    )
    assert all(map(keeps_clutter, actual))


def test_empty_tables(spark, counter):
    assert counter.apply_edits(
        counter.count(table(spark, [])), table(spark, [], EDIT_SCHEMA)
    ).isEmpty()
