import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.kernels.text import (
    Words,
    iter_text_chunks,
    letters,
    non_blank,
    non_blank_hashes,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB É\0\t\n\x0b\xa0😀", max_size=12), max_size=5))
def test_tokenization_matches_regex_without_hash_collisions(texts):
    words = Words(texts, non_blank)
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_hashes_do_not_depend_on_the_chunk_or_on_case():
    standalone = Words(["Élan"], letters)
    batched = Words(["x " * 999, "3éLAN!"], letters)
    assert standalone.hashes[0] == batched.hashes[-1]
    assert batched.characters(1, 999, 1000) == (1, 5)


def test_word_hash_is_independent_of_position_in_long_text():
    assert set(Words(["word " * 9000], letters).hashes) == set(
        Words(["word"], letters).hashes
    )


def test_chunking_preserves_rows_and_replaces_invalid_utf8():
    column = pa.array([b"a" * 500, None, b"\xff", b"b" * 100]).view(pa.string())
    chunks = list(iter_text_chunks(column, size=100))
    assert [text for _, texts in chunks for text in texts] == [
        "a" * 500,
        "",
        "�",
        "b" * 100,
    ]
    assert len(chunks) > 1 and np.r_[
        *(row_indices for row_indices, _ in chunks)
    ].tolist() == [0, 1, 2, 3]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé\0\u00a0" * 3 + " \t\r", max_size=60), max_size=6))
def test_byte_hashes_and_word_hashes_distinguish_the_same_words(texts):
    texts = [
        *texts,
        *(f"{'x' * n}{suffix} {'x' * n}" for n in range(26) for suffix in "yY\0"),
    ]
    texts += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8, ""]
    words, (hashes, offsets) = Words(texts, non_blank), non_blank_hashes(texts)
    assert offsets.tolist() == words.offsets.tolist()
    assert (
        len(set(hashes))
        == len(set(zip(hashes, words.hashes)))
        == len(set(words.hashes))
    )
