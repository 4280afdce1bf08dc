import random
import re
import string

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import simhash
from reelrank.llm.kernels.simhash import fingerprints
from reelrank.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.compare import rows
from tests.llm.corpus import (
    add_conflicting_columns,
    find_connected_components,
    keeps_clutter,
    generate_text,
    table,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42)
        for n in shingle_starts
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def is_near(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 4


@settings(deadline=None, database=None)
@given(st.text("abÄZ \t\n\x0c\x1c\xa0😀", max_size=40))
def test_fingerprints_match_reference(text):
    assert fingerprints([text], 4) == [reference_fingerprint(text)]


@pytest.mark.parametrize("segments", [2, 3, 4, 5, 8])
@pytest.mark.parametrize("distance", [0, 3, 4, 7])
def test_hash_tables_cover_all_pairs_within_max_distance(segments, distance):
    tables = SimHash(max_distance=distance, segments=segments).tables()
    assert sum(radius + 1 for _, radius in tables) == distance + 1


def test_connected_components_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 3)
    rng = random.Random(0)
    centres = [0, -1] * 40 + [rng.getrandbits(64) for _ in range(80)] * 3
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in centres
    )
    nodes = sorted(
        {to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)}
    )
    edges = set(
        rows(
            find_near_duplicate_edges(
                table(spark, [(n,) for n in nodes], "node bigint"), SimHash()
            )
        )
    )
    assert find_connected_components(
        nodes, lambda a, b: {(a, b), (b, a)} & edges
    ) == find_connected_components(nodes, is_near)


def test_near_duplicate_grouping_handles_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    input_rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (8, None),
        (7, ""),
        (9, " \n"),
    ]
    input_rows += [
        (1, "Two words"),
        (1, "Two words"),
        (2, "two  WORDS"),
        (1, generate_text(2, 50)),
        (None, "x"),
    ]
    actual = rows(
        find_near_duplicate_groups(
            add_conflicting_columns(table(spark, input_rows), "kept", "fingerprint")
        )
    )
    group_ids = [3, 3, 3, 7, 7, 7, 1, 1, 1, 1, None]
    fingerprint_by_text = {
        text: reference_fingerprint(text) for text in {text for _, text in input_rows}
    }
    expected = [
        (doc_id, fingerprint_by_text[text], group_id, doc_id == group_id)
        for (doc_id, text), group_id in zip(input_rows, group_ids)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("salted", [False, True])
def test_keeps_one_row_per_duplicate_group(spark, request, salted):
    if salted:
        request.getfixturevalue("as_if_huge")
    unique_rows = [(n, generate_text(n, 40)) for n in range(20)]
    duplicates = (
        [unique_rows[0]] * 60
        + [(100 + n, unique_rows[1][1]) for n in range(60)]
        + [(200, unique_rows[2][1])] * 3
    )
    actual = drop_near_duplicates(
        add_conflicting_columns(table(spark, duplicates + unique_rows), "kept", "salt")
    ).collect()
    assert sorted((row.doc_id, row.text) for row in actual) == unique_rows
    assert all(keeps_clutter(row) and row.kept == row.salt == "extra" for row in actual)
