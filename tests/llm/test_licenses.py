import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.kernels.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    MAX_WINDOW_SIZE,
    InvertedIndex,
    Pattern,
    align,
    find_license_matches,
    winnow,
)
from reelrank.llm.license_texts import Template, get_common_templates
from reelrank.llm.licenses import compile_template, detect_licenses
from tests.llm.corpus import (
    add_conflicting_columns,
    keeps_clutter,
    generate_text,
    table,
)

MIT = get_common_templates()[0].text
WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=12)


@pytest.fixture(scope="module")
def matches_in():
    index = InvertedIndex(
        [compile_template(template) for template in get_common_templates()]
    )
    return lambda text: find_license_matches([text], index, 0.75)[0]


@settings(deadline=None, database=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_wide_band_score_matches_full_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(template), len(text)):
        substitution_score = MATCH if template[row] == text[column] else MISMATCH
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
        scores[row + 1, column + 1] = max(
            0, scores[row, column] + substitution_score, gap_score
        )
    pattern = Pattern("", template, [False] * len(template))
    assert align(pattern, text, -12, 12)[0] == scores.max()


def test_winnowing_covers_every_window_with_sparse_fingerprints():
    positions = [position for _, position in winnow(np.arange(1000))]
    assert np.diff(positions).max() <= MAX_WINDOW_SIZE and len(positions) < 300


def test_each_template_matches_only_its_own_license(matches_in):
    for name, text in get_common_templates():
        matches = matches_in(
            f"{generate_text(1, 30)} {text.upper()} {generate_text(2, 30)}"
        )
        assert [match[:2] for match in matches] == [(name, 1.0)], text


def test_detects_edited_license_with_coverage_and_span(matches_in):
    words = MIT.split()
    edited = " ".join([*words[:40], "and also so on", *words[40:90], *words[100:]])
    ((name, coverage, _, start, end),) = matches_in(f"Read this. {edited} Thanks.")
    assert (name, start, end) == ("MIT", 11, 10 + len(edited)) and 0.9 < coverage < 0.95


@pytest.mark.parametrize(
    "text", ["Released under the Acme License.", "All rights were reserved.", MIT[:300]]
)
def test_near_misses_are_not_matched(matches_in, text):
    assert matches_in(text) == []


def test_handles_edge_case_rows_and_templates(spark):
    notice = "Licensed under CC BY-NC 4.0. "
    long_text = f"{generate_text(1, 100_000)} {notice * 2}All rights reserved"
    texts = [None, "", long_text, "All rights", "reserved"]
    documents = table(spark, [*enumerate(texts), (None, notice), (None, notice)])
    actual = detect_licenses(add_conflicting_columns(documents, "licenses")).collect()
    both_licenses = ["All-Rights-Reserved", "CC-BY-NC-4.0"]
    cc_only = ["CC-BY-NC-4.0"]
    assert [row.licenses for row in actual] == [
        [],
        [],
        both_licenses,
        [],
        [],
        cc_only,
        cc_only,
    ]
    assert len(actual[2].license_matches) == 3 and all(map(keeps_clutter, actual))
    assert not any(
        row.licenses for row in detect_licenses(documents, templates=[]).collect()
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        detect_licenses(documents, [Template("Short", "too short")])


@pytest.mark.parametrize(
    "name, ending",
    [
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "unlicense.org"),
    ],
)
def test_span_and_coverage_include_disclaimer(matches_in, name, ending):
    variants = (
        text for license_name, text in get_common_templates() if license_name == name
    )
    words = max(variants, key=len).split()
    text = f"Read this. {' '.join(words)} Thanks."
    ((detected_name, coverage, _, start, end),) = matches_in(text)
    assert (detected_name, coverage, start) == (name, 1.0, 11) and text[:end].endswith(
        ending
    )
    ((detected_name, coverage, *_),) = matches_in(" ".join(words[:-15]))
    assert detected_name == name and 0.8 < coverage < 0.95
