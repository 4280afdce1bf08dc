"""Detection of licenses and license notices in text.

A small inverted index of winnowed template fingerprints is broadcast to every task. Word trigrams
that match the index on neighbouring diagonals form a candidate, and a banded alignment around
those diagonals measures template coverage. No shuffle is required.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, col

from reelrank.llm.columns import map_texts, unwrap_row, wrap_row
from reelrank.llm.kernels.alignment import (
    GRAM_WORDS,
    InvertedIndex,
    Pattern,
    find_license_matches,
)
from reelrank.llm.kernels.text import Words, letters_and_digits
from reelrank.llm.license_texts import Template, get_common_templates
from reelrank.runtime import share

# Several times the combined size of all license texts on the SPDX list.
MAX_TEMPLATE_CHARACTERS = 20_000_000

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, words: int, start: int, end: int>>"
)


def detect_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan each full `text` and add `license_matches` and the sorted, distinct `licenses`.

    Each match contains the `license`, the number of matched `words`, the fraction of the template
    matched (`coverage`), and zero-based `start` and `end` character offsets. Matching ignores case,
    punctuation and layout. Among overlapping matches, the best alignment is kept, with ties broken
    by higher coverage and then by license name. Null or empty texts get two empty arrays.
    """
    templates = get_common_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too large to broadcast; scan with a part at a time"
        )
    if not 0 < min_coverage <= 1:
        raise ValueError(f"min_coverage must be above 0 and at most 1: {min_coverage}")
    index = share(
        documents.sparkSession,
        InvertedIndex([compile_template(template) for template in templates]),
    )
    matches = map_texts(
        "text",
        lambda texts: find_license_matches(texts, index.value, min_coverage),
        _MATCHES_SCHEMA,
    )
    return unwrap_row(
        wrap_row(documents, matches=matches),
        licenses=array_sort(array_distinct("matches.license")),
        license_matches=col("matches"),
    )


def compile_template(template: Template) -> Pattern:
    words = Words(re.split("[{}]", template.text), letters_and_digits)
    if len(words.hashes) < GRAM_WORDS:
        raise ValueError(f"a template needs at least {GRAM_WORDS} words: {template}")
    is_required = words.text_of_word % 2 == 1
    return Pattern(template.license, words.hashes.tolist(), is_required.tolist())
