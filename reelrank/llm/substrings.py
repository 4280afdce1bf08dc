"""Passage deduplication with sliding sentence spans (Raffel et al., 2020).

Each span of consecutive sentences is hashed, the hashes are joined across documents, and sentences
covered by any occurrence after the first are removed. Long word windows are deduplicated the same
way, so a long duplicate is removed even where it starts or ends mid-sentence.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from reelrank.llm.columns import document_key, map_texts, unwrap_row, wrap_row
from reelrank.llm.kernels.spans import (
    SpanRule,
    cut_ranges,
    hash_spans,
    hash_stretches,
    hash_windows,
)
from reelrank.operators.joins import Lookup
from reelrank.runtime import ScratchScope, ScratchTable

_RANGES_SCHEMA = "array<struct<start: int, end: int>>"
_SPANS_SCHEMA = (
    "span bigint, document struct<id: bigint, digest: bigint>, start int, end int"
)
_LOCATION_COLUMNS = ["document", "start", "end"]
# Sorting starts and ends independently preserves the covered characters and avoids nested ranges.
_MERGE_RANGES_SQL = """arrays_zip(
    filter(starts, (edge, n) -> n = 0 OR edge > get(ends, n - 1)),
    filter(ends, (edge, n) -> n = size(ends) - 1 OR get(starts, n + 1) > edge)
)"""


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate spans from `text` and add `removed_chars` and `removed_spans`.

    `removed_spans` are zero-based character ranges in the original text. A sentence ends at the end
    of a line or at a word ending in a full stop; see `SpanRule` for run-on sentences. Spans are
    compared by their words, ignoring whitespace and ASCII case. The first occurrence is kept,
    ordered by `doc_id` (nulls last) and then by position, so duplicates within a text are also
    removed. In Chinese and Japanese each character counts as a word; in other scripts without
    spaces, such as Thai, about four characters do.

    Rows with the same id and text are treated as one document and get the same result; other id
    ties are broken by a hash of the text. Texts with nothing to remove, including null and empty
    ones, are unchanged. Fully removed texts become empty, and partially removed texts are trimmed.
    """
    if min(rule) < 1:
        raise ValueError(f"a span needs at least one sentence and one word: {rule}")
    df = wrap_row(documents, document=document_key())
    df = find_duplicate_ranges(documents, rule).join(df, "left")
    original_text = col("row.text").cast("string")
    text_to_edit = when(isnotnull("ranges"), original_text)
    result_schema = f"text string, spans {_RANGES_SCHEMA}"
    df = df.withColumn(
        "cut", map_texts(text_to_edit, cut_ranges, result_schema, col("ranges"))
    )
    return unwrap_row(
        df,
        text=coalesce("cut.text", original_text),
        removed_chars=coalesce(length(original_text) - length("cut.text"), lit(0)).cast(
            "long"
        ),
        removed_spans=col("cut.spans"),
    )


def find_duplicate_ranges(documents: DataFrame, rule: SpanRule) -> Lookup:
    """Return a lookup of sorted, disjoint duplicate `ranges` for each `document` that has any.

    Aggregations are combined map-side before shuffling, and lookup joins spread frequent spans
    across tasks. Sentences, segments and windows are processed sequentially to limit disk usage.
    """
    texts = documents.select(
        document_key().alias("document"), col("text").cast("string")
    )
    with ScratchScope() as scope:
        sentence_ranges = _find_duplicate_spans(
            texts.mapInArrow(partial(hash_spans, rule=rule), _SPANS_SCHEMA)
        )
        segment_ranges, candidate_segments = _find_duplicate_segments(texts, rule)
        windows = candidate_segments.join(texts).mapInArrow(
            partial(hash_windows, rule=rule), _SPANS_SCHEMA
        )
        duplicate_ranges = sentence_ranges.union(segment_ranges).union(
            _find_duplicate_spans(windows)
        )
        merged_ranges = _merge_ranges(
            duplicate_ranges.select("document", inline("ranges"))
        )
        return scope.outside(Lookup, merged_ranges, "document")


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the `ranges` of all span occurrences after the first, grouped by `document`."""
    with ScratchScope() as scope:
        duplicates = _filter_duplicate_keys(spans, "span")
        first_occurrences = _build_shuffle_lookup(
            duplicates.groupBy("span").agg(
                F.min(struct(*_LOCATION_COLUMNS)).alias("first")
            ),
            "span",
        )
        return scope.keep(
            _merge_ranges(
                first_occurrences.join(duplicates).filter(
                    struct(*_LOCATION_COLUMNS) != col("first")
                )
            )
        )


def _find_duplicate_segments(
    texts: DataFrame, rule: SpanRule
) -> tuple[DataFrame, Lookup]:
    """Return the `ranges` of exact duplicate segments and the candidate `stretches` per `document`.

    A candidate is the first occurrence of a segment that shares its anchor with a different
    segment. Only candidates can contain any remaining duplicate window or its first occurrence, so
    only they need to be expanded to one row per window.
    """
    schema = f"{_SPANS_SCHEMA}, anchor bigint, word int, windows int"
    location = struct("document", "word", "windows", "anchor")
    with ScratchScope() as scope:
        anchor_matches = _filter_duplicate_keys(
            texts.mapInArrow(partial(hash_stretches, rule=rule), schema), "anchor"
        )
        first_occurrences = _build_shuffle_lookup(
            anchor_matches.groupBy("span").agg(F.min(location).alias("first")), "span"
        )
        duplicate_ranges = scope.keep(
            _merge_ranges(
                first_occurrences.join(anchor_matches).filter(location != col("first"))
            )
        )
        grouped_candidates = _filter_duplicate_keys(
            first_occurrences.table.select("first.*"), "anchor"
        ).groupBy("document")
        candidate_segments = grouped_candidates.agg(
            collect_list(struct("word", "windows")).alias("stretches")
        )
        return duplicate_ranges, scope.outside(Lookup, candidate_segments, "document")


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once."""
    with ScratchScope() as scope:
        materialized_df = ScratchTable(df).frame
        duplicate_keys = _build_shuffle_lookup(
            materialized_df.groupBy(key).count().filter("count > 1").select(key), key
        )
        return scope.keep(duplicate_keys.join(materialized_df, "semi"))


def _merge_ranges(spans: DataFrame) -> DataFrame:
    spans_by_document = spans.groupBy("document").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    starts, ends = (
        sort_array(f"spans.{bound}").alias(f"{bound}s") for bound in ("start", "end")
    )
    ranges = expr(_MERGE_RANGES_SQL).cast(_RANGES_SCHEMA).alias("ranges")
    return spans_by_document.select("document", starts, ends).select("document", ranges)


def _build_shuffle_lookup(df: DataFrame, key: str) -> Lookup:
    """Build a lookup that is never broadcast, since the corpus has about one span per sentence."""
    return Lookup(df, key, may_broadcast=False)
