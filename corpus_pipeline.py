"""Build a training mix from raw documents in five sequential stages.

Documents have the columns `doc_id, text, lang, source, n_chars`. Extra columns are passed through.
Every stage returns an empty DataFrame for empty input. Stages that process text in Python
lower the session's Arrow batch size to keep small executors within their memory limits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit

from reelrank.llm import decontamination, language, mixing, simhash, substrings
from reelrank.llm.columns import unwrap_row, use_small_batches, word_count, wrap_row
from reelrank.llm.queries import SOURCE_MIX
from reelrank.llm.tables import read_corpus_table
from reelrank.runtime import ScratchScope, ScratchTable

MIN_LANGUAGE_SCORE = 0.65


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in `lang`.

    Null, letterless and mixed-language texts are dropped, as are all rows if none has a `lang`.
    A null `lang` is filled with the prediction. Duplicate rows are kept or dropped together.
    """
    use_small_batches(spark)
    predictions = language.train(docs).identify(_wrap_documents(docs))
    accepted = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return _unwrap_documents(accepted, lang=coalesce("row.lang", "lang_pred"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest `doc_id` (nulls last).

    Texts with no words, including nulls, form a single cluster.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate earlier text, and drop documents that become empty.

    `n_chars` is recomputed for modified rows. Other rows are kept unchanged, even with null or
    empty text. Rows with the same id and text are not treated as duplicates of each other.
    """
    use_small_batches(spark)
    deduped = substrings.remove_repeated_spans(_wrap_documents(docs)).filter(
        "removed_chars = 0 OR text != ''"
    )
    n_chars = expr("if(removed_chars > 0, length(text), row.n_chars)")
    return _unwrap_documents(deduped, n_chars=n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an item from `benchmark` in `sf_dir`. Null and empty texts are kept."""
    use_small_batches(spark)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = decontamination.flag_contamination(_wrap_documents(docs), benchmark)
    return _unwrap_documents(flagged.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and `epoch` in which the source mix samples it.

    Null is treated as a regular source. Texts with no words are excluded.
    """
    rows = wrap_row(docs, doc_id=col("doc_id"))
    mixed = mixing.mix(rows, SOURCE_MIX, word_count("row.text"), array("row.source"))
    return unwrap_row(mixing.repeat(mixed), epoch=col("epoch"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging outputs as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        with ScratchScope() as scope:
            stage_table = scope.outside(ScratchTable, stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.frame
        previous_table = stage_table
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Expose `doc_id` and `text`, nesting other columns in `row` to avoid name collisions."""
    rows = wrap_row(docs, doc_id=col("doc_id"), text=col("text"))
    return rows.withColumn("row", col("row").withField("text", lit("")))


def _unwrap_documents(wrapped_docs: DataFrame, **overrides: Column) -> DataFrame:
    return unwrap_row(wrapped_docs, text=col("text"), **overrides)
