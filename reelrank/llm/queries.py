"""Queries that run the corpus operators on a data directory's tables with production settings."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, lower, lpad

from reelrank.llm import (
    decontamination,
    embeddings,
    extraction,
    katz,
    language,
    licenses,
    mixing,
    simhash,
    substrings,
)
from reelrank.llm.columns import fold, word_count
from reelrank.llm.tables import read_corpus_table

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_MIX = mixing.Mixture(
    weights=lambda sources: dict(zip(sources, cycle([5, 2, 1])))
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes_df = documents.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.mix(sizes_df, SOURCE_MIX, col("size"), array("source")).selectExpr(
        "doc_id",
        "size",
        "routes[0].source_size AS source_size",
        "routes[0].target AS target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of documents `held_out` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.withColumn("held_out", fold(4).eqNullSafe(2))
    model = language.train(documents.filter("NOT held_out"))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash `fingerprint` and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `text` with duplicate passages removed, plus the removed spans."""
    deduplicated_df = substrings.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "removed_chars", "removed_spans")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with each match's coverage and span."""
    matches_df = licenses.detect_licenses(
        read_corpus_table(spark, data_dir, "documents")
    )
    return matches_df.select("doc_id", "licenses", "license_matches")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item or a paraphrase, with the match locations."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = decontamination.flag_contamination(documents, benchmark)
    return flagged_df.select("doc_id", "contaminated", "benchmark_matches")


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by trigram log probability, with a tenth `held_out` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = fold(10).eqNullSafe(0)
    model = katz.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.discounts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group within its label."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    model = extraction.train(extraction.generate_training_pages(spark))
    return model.extract(read_corpus_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "confidence"
    )
