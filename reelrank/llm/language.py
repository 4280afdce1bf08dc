"""Language identification with word-level backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language.
Out-of-vocabulary words back off to progressively shorter character n-grams until a match is found.
A text's score is the mean over all its words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from reelrank.kernels.arrays import sizes_to_offsets
from reelrank.llm.columns import map_texts, with_fields
from reelrank.llm.kernels import language as kernel
from reelrank.runtime import ScratchScope, checkpoint, share

MAX_LANGUAGES = 2000
# A feature unseen in a language is assigned the minimum frequency divided by this factor.
UNSEEN_PENALTY_FACTOR = 10


@dataclass(frozen=True)
class LanguageModel:
    """Per-language word and character n-gram frequency tables, produced by `train`."""

    languages: list[str]
    tables: list[kernel.FrequencyTable]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` (0 to 1), using the full `text` as the only input.

        The score is the posterior computed from mean word scores, so it is low for mixed-language
        text. Ties go to the language that sorts first. Null texts and texts without letters get
        `und` with a score of 0, as does every text if the model is empty.
        """
        broadcast_model = share(documents.sparkSession, (self.languages, self.tables))
        prediction = map_texts(
            "text",
            lambda texts: kernel.identify(texts, *broadcast_model.value),
            "lang_pred string, score double",
        )
        return with_fields(documents, prediction)


def train(
    labelled_df: DataFrame,
    examples_per_language: int = 2000,
    longest_ngram: int = 5,
    most_features: int = 2_000_000,
) -> LanguageModel:
    """Train a model on the `doc_id, text, lang` rows with a non-null `lang`.

    Samples about `examples_per_language` full texts per language by hash, or all of them if there
    are fewer. The model stores at most `most_features` frequencies. This budget is split evenly
    across tables, and each keeps features with a relative frequency of at least 1 / its budget.
    """
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    language_counts = sorted(
        labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not language_counts:
        return LanguageModel([], [])
    languages, counts = map(list, zip(*language_counts))
    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_bucket = pmod(xxhash64("doc_id", "text"), get(lit(counts), language_index))
    sample_df = labelled_df.filter(sample_bucket < examples_per_language).select(
        language_index.alias("language"), col("text").cast("string")
    )
    min_frequency = len(languages) * (longest_ngram + 1) / most_features
    features = _find_frequent_features(sample_df, longest_ngram, min_frequency)
    features["gain"] = np.log(
        features["frequency"] * UNSEEN_PENALTY_FACTOR / min_frequency
    )
    lengths = range(longest_ngram + 1)
    return LanguageModel(
        languages,
        [_build_frequency_table(features[features["length"] == n]) for n in lengths],
    )


def _find_frequent_features(
    sample_df: DataFrame, longest_ngram: int, min_frequency: float
) -> pd.DataFrame:
    partial_counts = sample_df.mapInArrow(
        partial(kernel.count_features, longest=longest_ngram),
        "language int, length int, feature bigint, count bigint",
    )
    group_keys = ["language", "length"]
    counts = partial_counts.groupBy(*group_keys, "feature").agg(
        F.sum("count").alias("n")
    )
    with ScratchScope():
        counts = checkpoint(counts)
        totals = counts.groupBy(group_keys).agg(F.sum("n").alias("total"))
        frequencies = counts.join(broadcast(totals), group_keys).selectExpr(
            *group_keys, "feature", "n / total AS frequency"
        )
        return (
            frequencies.filter(col("frequency") >= min_frequency).toArrow().to_pandas()
        )


def _build_frequency_table(entries: pd.DataFrame) -> kernel.FrequencyTable:
    entries = entries.sort_values(["feature", "language"])
    features, sizes = np.unique(entries["feature"], return_counts=True)
    columns = entries["language"].to_numpy(), entries["gain"].to_numpy()
    return kernel.FrequencyTable(pd.Index(features), sizes_to_offsets(sizes), *columns)
