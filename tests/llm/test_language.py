import math
from collections import Counter, defaultdict

import pytest
import regex

from reelrank.llm import language, queries
from reelrank.llm.tables import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    add_conflicting_columns,
    keeps_clutter,
    generate_text,
    table,
)

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def extract_char_ngrams(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[n : n + length] for n in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def build_reference_identifier(examples, longest, unseen):
    counts = defaultdict(Counter)
    for _, text, lang in examples:
        for word in regex.findall(r"\p{L}+", text.lower()):
            for length in range(longest + 1):
                counts[lang, length].update(extract_char_ngrams(word, length))
    totals = {key: feature_counts.total() for key, feature_counts in counts.items()}

    def score_word(word, lang):
        for length in [0, *range(longest, 0, -1)]:
            features = extract_char_ngrams(word, length)
            if known_features := [
                f for f in features if any(counts[n, length][f] for n in SYLLABLES)
            ]:
                probabilities = [
                    counts[lang, length][f] / totals[lang, length] or unseen
                    for f in known_features
                ]
                return sum(map(math.log, probabilities)) / len(known_features)
        return 0

    def identify(text):
        words = regex.findall(r"\p{L}+", text.lower())
        likelihoods = {
            lang: math.exp(sum(score_word(w, lang) for w in words) / len(words))
            for lang in SYLLABLES
        }
        return max(likelihoods, key=likelihoods.get), pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values())
        )

    return identify


def test_backs_off_to_shorter_ngrams_and_handles_edge_case_rows(spark):
    examples = [
        (n, generate_text(n, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    ignored = [
        (None, None, "aa"),
        (90, "", "bb"),
        (91, generate_text(0, 500, "bb"), None),
    ]
    labelled = add_conflicting_columns(
        table(spark, examples + ignored, LABELLED_SCHEMA), "language", "count"
    )
    model = language.train(labelled, longest_ngram=3, most_features=120_000)
    reference = build_reference_identifier(examples, 3, unseen=1e-5)

    mixed_text = f"{generate_text(7, 20)} {generate_text(8, 20, 'cc')}"
    texts = [
        "KALOKALOKALO",
        "xxtzxx",
        "ßx",
        mixed_text,
        mixed_text,
        "漢字",
        generate_text(9, 5000, "bb"),
    ]
    expected = [reference(text) for text in texts] + [("und", 0)] * 3
    documents = table(spark, list(enumerate([*texts, None, "", "12 — 34"])))
    actual = sorted(
        model.identify(add_conflicting_columns(documents, "score")).collect()
    )
    assert [(row.lang_pred, row.score) for row in actual] == expected
    assert expected[5] == ("aa", 1 / 3) and all(map(keeps_clutter, actual))


def test_empty_training_set_predicts_undetermined(spark):
    model = language.train(table(spark, [], LABELLED_SCHEMA))
    assert rows(model.identify(table(spark, [(None, "word")]))) == [
        (None, "word", "und", 0)
    ]


def test_held_out_accuracy(spark, medium_dir):
    predictions = queries.languages(spark, medium_dir).filter("held_out")
    ground_truth = read_corpus_table(spark, medium_dir, "documents")
    pairs = rows(predictions.join(ground_truth, "doc_id"), "lang", "lang_pred")
    assert len(pairs) > 200 and sum(
        lang == lang_pred for lang, lang_pred in pairs
    ) >= 0.98 * len(pairs)
