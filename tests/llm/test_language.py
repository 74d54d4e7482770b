"""Test language identification against a reference naive Bayes model and on held-out documents."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.support import documents, create_df, read_sample_rows
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.language import (
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_languages,
)

# Synthetic training sentences.
LABELLED = [
    ("en", "The weather is rather nice, and the children play outside."),
    ("en", "Nothing that they said was worth the trouble."),
    ("de", "Das Wetter ist schön, und die Kinder spielen draußen."),
    (None, "unlabelled words teach nothing"),
    ("fr", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_df(spark, "lang string, text string", LABELLED), NgramHasher(bits=22)
    )


def count_ngrams(text: str) -> Counter:
    normalized = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
    ngrams = (
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def compute_posteriors(text: str) -> dict[str, float]:
    en_counts_1, en_counts_2, de_counts = (
        count_ngrams(sentence) for _, sentence in LABELLED[:3]
    )
    counts = {"en": en_counts_1 + en_counts_2, "de": de_counts}
    vocabulary = counts["en"] | counts["de"]
    scores = {}
    for lang, prior in (("en", 2 / 3), ("de", 1 / 3)):
        smoothed_total = counts[lang].total() + 0.5 * len(vocabulary)
        known_ngrams = (
            ngram for ngram in count_ngrams(text).elements() if ngram in vocabulary
        )
        scores[lang] = (
            prior
            * math.prod((counts[lang][g] + 0.5) / smoothed_total for g in known_ngrams)
        ) ** (1 / 3)
    return {lang: score / sum(scores.values()) for lang, score in scores.items()}


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, model):
    texts = ["the", "DIE KINDER", "was ist das", "in 1 wetter", "a"]
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    for (_, lang, score), text in zip(
        collect_sorted(predictions_df, "doc_id", "lang_pred", "score"), texts
    ):
        assert score == pytest.approx(max(compute_posteriors(text).values()))
        assert score == pytest.approx(compute_posteriors(text)[lang])


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, model):
    mostly_german = "the weather " * 5_000 + "die Kinder spielen " * 100_000
    rows = [(1, None), (2, ""), (3, "12 + 3!"), (4, mostly_german), (5, "日本語")]
    docs = documents(spark, rows + [(None, "the")] * 2)
    actual = collect_sorted(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert actual[0] == actual[1] and actual[0][1] == "en"
    assert actual[2:] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "de", 1),
        (5, "en", 0),
    ]
    filtered_df = filter_languages(docs, model, ["de"])
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df, "doc_id", "score"
    ) == [(4, "extra")]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_df(spark, "lang string, text string", [("b", "same"), ("a", "same")])
    )
    predictions_df = identify_languages(documents(spark, [(1, "same")]), tied_model)
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(create_df(spark, "lang string, text string", []))
    assert identify_languages(documents(spark, []), empty_model).count() == 0
    predictions_df = identify_languages(documents(spark, [(1, "a")]), empty_model)
    assert collect_sorted(predictions_df, "lang_pred") == [("und",)]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            create_df(spark, "lang string, text string", LABELLED), max_languages=1
        )


def test_held_out_accuracy(spark, medium):
    labels = dict(read_sample_rows(medium, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, medium).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
