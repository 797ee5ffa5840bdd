"""Test language identification against reference naive Bayes and on holdout documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    assert_keeps_extra_columns,
    create_documents,
    load_rows,
    create_edge_case_documents,
    prose,
    documents_from_texts,
)
from tillroll.llm.language import identify_language, train_language_model
from tillroll.llm.queries import document_languages

SYLLABLES = {
    "aa": ["ba", "di", "ko"],
    "bb": ["ba", "ko", "zü"],
    "cc": ["λο", "γα", "ba"],
}
TRAINING_ROWS = [
    (doc_id, prose(doc_id, 50, SYLLABLES[lang]), lang)
    for doc_id, lang in enumerate([*SYLLABLES, "aa"])
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents(spark, TRAINING_ROWS), hash_bits=22)


def extract_ngrams(text: str) -> list[str]:
    normalized = f" {' '.join(re.findall(r'[^0-9 !,]+', text.lower()))} "
    return [
        normalized[i : i + n]
        for n in (1, 2, 3, 4)
        for i in range(len(normalized) - n + 1)
    ]


def test_holdout_accuracy_exceeds_threshold(spark, medium_data):
    labels_by_id = {
        row["doc_id"]: row["lang"] for row in load_rows(medium_data, "documents")
    }
    rows = document_languages(spark, medium_data).collect()
    assert len(rows) == len(labels_by_id) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == labels_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_probabilities_match_naive_bayes_without_feature_hashing(spark, model):
    def compute_unnormalized_posterior(text: str, lang: str) -> float:
        training_texts = [row[1] for row in TRAINING_ROWS if row[2] == lang]
        counts = Counter(
            ngram for sample in training_texts for ngram in extract_ngrams(sample)
        )
        likelihoods = (
            0.99 * counts[ngram] / counts.total() + 0.01 / 2**22
            for ngram in extract_ngrams(text)
        )
        return len(training_texts) * math.prod(likelihoods)

    texts = ["ba", "BAKO, ko!", "12 ko", "ΛΟ ba", "q"]
    for row in identify_language(
        documents_from_texts(spark, texts).coalesce(1), model
    ).collect():
        scores = {
            lang: compute_unnormalized_posterior(row.text, lang) for lang in SYLLABLES
        }
        assert row.language == max(scores, key=scores.get)
        assert row.language_score == pytest.approx(
            max(scores.values()) / sum(scores.values()), 1e-4
        )


def test_long_text_is_classified_without_truncation(spark, model):
    text = prose(0, 30_000, SYLLABLES["aa"]) + prose(1, 90_000, SYLLABLES["bb"])
    predictions_df = identify_language(
        documents_from_texts(spark, ["di", text, "λο"]).coalesce(1), model
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "language") == [
        (0, "aa"),
        (1, "bb"),
        (2, "cc"),
    ]


def test_only_texts_without_letters_are_undetermined(spark):
    docs = create_edge_case_documents(spark)
    predictions_df = identify_language(docs, train_language_model(docs))
    assert_keeps_extra_columns(predictions_df)
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.language in (("en", "de") if has_letter else ("und",))
        assert (row.language_score >= 0.5) if has_letter else (row.language_score == 0)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = create_documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    for training_docs, expected in ((docs, ("aa", 0.5)), (docs.limit(0), ("und", 0.0))):
        model = train_language_model(training_docs)
        predictions_df = identify_language(docs, model)
        assert (
            collect_sorted_rows(predictions_df, "language", "language_score")
            == [expected] * 2
        )
        assert identify_language(docs.limit(0), model).collect() == []


def test_rejects_model_too_large_to_broadcast_before_counting(spark):
    docs = spark.range(1000).selectExpr("string(id) AS lang", "'word' AS text")
    with pytest.raises(ValueError, match="exceeds the limit"):
        train_language_model(docs)
