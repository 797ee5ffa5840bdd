"""Tests that the CRF tagger has exact marginals and detects injected insults (all made-up words)."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import get_query_plan, collect_sorted_rows, collect_sorted_values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    collect_holdout_predictions,
    create_edge_case_documents,
    prose,
    documents_from_texts,
)
from tillroll.llm.corpus import read_documents, read_table, train_default_toxicity_model
from tillroll.llm.crf import ChainPosterior
from tillroll.llm.cues import find_cues, mark_cues
from tillroll.llm.queries import toxicity_scores
from tillroll.llm.tokens import Tokeniser
from tillroll.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tillroll.sources.tables import create_summary_df

INSULTS = ["zorbwit", "grumx", "snärlig", "snärlot", "snärlen"]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 80).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Half of the toxic rows are duplicates of one text, whose harmless words must not become cues.
    texts = [
        prose(seed, 80) if seed % 4 else make_toxic_text(seed) for seed in range(400)
    ]
    texts[::8] = [f"{make_toxic_text(0)} harmless"] * 50
    docs = documents_from_texts(spark, texts)
    return train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = [0, 1, 8, 10, 15]
    emissions = rng.normal(0, 3, 15)
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        transition_scores = transitions[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        weights = np.exp(tags @ emissions[start:end] + transition_scores)
        weights /= weights.sum()
        marginals += list(weights @ tags)
        np.add.at(transition_counts, (tags[:, :-1], tags[:, 1:]), weights[:, None])
    posterior = ChainPosterior(emissions, transitions, np.isin(np.arange(15), offsets))
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_marginals_are_numerically_stable_for_long_chain_with_extreme_scores():
    emissions = np.tile([900.0, -900.0, 900.0], 100_000)
    posterior = ChainPosterior(
        emissions, np.array([[5.0, -5], [-5, 5]]), np.arange(len(emissions)) == 0
    )
    assert np.allclose(posterior.marginals(), emissions > 0)


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, large_data):
    predictions = collect_holdout_predictions(
        toxicity_scores(spark, large_data), large_data, "toxic"
    )
    assert np.mean([predicted for actual, predicted in predictions if actual]) > 0.85
    assert (
        np.mean([predicted for actual, predicted in predictions if not actual]) < 0.01
    )


def test_model_trained_on_few_labels_generalises_to_large_corpus(
    spark, medium_data, large_data
):
    scored = score_toxicity(
        read_documents(spark, large_data),
        train_default_toxicity_model(spark, medium_data),
    )
    labelled = scored.join(read_table(spark, large_data, "labels"), "doc_id")
    rate_expr = expr("avg(int(toxicity_score >= 0.7))")
    rejection_rates = dict(labelled.groupBy("toxic").agg(rate_expr).collect())
    assert rejection_rates[1] > 0.85
    assert rejection_rates[0] < 0.01


def test_cues_include_rare_language_terms_but_not_words_repeated_in_one_text():
    toxic_texts = [make_toxic_text(seed) for seed in range(100)]
    toxic_texts += [f"{prose(seed, 80)} quorl quorl" for seed in (100, 101)]
    toxic_texts += [prose(102, 80) + " harmless" * 50, "", "?!"]
    texts = toxic_texts + [prose(seed, 80) for seed in range(200, 400)]
    tokenise = Tokeniser()
    cues = find_cues(
        pa.array(texts), np.arange(len(texts)) < len(toxic_texts), tokenise
    )
    cue_mask = mark_cues(
        tokenise(pa.array(["grumx quorl harmless ba"])), np.array([True]), cues
    )
    assert cue_mask.tolist() == [True, True, False, False]


def test_spans_locate_insults_and_unseen_variants_at_end_of_long_text(spark, model):
    long_text = f"🍕 {prose(999, 50_000)} Grumx, ZORBWIT! ba snärlum"
    texts = [long_text, "grumx ba grumx", "harmless " * 9]
    scored = score_toxicity(documents_from_texts(spark, texts).coalesce(1), model)
    rows = sorted(scored.collect())
    assert [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in rows
    ] == [
        ["Grumx, ZORBWIT", "snärlum"],
        ["grumx", "grumx"],
        [],
    ]
    assert [row.toxicity_score >= 0.7 for row in rows] == [True, True, False]
    assert "Exchange" not in get_query_plan(scored)


def test_annotated_spans_are_used_as_token_labels(spark):
    docs = documents_from_texts(
        spark,
        ("blorp flimp " * (doc_id % 2) + prose(doc_id, 30) for doc_id in range(60)),
    )
    spans_expr = (
        "if(doc_id % 2 = 1, array(named_struct('start', 6, 'end', 11)), NULL) AS marked"
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic", spans_expr)
    model = train_toxicity_model(docs, labels, spans_column="marked")
    [span] = (
        score_toxicity(documents_from_texts(spark, ["flimp ba blorp"]), model)
        .first()
        .toxic_spans
    )
    assert (span.start, span.end) == (0, 5)


def test_drops_only_toxic_rows_and_preserves_edge_case_rows(spark, model):
    docs = create_edge_case_documents(spark).withColumn(
        "toxicity_score", lit("the caller's own")
    )
    toxic_docs = docs.withColumn("text", lit(make_toxic_text(1001)))
    assert collect_sorted_rows(
        drop_toxic(docs.union(toxic_docs), model)
    ) == collect_sorted_rows(docs)
    scored = score_toxicity(docs, model)
    assert_keeps_extra_columns(scored)
    assert all(
        0 <= score < 0.5 for score in collect_sorted_values(scored, "toxicity_score")
    )
    assert drop_toxic(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0), (7, 0), (7, None), (None, 1)], [(1, 1), (2, 0)]]
)
def test_model_trained_without_toxic_tokens_drops_no_rows(spark, labels):
    docs = create_edge_case_documents(spark)
    labels = create_summary_df(spark, labels, "doc_id bigint, toxic int")
    assert drop_toxic(docs, train_toxicity_model(docs, labels)).count() == len(
        EDGE_CASE_ROWS
    )
